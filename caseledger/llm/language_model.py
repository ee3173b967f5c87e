"""Language-model scores from bigram counts in a log-frequency Bloom filter.

The filter holds each bigram once for every doubling of its count, so asking for
the first, second, ... doubling until one is missing gives the count back to a
factor of two, always from one side.  The filter is cut into segments by key.
Each segment has as many bits as its bigrams need and answers all texts' questions
where it lies, so the filter grows with the corpus and no worker holds it whole.
Word counts are exact.  Both kinds of counts go back to the blocks of texts that
asked for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.llm.shingles import text_slices, word_hashes
from caseledger.llm.tables import store

#: Stands for the end of a text, and for what precedes its first word.
END = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text in a block.
BLOCK = 16_000_000
#: Bits in the filter for each bigram, and how many of them one doubling sets.
BITS, PROBES = 16, 3
#: How much a text may trust the bigram counts; its score is the mean over all.
TRUST = (0.0, 0.1, 0.3, 0.6, 0.9)
_PREFIX = 40


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words and its end, and how many each text has."""
    words, starts = word_hashes(texts)
    lengths = np.diff(starts)
    tokens = np.full(len(words) + len(lengths), END)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(lengths)), lengths)] = words
    return tokens, lengths + 1


def _bigrams(tokens: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; texts follow one another."""
    before = np.concatenate([[END], tokens[:-1]])
    return _mix(before * np.uint64(0xA0761D6478BD642F) ^ tokens)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


class BloomCounts:
    """One segment of the filter: distinct keys and how often each was learned."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.bits = np.zeros(max(64, BITS * len(keys)), bool)
        doubling = 1
        while len(keys):
            for places in self._places(keys, doubling):
                self.bits[places] = True
            more = counts >= 1 << doubling
            keys, counts, doubling = keys[more], counts[more], doubling + 1

    def _places(self, keys: np.ndarray, doubling: int) -> Iterator[np.ndarray]:
        """Bits that say that a key's count reaches 2 ** (doubling - 1)."""
        h = _mix(keys + np.uint64(doubling * int(END) % (1 << 64)))
        step = (h >> np.uint64(33)) | np.uint64(1)
        for k in range(PROBES):
            yield ((h + np.uint64(k) * step) % np.uint64(len(self.bits))).astype(np.int64)

    def doublings(self, keys: np.ndarray) -> np.ndarray:
        """How many doublings of each key are there; 0 if it was never learned."""
        found = np.zeros(len(keys), np.uint8)
        left = np.arange(len(keys))
        while len(left) and found[left[0]] < 60:
            there = np.ones(len(left), bool)
            for places in self._places(keys[left], int(found[left[0]]) + 1):
                there &= self.bits[places]
            left = left[there]
            found[left] += 1
        return found


def _pack(keys: np.ndarray, shift: int) -> bytes:
    """The 40 bits below a segment's, in five bytes each."""
    low = (keys << np.uint64(64 - shift)) >> np.uint64(64 - _PREFIX)
    return low.view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpack(data: bytes, segment: int, shift: int) -> np.ndarray:
    low = np.zeros((len(data) // 5, 8), np.uint8)
    low[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return (low.reshape(-1).view(np.uint64) << np.uint64(shift - _PREFIX)) | np.uint64(segment << shift)


def language_model_scores(documents: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole text under a model of the rows to learn from.

    ``documents`` has doc_id, text and learn (true for rows to learn from; null
    counts as false); other columns are dropped.  Tokens are the words between
    ASCII white space, A-Z in lower case, and one end; null is an empty text.
    Returns doc_id, learn, n_tokens, n_known (tokens that were learned),
    train_tokens, base_score (words alone, each count raised by 0.1) and score
    (words given the word before; a mixture over several weights of the bigram
    counts, so it is never worse than base_score by more than their number).
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK + 1
    segment_bits = max(4, int(blocks).bit_length())
    shift = 64 - segment_bits
    kinds = pa.schema(
        [("kind", pa.int32()), ("segment", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()), ("tokens", pa.int64()), ("words", pa.int64())]
    )

    def as_table(rows: list[tuple]) -> pa.Table:
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), kinds, strict=True)], schema=kinds)

    def count(table: pa.Table) -> pa.Table:
        """A block's distinct words and bigrams with their counts in rows to learn from, by segment."""
        block = table["block"][0].as_py()
        texts, learn = table["text"].combine_chunks(), table["learn"].to_numpy()
        words: list[tuple] = []
        pairs: list[tuple] = []
        for at, part in text_slices(texts):
            tokens, lengths = _tokens(part)
            learned = np.repeat(learn[at : at + len(part)], lengths).astype(np.int64)
            words.append(_summed(tokens, learned))
            pairs.append(_summed(_bigrams(tokens), learned))
        rows = []
        for kind, found in enumerate((words, pairs)):
            keys, counts = _summed(*(np.concatenate(x) for x in zip(*found, strict=True)))
            segments, starts = np.unique(keys >> np.uint64(shift), return_index=True)
            for s, a, b in zip(segments.tolist(), starts, [*starts[1:], len(keys)], strict=True):
                data = _pack(keys[a:b], shift) if kind else keys[a:b].tobytes()
                rows.append((kind, s, block, data, counts[a:b].astype(np.uint32).tobytes(), None, None))
        return as_table(rows)

    def total(table: pa.Table) -> pa.Table:
        """What each block asked of a segment: its words' total counts, or its bigrams' doublings in the filter."""
        kind, segment = table["kind"][0].as_py(), table["segment"][0].as_py()
        lists = [_unpack(k, segment, shift) if kind else np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32).astype(np.int64)
        keys, counts = _summed(np.concatenate(lists), counts)
        asked = zip(table["block"].to_pylist(), lists, strict=True)
        if kind:
            bloom = BloomCounts(keys[counts > 0], counts[counts > 0])
            return as_table([(1, segment, b, None, bloom.doublings(k).tobytes(), 0, 0) for b, k in asked])
        rows = [(0, segment, b, None, counts[np.searchsorted(keys, k)].tobytes(), 0, 0) for b, k in asked]
        rows[0] = (*rows[0][:5], int(counts.sum()), int((counts > 0).sum()))
        return as_table(rows)

    dealt = documents.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)))
    schema = "kind int, segment int, block long, keys binary, counts binary, tokens long, words long"
    learned = dealt.groupBy("block").applyInArrow(count, schema).groupBy("kind", "segment").applyInArrow(total, schema)
    learned = store(learned, "counts")
    n, v = learned.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    names = ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("segment")  # so the counts are in the order of the block's distinct words and bigrams
        words, pairs = (b"".join(known.filter(pc.equal(known["kind"], k))["counts"].to_pylist()) for k in (0, 1))
        parts = [_tokens(part) for _, part in text_slices(texts["text"].combine_chunks())]
        tokens = np.concatenate([tokens for tokens, _ in parts])
        all_own = np.frombuffer(words, np.int64)[np.unique(tokens, return_inverse=True)[1]]
        doublings = np.frombuffer(pairs, np.uint8)[np.unique(_bigrams(tokens), return_inverse=True)[1]]
        columns: list[tuple] = []
        at = 0
        for part, lengths in parts:
            own, both = all_own[at : at + len(part)], (1 << doublings[at : at + len(part)].astype(np.int64)) >> 1
            at += len(part)
            starts = np.cumsum(lengths) - lengths
            before = np.concatenate([own[-1:], own[:-1]])  # the last token is an end, as before the first one
            alone = (own + 0.1) / (n + 0.1 * (v + 1))
            after = np.minimum(both, np.minimum(own, before)) / np.maximum(before, 1)
            sums = np.stack([np.add.reduceat(np.log10((1 - t) * alone + t * after), starts) for t in TRUST])
            most = sums.max(0)
            columns.append((lengths, np.add.reduceat((own > 0).astype(np.int64), starts), sums[0], most + np.log10(np.mean(10 ** (sums - most), 0))))
        lengths, n_known, base, scores = (np.concatenate(c) for c in zip(*columns, strict=True))
        return pa.table([texts["doc_id"], texts["learn"], pa.array(lengths), pa.array(n_known), pa.array(np.full(len(base), n)), pa.array(base), pa.array(scores)], names=names)

    lists = learned.select("kind", "segment", "block", "counts")
    result = "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(lists.groupBy("block")).applyInArrow(score, result)
