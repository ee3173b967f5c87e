"""Passages that occurred earlier in the corpus, found on sampled, sorted suffixes.

Every 100-byte string is represented by one suffix inside it, at its least
hashed 32-byte word.  Equal strings choose it alike, so only the sampled
suffixes have to be sorted; the order of all strings around one of them is
derived from its neighbourhood.  Where a word is very frequent, places with equal
surroundings are put together first: the earliest stands for all, and the others
are repeats as a whole.  Sorting and grouping are Spark's, on disk when memory is
short.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseledger.llm.tables import frees_memory, join_small, store, store_by

#: Bytes of a string that must not occur twice, and of the word that samples it.
LENGTH, WORD = 100, 32
#: Bytes of such strings that may lie before the sampled word.
_BEFORE = LENGTH - WORD
_BUFFER = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
#: Sampled suffixes that one task compares.
_BUCKET = 100_000
#: Places of a word from which equal surroundings are put together first.
COMMON = 100
#: Different surroundings of a word from which its strings are compared by their hashes alone.
VARIED = 10_000


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two random values of each byte; powers of the base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    one = np.ones(1, np.uint64)
    powers = [np.cumprod(np.concatenate([one, np.full(_BUFFER, b, np.uint64)]), dtype=np.uint64) for b in (_BASE, inverse)]
    return np.random.default_rng(9).integers(0, 1 << 63, (2, 256), np.uint64), *powers


def _word_hashes(data: np.ndarray, width: int = WORD, which: int = 0) -> np.ndarray:
    """One of two hashes of the ``width`` bytes from each place on."""
    values, powers, inverse = _tables()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[which][data] * powers[: len(data)], dtype=np.uint64)])
    h = (sums[width:] - sums[:-width]) * inverse[: len(data) - width + 1]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _choices(text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """By stretches of a text: where it starts, its bytes, its words' hashes, and the word that samples each string."""
    step = _BUFFER - LENGTH
    for at in range(0, len(text) - LENGTH + 1, step):
        data = np.frombuffer(text[at : at + step + LENGTH - 1], np.uint8)
        h = _word_hashes(data)
        least = (h & ~np.uint64(_BUFFER - 1)) | np.arange(len(h), dtype=np.uint64)
        width = 1
        while width <= _BEFORE:  # doubles the strip that each value is the least of
            more = min(width, _BEFORE + 1 - width)
            least = np.minimum(least[:-more], least[more:])
            width += more
        yield at, data, h, (least & np.uint64(_BUFFER - 1)).astype(np.int64)


def sampled_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that sample the strings of a text, ascending, and their hashes."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at, _, h, choice in _choices(text):
        chosen = np.zeros(len(h), bool)
        chosen[choice] = True
        found = np.flatnonzero(chosen)
        places.append(found + at)
        hashes.append(h[found])
    places_, first = np.unique(np.concatenate(places), return_index=True)
    return places_, np.concatenate(hashes)[first]


@frees_memory
def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(found: list) -> pa.RecordBatch:
        ids, places, hashes = zip(*found, strict=True)
        return pa.record_batch(
            [pa.array(np.repeat(ids, [len(p) for p in places]), pa.int64()), pa.array(np.concatenate(places), pa.int32()), pa.array(np.concatenate(hashes).view(np.int64))],
            names=["doc_id", "place", "word"],
        )

    for batch in batches:
        found, size = [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            found.append((doc_id, *sampled_places(text.as_py())))
            size += len(found[-1][1])
            if size > 200_000:
                yield rows(found)
                found, size = [], 0
        if found:
            yield rows(found)


@frees_memory
def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each sampled place, the bytes of all strings around it, padded at the text's ends."""
    names = ["doc_id", "place", "word", "around", "size"]
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, text, samples in zip(batch["doc_id"].to_pylist(), batch["text"], batch["samples"], strict=True):
            text = text.as_py()
            padded = bytes(_BEFORE) + text + bytes(LENGTH)
            rows += [(doc_id, s["place"], s["word"], padded[s["place"] : s["place"] + _BEFORE + LENGTH], len(text)) for s in samples.as_py()]
            if len(rows) > 50_000:
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=names)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=names)


@frees_memory
def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each sampled place, the stretch of all strings around it and a digest of what it holds."""
    names = ["doc_id", "place", "word", "start", "end", "content"]
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, text, samples in zip(batch["doc_id"].to_pylist(), batch["text"], batch["samples"], strict=True):
            text = memoryview(text.as_buffer())
            for s in samples.as_py():
                start, end = max(s["place"] - _BEFORE, 0), min(s["place"] + LENGTH, len(text))
                content = blake2b(text[start:end], digest_size=16, salt=bytes([s["place"] - start])).digest()
                rows.append((doc_id, s["place"], s["word"], start, end, content))
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=names)


def _equal_surroundings(originals: DataFrame, samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans around places whose surroundings occur earlier, and the places where surroundings occur first.

    Partial aggregates find the earliest place, so surroundings that very many
    texts share are no task's burden, and each later place gives one span.
    """
    rows = samples.agg(F.sum(F.size("samples"))).first()[0]
    texts = join_small(originals, samples, "doc_id", "inner", rows=rows // 2).select("doc_id", "text", "samples")
    places = store(texts.mapInArrow(_contents, "doc_id long, place long, word long, start long, end long, content binary"), "surroundings")
    firsts = places.groupBy("content").agg(F.min(F.struct("doc_id", "place", "word")).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = store(firsts, "first-surroundings")
    later = join_small(places, firsts.where("n > 1").drop("n"), "content", "inner").where(F.struct("doc_id", "place", "word") > F.col("first"))
    return later.where(F.col("end") - F.col("start") >= LENGTH).select("doc_id", "start", "end"), firsts.select("first.*")


@frees_memory
def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Start and both hashes of each string that is sampled by one of the given places of its text."""
    for batch in batches:
        for doc_id, text, places in zip(batch["doc_id"].to_pylist(), batch["text"], batch["places"], strict=True):
            places = places.values.to_numpy()
            for at, data, _, choice in _choices(text.as_py()):
                start = np.flatnonzero(np.isin(choice + at, places))
                hashes = [pa.array(_word_hashes(data, LENGTH, which)[start].view(np.int64)) for which in (0, 1)]
                yield pa.record_batch([pa.array(np.full(len(start), doc_id, np.int64)), pa.array(start + at), *hashes], names=["doc_id", "start", "string", "check"])


def _repeated_strings(originals: DataFrame, places: DataFrame) -> DataFrame:
    """Spans whose strings occur earlier, of the strings sampled at ``places`` (doc_id and an array).

    The earliest place of each string is found by partial aggregates, and only
    strings that occur twice are joined back, so a common one is no task's burden.
    """
    strings = join_small(originals, places, "doc_id", "inner", rows=places.count() * 20).select("doc_id", "text", "places")
    strings = strings.mapInArrow(_strings, "doc_id long, start long, string long, check long")
    place = F.struct("doc_id", "start")
    firsts = store(strings.groupBy("string", "check").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "strings")
    later = join_small(strings, firsts, ["string", "check"], "inner").where(place > F.col("first")).select("doc_id", "start")
    run = F.col("start") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy("start"))  # the same for starts in a row
    return later.withColumn("run", run).groupBy("doc_id", "run").agg(F.min("start").alias("start"), (F.max("start") + LENGTH).alias("end")).select("doc_id", "start", "end")


def _repeated(table: pa.Table) -> pa.Table:
    """Spans of bytes whose strings occur earlier, from all suffixes with the same sampled words."""
    table = table.sort_by([("doc_id", "ascending"), ("place", "ascending")])
    doc_id, place, size = (table[c].to_numpy() for c in ("doc_id", "place", "size"))
    values, powers, inverse = _tables()
    around = np.ascontiguousarray(np.frombuffer(b"".join(table["around"].to_pylist()), np.uint8).reshape(len(table), -1).T)
    new = np.concatenate([[True], (doc_id[1:] != doc_id[:-1]) | (place[1:] != place[:-1])])
    row = np.cumsum(new)  # rows given twice are one suffix
    seen = np.zeros((len(table), _BEFORE + 3), bool)
    h, check = (np.zeros(len(table), np.uint64) for _ in range(2))
    for k in range(LENGTH):
        h += values[0][around[k]] * powers[k]
        check += values[1][around[k]] * powers[k]
    for start in range(_BEFORE + 1):
        at = place - _BEFORE + start
        inside = np.flatnonzero((at >= 0) & (at + LENGTH <= size))
        order = inside[np.argsort(h[inside], kind="stable")]
        if len(order):
            one, two = h[order], check[order]
            first = np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])
            earliest = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
            seen[order, start + 1] = row[earliest] != row[order]
        if start < _BEFORE:
            out, into, last = around[start], around[start + LENGTH], powers[LENGTH - 1]
            h = (h - values[0][out]) * inverse[1] + values[0][into] * last
            check = (check - values[1][out]) * inverse[1] + values[1][into] * last
    change = seen[:, 1:] != seen[:, :-1]
    who, edge = np.nonzero(change)  # by row: start, end, start, end ...
    who, start, end = who[::2], edge[::2], edge[1::2]
    base = place[who] - _BEFORE
    return pa.table({"doc_id": pa.array(doc_id[who]), "start": pa.array(base + start, pa.int64()), "end": pa.array(base + end - 1 + LENGTH, pa.int64())})


def _whole(text: bytes, start: int, end: int) -> tuple[int, int]:
    """The span with the rest of characters that it begins or ends in."""
    while 0 < start < len(text) and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def _cut(whole_characters: bool):
    """Merges each text's spans and takes them out."""

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans, kept = [], []
            for text, found in zip(batch["text"], batch["found"], strict=True):
                text, merged = text.as_py(), []
                for s in found.as_py() or ():
                    start, end = _whole(text, s["start"], s["end"]) if whole_characters else (s["start"], s["end"])
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], end)
                    else:
                        merged.append({"start": start, "end": end})
                edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(text)]
                spans.append(merged)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if merged else text)
            yield pa.record_batch([batch["doc_id"], pa.array(spans, kind), pa.array(kept, pa.binary())], names=["doc_id", "spans", "kept"])

    return cut


def remove_repeats(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Take out every byte covered by a 100-byte string that also starts earlier.

    Earlier is a smaller doc_id, or a smaller place in the same text; what
    counts are the given texts, not what is left of them.  Returns doc_id, spans
    (start and end of each run taken out, in UTF-8 bytes) and kept (the other
    bytes).  A cut may fall inside a character; with ``whole_characters`` the rest
    of that character goes too.  Other columns are dropped.
    Null counts as empty.  Rows without an id stay whole and are nobody's
    earlier text; rows that share an id are not compared at the same place.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Later copies of a whole text go at once, and nothing else is compared with them.
    named = store_by(texts.where("doc_id IS NOT NULL"), "doc_id", "texts")
    long = named.where(F.octet_length("text") >= LENGTH)
    contents = store(long.select("doc_id", F.octet_length("text").cast("long").alias("end"), F.md5("text").alias("content")), "contents")
    firsts = contents.groupBy("content").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = store(contents.join(firsts, "content").where("doc_id > first").select("doc_id", F.lit(0).cast("long").alias("start"), "end"), "copies")
    originals = join_small(long, copies.select("doc_id"), "doc_id", "left_anti")

    samples = store(originals.mapInArrow(_samples, "doc_id long, place int, word long"), "words")
    words = store(samples.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-words")
    spans, common, sample = copies, F.col("n") >= COMMON, F.struct("place", "word")
    by_text = samples.join(words, "word").groupBy("doc_id")
    sampled = store(by_text.agg(F.collect_list(F.when(~common, sample)).alias("samples"), F.collect_list(F.when(common, sample)).alias("common")), "samples")
    if not words.where(common).isEmpty():
        later, firsts = _equal_surroundings(originals, sampled.where(F.size("common") > 0).select("doc_id", F.col("common").alias("samples")))
        still = store(firsts.groupBy("word").count().where(F.col("count") >= VARIED).select("word"), "varied-words")
        spans = spans.unionByName(later)
        if not still.isEmpty():
            varied = join_small(firsts, still, "word", "left_semi").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
            spans = spans.unionByName(_repeated_strings(originals, store(varied, "varied-places")))
        firsts = join_small(firsts, still, "word", "left_anti").withColumn("place", F.col("place").cast("int"))
        firsts = firsts.groupBy("doc_id").agg(F.collect_list(sample).alias("firsts"))
        both = F.concat("samples", F.coalesce("firsts", F.array().cast(firsts.schema["firsts"].dataType)))
        sampled = sampled.join(firsts, "doc_id", "left").select("doc_id", both.alias("samples"))
    sampled = store(sampled.where(F.size("samples") > 0).select("doc_id", "samples"), "compared-samples")
    n = sampled.agg(F.coalesce(F.sum(F.size("samples")), F.lit(0))).first()[0]
    around = join_small(originals, sampled, "doc_id", "inner", rows=n // 2).mapInArrow(_surroundings, "doc_id long, place long, word long, around binary, size long")
    buckets = around.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(n // _BUCKET + 1)))
    spans = spans.unionByName(buckets.groupBy("bucket").applyInArrow(_repeated, "doc_id long, start long, end long"))
    found = store(spans.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("found")), "spans")
    rows = found.agg(F.coalesce(F.sum(F.size("found")), F.lit(0))).first()[0]
    cut = join_small(named, found, "doc_id", rows=rows // 2).select("doc_id", "text", "found")
    cut = cut.unionByName(texts.where("doc_id IS NULL").withColumn("found", F.lit(None).cast(found.schema["found"].dataType)))
    return cut.mapInArrow(_cut(whole_characters), "doc_id long, spans array<struct<start: long, end: long>>, kept binary")
