"""Pack tokenized texts into fixed-length training sequences.

The packing is planned on the number of pieces of each length, so the plan is
as small for a billion documents as for a thousand: the longest pieces are
completed by a single length, a pair or a triple that fills their gap exactly,
for as many sequences as the counts allow, and what has no exact complement
goes where it fits best.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseledger.llm.tables import frees_memory, store

#: How byte-level BPE vocabularies split a text before merging bytes.
BYTE_BPE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's token for the end of a text, which texts can hold too, and its id.
END_OF_TEXT = {"<|endoftext|>": 50256}

#: Rows of one length are numbered in so many independent groups.
NUMBERING_GROUPS = 64


def tokenized_pieces(documents: DataFrame, ranks: bytes, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every whole text, cut into pieces of at most ``capacity``.

    ``ranks`` is the content of a rank file (base64 token and id per line).
    ``<|endoftext|>`` in a text is one token.  ``end_id`` follows each text.  Only a longer text is cut; its first piece
    takes the remainder, the others are full.  Null and empty texts give one
    piece that holds the end id alone.  Returns doc_id, piece, start, length
    and ids (little-endian unsigned 32-bit), and no other column.
    """

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        table = {base64.b64decode(t): int(i) for t, i in (x.split() for x in ranks.splitlines() if x)}
        encoding = tiktoken.Encoding("ranks", pat_str=BYTE_BPE_SPLIT, mergeable_ranks=table, special_tokens=END_OF_TEXT)
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*encoding.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                    start = end
                size += 4 * len(ids)
                if size > 8_000_000:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds.values(), strict=True)], names=list(kinds))


class _Plan:
    """Runs of equal placements: piece number n of a length goes to a sequence and offset."""

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.free = counts.astype(np.int64).copy()
        self.next = np.zeros_like(self.free)
        self.sequences = 0
        #: length, first number, first sequence, offset, pieces in a row per sequence
        self.runs: list[tuple[int, int, int, int, int]] = []

    def place(self, length: int, sequence: int, offset: int, per: int, sequences: int) -> None:
        """Put the next ``per`` pieces of a length one after another into each of some sequences."""
        self.runs.append((length, int(self.next[length]), sequence, offset, per))
        self.next[length] += per * sequences

    def pair(self, gap: int) -> tuple[int, ...] | None:
        """Two free lengths with this sum, the first as long as possible."""
        if gap < 2:
            return None
        first = np.arange(gap - 1, (gap - 1) // 2, -1)
        fits = (self.free[first] > 0) & (self.free[gap - first] > np.where(2 * first == gap, 1, 0))
        k = int(fits.argmax())
        return (int(first[k]), gap - int(first[k])) if fits[k] else None

    def complement(self, gap: int, longest: int) -> tuple[int, ...] | None:
        """One, two or three free lengths that fill the gap exactly."""
        if gap > 3 * longest:
            return None
        if self.free[gap] > 0:
            return (gap,)
        if found := self.pair(gap):
            return found
        for first in np.flatnonzero(self.free[: gap - 1])[::-1]:
            if 3 * first < gap:
                return None
            self.free[first] -= 1
            rest = self.pair(gap - int(first))
            self.free[first] += 1
            if rest:
                return (int(first), *rest)
        return None

    def fill_exactly(self) -> np.ndarray:
        """Use up exact combinations, longest pieces first; returns the counts left over."""
        left = np.zeros_like(self.free)
        for length in range(self.capacity, 0, -1):
            while self.free[length]:
                self.free[length] -= 1
                rest = self.complement(self.capacity - length, length) if length < self.capacity else ()
                self.free[length] += 1
                if rest is None:
                    left[length], self.free[length] = self.free[length], 0
                    break
                parts = Counter((length, *rest))
                times = int(min(self.free[x] // n for x, n in parts.items()))
                offset = 0
                for x, n in parts.items():
                    self.place(x, self.sequences, offset, n, times)
                    self.free[x] -= n * times
                    offset += n * x
                self.sequences += times
        return left

    def fit_best(self, left: np.ndarray) -> None:
        """Put what is left, longest first, where the least room remains."""
        rooms: dict[int, list[tuple[int, int]]] = {self.capacity: []}
        for length in np.flatnonzero(left)[::-1].tolist():
            n = int(left[length])
            while n:
                room = min((r for r, open_ in rooms.items() if r >= length and open_), default=self.capacity)
                if rooms[room]:
                    first, sequences = rooms[room].pop()
                else:
                    first, sequences = self.sequences, -(-n // (room // length))
                    self.sequences += sequences
                per = min(room // length, n)
                used = min(sequences, n // per)
                self.place(length, first, self.capacity - room, per, used)
                rooms.setdefault(room - per * length, []).append((first, used))
                if used < sequences:
                    rooms[room].append((first + used, sequences - used))
                n -= per * used


def plan_packing(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Placements for ``counts[length]`` pieces of each length, and the number of sequences.

    The placements are rows (length, first number, sequence, offset, pieces
    per sequence); each uses up a length or a group of equal gaps, so there
    are at most a few for each length.
    """
    plan = _Plan(counts)
    plan.fit_best(plan.fill_exactly())
    return np.array(sorted(plan.runs), np.int64).reshape(-1, 5), plan.sequences


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with doc_id, piece and length.

    Every piece (``length`` from 1 to ``capacity``) gets a place, without gaps
    or overlaps.  Pieces of one length are interchangeable: each takes the
    place of its number among them.  They are numbered in groups dealt by key,
    so one very common length is not the work of one task.  Other columns are
    carried along, except earlier ones named like the two new ones; repeated
    rows are pieces of their own.  An empty table gives an empty table.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_GROUPS)))
    sizes = store(grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n")), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect():  # a row per length
        counts[row["length"]] = row["n"]
    runs, _ = plan_packing(counts)
    key = (runs[:, 0] << 44) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(key, (length.to_numpy(np.int64) << 44) + number.to_numpy(np.int64), "right") - 1
        _, first, sequence, offset, per = runs[at].T
        later, beside = np.divmod(number.to_numpy(np.int64) - first, per)
        return pd.DataFrame({"sequence_id": sequence + later, "offset": offset + beside * length.to_numpy(np.int64)})

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    own = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    numbered = grouped.withColumn("_own", own).join(firsts, ["length", "_group"])
    placed = numbered.withColumn("_at", place("length", F.col("_first") + F.col("_own")))
    return placed.select(*pieces.columns, "_at.sequence_id", "_at.offset")
