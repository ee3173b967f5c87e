"""Groups of near-duplicate texts by circulant MinHash and exact comparison.

One permutation spreads a text's shingles over a circle, a second one gives
every place on it a rank.  Turning the second by one place at a time yields all
coordinates of the signature, so two permutations do the work of many.  Texts
that agree in a band of coordinates are candidates; whether they are linked is
decided on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.llm.shingles import shingle_sets
from caseledger.llm.tables import frees_memory, join_small, store
from caseledger.operators.graph import connected_components

#: A pair at a similarity of 0.75 shares a band with a probability of 0.9997.
BANDS, ROWS = 30, 5
#: Places on the circle, as a power of two.
CIRCLE_BITS = 20
#: Estimated similarity from which texts in one band belong to a candidate
#: group; the estimate has a standard deviation of 0.04.
LOOSE = 0.45
#: Agreement of a text's sketch with another one's from which the other stands in
#: for it: what agrees with the text by 0.6 or more then agrees with the other by LOOSE.
CLOSE = 0.85
#: Sketches of one band that one task compares with as many others.
SKETCHES = 4_000
#: Shingles that one task compares with as many others.
BLOCK = 1_000_000


@cache
def _turned_ranks() -> np.ndarray:
    """Row i: the ranks of place i under each of the turned permutations."""
    ranks = np.random.default_rng(20).permutation(1 << CIRCLE_BITS).astype(np.uint32)
    turns = BANDS * ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: turns - 1]]), turns)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least rank of a non-empty shingle set under every turn."""
    spread = (shingles ^ (shingles >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    places = (spread >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    parts = [_turned_ranks()[places[i : i + 10_000]].min(0) for i in range(0, len(places), 10_000)]
    return np.min(parts, 0)


@frees_memory
def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salt = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        rows = []
        for shingles in shingle_sets(batch["text"]):
            if not len(shingles):
                rows.append((0, None, None, None))
                continue
            ranks = signature(shingles)
            key = salt
            for part in ranks.reshape(BANDS, ROWS).T:
                key = (key ^ part) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(32)
            rows.append((len(shingles), hashlib.md5(shingles.tobytes()).digest(), key.view(np.int64), ranks.astype(np.uint8).tobytes()))
        n, content, bands, sketch = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.record_batch(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array(content, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
            names=["doc_id", "n_shingles", "content", "bands", "sketch"],
        )


@frees_memory
def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share in which the sketches of each pair (a, b) agree."""
    for batch in batches:
        one, two = (_sketches(batch[c]) for c in ("sketch", "other"))
        yield pa.record_batch([batch["a"], batch["b"], pa.array((one == two).mean(1))], names=["a", "b", "agreement"])


def _sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)


def _met(table: pa.Table) -> pa.Table:
    """Links that connect texts of one band as all pairs of a text in turn and an agreeing other would.

    A text whose sketch is close to one that had its turn needs none of its own.
    """
    table = table.sort_by("a")
    turn = table["turn"].to_numpy()
    ids, sketches = table["a"].to_numpy(), _sketches(table["sketch"])
    others, other_ids, turns, turn_ids = sketches[~turn], ids[~turn], sketches[turn], ids[turn]
    group, waiting, found = np.arange(len(others)), np.ones(len(turns), bool), []
    for k, one in enumerate(turns):
        if waiting[k]:
            agreeing = np.flatnonzero((others == one).mean(1) >= LOOSE)
            groups, member = np.unique(group[agreeing], return_index=True)
            found += [(turn_ids[k], other_ids[m]) for m in agreeing[member]]
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
            waiting &= (turns == one).mean(1) < CLOSE
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _candidates(alike: DataFrame) -> DataFrame:
    """Links (a, b) that connect all texts with a common band and agreeing sketches.

    Every text is compared with the least one of each of its bands.  Those that
    this head rejects are compared with the band's other texts, except those so
    close to the head that nothing it rejects can be like them.
    """
    banded = alike.select(F.col("first").alias("a"), F.explode("bands").alias("band"))
    heads = store(banded.groupBy("band").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "bands")
    headed = store(join_small(banded, heads, "band", "inner").where("a <> b"), "headed")
    sketches = alike.select("first", "sketch")
    rows = 5 * alike.count()  # a sketch is as large as several numbers
    pairs = headed.select("a", "b").distinct()
    pairs = join_small(join_small(pairs, sketches.toDF("a", "sketch"), "a", "inner", rows), sketches.toDF("b", "other"), "b", "inner", rows)
    compared = store(pairs.mapInArrow(_agreement, "a long, b long, agreement double"), "agreement")

    far = F.col("agreement") < LOOSE
    apart = store(join_small(headed, compared.where(F.col("agreement") < CLOSE), ["a", "b"], "inner").select("a", "band", far.alias("turn")), "apart")
    blocks = apart.groupBy("band").agg(F.count_if("turn").alias("turns"), F.count(F.lit(1)).alias("others")).where("turns > 0 AND others > 1")
    blocks = store(blocks.select("band", *(F.ceil(F.col(c) / SKETCHES).cast("int").alias(c) for c in ("turns", "others"))), "band-blocks")
    dealt = join_small(apart, blocks, "band", "inner")

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("a"), F.col(blocks)).cast("int")

    def each(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    turns = dealt.where("turn").select("a", "band", "turn", own("turns").alias("i"), each("others").alias("j"))
    others = dealt.select("a", "band", F.lit(False).alias("turn"), each("turns").alias("i"), own("others").alias("j"))
    met = join_small(turns.unionByName(others), sketches.toDF("a", "sketch"), "a", "inner", rows).groupBy("band", "i", "j").applyInArrow(_met, "a long, b long")
    return compared.where(~far).select("a", "b").unionByName(met)


def links_within(sets: list[np.ndarray], percent: int = 75) -> Iterator[tuple[int, int]]:
    """Links that connect sets exactly as all links of at least this similarity would.

    Each set in turn is compared with all others, but sets that are already in
    the largest group need no turn of their own.
    """
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    group, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    while True:
        largest = np.bincount(group).argmax()
        turn = np.flatnonzero(waiting & (group != largest))
        if not len(turn):
            return
        one = int(turn[0])
        waiting[one] = False
        mark = np.zeros(len(values), np.int32)
        mark[codes[starts[one] : starts[one + 1]]] = 1
        common = np.add.reduceat(mark[codes], starts[:-1])
        linked = 100 * common >= percent * (sizes + sizes[one] - common)
        for other in np.unique(group[linked & (group != group[one])]):
            yield one, int(np.flatnonzero(linked & (group == other))[0])
            group[group == other] = group[one]


def _links(table: pa.Table) -> pa.Table:
    """Exact links among the texts of one block or pair of blocks."""
    ids = table["doc_id"].to_pylist()
    found = list(links_within(list(shingle_sets(table["text"].combine_chunks()))))
    return pa.table({"a": pa.array([ids[i] for i, _ in found], pa.int64()), "b": pa.array([ids[j] for _, j in found], pa.int64())})


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The group of near-duplicates of every text.

    Texts are linked when their sets of five-word shingles have a similarity of
    0.75 or more; a group is all that links reach.  Returns doc_id, n_shingles,
    component_id (least doc_id of the group) and kept (true for that row); other
    columns are dropped.  Texts without words, or null, are alone.  Ids must
    differ; a null id is never a group's name unless it is alone.

    Texts with equal sets are compared once, and only the texts of candidate
    groups are moved: to tasks that each compare two blocks of bounded size.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, content binary, bands array<long>, sketch binary"
    signed = store(documents.mapInArrow(_signatures, schema), "signatures")
    alike = signed.where("n_shingles > 0").groupBy("content", "bands", "sketch", "n_shingles").agg(F.min("doc_id").alias("first"))
    alike = store(alike.where("first IS NOT NULL"), "contents")

    groups = connected_components(_candidates(alike))

    # A group's texts are dealt to blocks, and each pair of blocks is one task's work.
    members = store(groups.join(alike.select(F.col("first").alias("node"), "n_shingles"), "node"), "members")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.select(F.col("node").alias("doc_id"), "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = store(dealt.select("doc_id", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")), "blocks")
    texts = join_small(documents, dealt, "doc_id", "inner")
    links = texts.groupBy("component", "i", "j").applyInArrow(_links, "a long, b long")
    found = connected_components(links).select(F.col("node").alias("first"), "component")

    named = store(alike.join(found, "first", "left").select("content", F.coalesce("component", "first").alias("component_id")), "components")
    return (
        join_small(signed.select("doc_id", "n_shingles", "content"), named, "content")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
