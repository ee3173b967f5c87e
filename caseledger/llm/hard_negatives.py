"""Hard negatives: rows of another label that score just below an anchor's positives.

Both searches are threshold joins.  An inverted index of each block of rows
leaves out the dimensions in which a row can't reach the threshold by itself;
partial scores are added up along the index and rows are given up as soon as
what is left of the vectors can't lift them over it.  Thresholds start high and
are lowered for the anchors that have not found enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.llm.tables import frees_memory, store
from caseledger.llm.vectors import (
    BLOCK,
    QUERY_BLOCK,
    block_pairs,
    complete_vectors,
    everywhere,
    first_of,
    lists,
    matrix,
    one_row_per_id,
    pack_blocks,
    spread,
    whole,
)

#: Thresholds for positives, as shares of an anchor's score with itself; the last round takes any score.
POSITIVE_ROUNDS = (0.8, 0.4, 0.2, None)
#: Dimensions that are added up between two looks at what is still in reach.
STEP = 16


def _left(x: np.ndarray) -> np.ndarray:
    """Length of each row's rest from every dimension on, and zero behind the last."""
    squares = np.cumsum(np.square(x[:, ::-1]), axis=1)[:, ::-1]
    return np.sqrt(np.c_[squares, np.zeros(len(x))])


def pairs_above(a: np.ndarray, floors: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and inner products of all pairs of rows of ``a`` and ``b`` that reach the floor of ``a``'s row.

    Components are whole numbers, so scores below 2**53 are exact.
    """
    by_weight = np.argsort(-np.square(b).sum(axis=0), kind="stable")
    a, b = a[:, by_weight], b[:, by_weight]
    left_a, left_b = _left(a), _left(b)
    need = floors - 0.5 - 1e-12 * left_a[:, 0] * left_b[:, 0].max()
    d = a.shape[1]
    # Dimensions of a row that the index needs: behind them, no query can reach its floor by the rest alone.
    indexed = (left_b * left_a.max(axis=0) >= need.min()).sum(axis=1) if need.min() > 0 else np.full(len(b), d + 1)
    alive = np.argsort(-indexed, kind="stable")
    scores = np.zeros((len(a), len(alive)))
    for start in range(0, d, STEP):
        end = min(start + STEP, d)
        posted = int(np.searchsorted(-indexed[alive], -start, side="left"))  # rows with an entry here come first
        scores[:, :posted] += a[:, start:end] @ b[alive[:posted], start:end].T
        seen = np.where(np.arange(len(alive)) < posted, end, 0)
        if posted < len(alive):
            seen[posted:] = np.minimum(-(-indexed[alive[posted:]] // STEP) * STEP, d)
        reach = (scores + left_a[:, seen] * left_b[alive, seen] >= need[:, None]).any(axis=0)
        alive, scores = alive[reach], scores[:, reach]
    scores = a @ b[alive].T
    i, j = np.nonzero(scores >= floors[:, None])
    return i, alive[j], scores[i, j]


def _first(i: np.ndarray, k: int) -> np.ndarray:
    """Which of the sorted group numbers are among the first ``k`` of their group."""
    return np.arange(len(i)) - np.searchsorted(i, i) < k


def _joined(anchors: DataFrame, blocks: DataFrame, parts: int, count: int, choose, columns: str) -> DataFrame:
    """What ``choose`` keeps of the pairs over their anchors' floors, as rows.

    ``anchors`` has vec_id, label, vector and bounds, of which the first is the floor.
    """

    @frees_memory
    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                anchor_ids, ids = whole(row["query_vec_id"]), whole(row["vec_id"])
                bounds = matrix(row["query_bounds"], len(anchor_ids))
                i, j, scores = pairs_above(matrix(row["query_vector"], len(anchor_ids)), bounds[:, 0], matrix(row["vector"], len(ids)))
                order = np.lexsort((ids[j], -scores, i))
                i, j, scores = i[order], j[order], scores[order]
                same = whole(row["query_label"])[i] == whole(row["label"])[j]
                found = choose(i, scores, same, anchor_ids[i] != ids[j], bounds)
                counts = np.bincount(i[found[0]], minlength=len(anchor_ids))
                values = [ids[j[found[0]]], scores[found[0]].astype(np.int64), *found[1:]]
                yield pa.RecordBatch.from_arrays([pa.array(anchor_ids), *[lists(v, counts) for v in values]], names)

    names = ["anchor_id", *columns.split()]
    queries = pack_blocks(everywhere(anchors, parts), F.lit(-(-count // QUERY_BLOCK)))
    found = block_pairs(queries, blocks).mapInArrow(compare, "anchor_id long, " + ", ".join(f"{c} array<long>" for c in names[1:]))
    return found.select("anchor_id", F.inline(F.arrays_zip(*names[1:])))


def _positives(k: int):
    def choose(i, scores, same, other, bounds):
        at = np.flatnonzero(same & other)
        return (at[_first(i[at], k)],)

    return choose


def _negatives(k: int, easiest: int):
    def choose(i, scores, same, other, bounds):
        picked, windows = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for w in range(1, bounds.shape[1]):
            top = bounds[i, w]
            at = np.flatnonzero(~same & (scores <= top) & (100 * scores >= easiest * top))
            at = at[_first(i[at], k)]
            picked.append(at)
            windows.append(np.full(len(at), w))
        picked, windows = np.concatenate(picked), np.concatenate(windows)
        order = np.argsort(i[picked], kind="stable")
        return picked[order], windows[order]

    return choose


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, easiest: int = 80,
    steps: int = 256, key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its nearest ``positives``, the hardest ``negatives``.

    Components are counted in steps of 1/``steps``, rounded down, and a score
    is the inner product with the anchor.  Positives are the other rows of the
    anchor's label with the highest scores.  A negative has another label and
    scores at most as high as the positive and at least ``easiest`` percent of
    that.  Higher scores come first, ties by smaller id.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without a label, and vectors that are missing, of another length than
    most, or hold a missing or non-finite component take no part; rows that
    share an id count once.  An anchor whose label no other row has, and a
    positive with a negative score, give no rows; neither does an empty table.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(label).isNotNull()).select(
        F.col(key).cast("long").alias("vec_id"), F.xxhash64(label).alias("label"), F.transform(vector, lambda c: c.cast("double")).alias("vector"), is_anchor.alias("anchor")
    )
    rows = one_row_per_id(complete_vectors(rows, "vector"), "vec_id")
    rows = store(rows.withColumn("vector", F.transform("vector", lambda c: F.floor(c * steps).cast("double"))), "whole-vectors")
    count = rows.count()
    parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), count // 1024))
    blocks = store(pack_blocks(spread(rows.drop("anchor"), parts), F.lit(max(1, -(-count // (parts * BLOCK))))), "vector-blocks")
    anchors = rows.where("anchor").drop("anchor")

    found = None
    rest = anchors
    own = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    for share in POSITIVE_ROUNDS:
        n = rest.count()
        if not n:
            break
        floor = F.lit(float("-inf")) if share is None else own * share
        near = _joined(rest.withColumn("bounds", F.array(floor)), blocks, parts, n, _positives(positives), "positive_id score")
        near = store(first_of(near, positives, ["anchor_id"], "positive_id"), "positives")
        full = near.groupBy("anchor_id").count().where((F.col("count") == positives) | F.lit(share is None)).select("anchor_id")
        done = near.join(full, "anchor_id", "left_semi")
        found = done if found is None else found.unionByName(done)
        rest = store(rest.join(full.withColumnRenamed("anchor_id", "vec_id"), "vec_id", "left_anti"), "anchors")
    if found is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")

    near = store(found.where("score >= 0").select("anchor_id", F.col("rank").alias("window"), "positive_id", F.col("score").alias("positive_score")), "positives")
    tops = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda w: F.coalesce(F.get(F.col("tops"), w - 1), F.lit(-1)).cast("double"))
    tops = near.groupBy("anchor_id").agg(F.reverse(F.array_sort(F.collect_list("positive_score"))).alias("tops")).select(F.col("anchor_id").alias("vec_id"), tops.alias("tops"), F.array_min("tops").alias("least"), F.size("tops").alias("windows"))
    rest, out = store(anchors.hint("merge").join(tops, "vec_id"), "anchors"), None  # vectors are many times larger than their files
    for share in (0.95, 0.9, easiest / 100):
        n = rest.count()
        if not n:
            break
        last = share == easiest / 100
        bounds = F.concat(F.array(F.floor(F.col("least") * share).cast("double")), "tops")
        hard = _joined(rest.select("vec_id", "label", "vector", bounds.alias("bounds")), blocks, parts, n, _negatives(negatives, easiest), "negative_id score window")
        hard = store(first_of(hard, negatives, ["anchor_id", "window"], "negative_id"), "negatives")
        full = hard.groupBy(F.col("anchor_id").alias("vec_id")).count().join(rest.select("vec_id", "windows"), "vec_id")
        full = full.where((F.col("count") == negatives * F.col("windows")) | F.lit(last)).select("vec_id")
        done = hard.join(full.withColumnRenamed("vec_id", "anchor_id"), "anchor_id", "left_semi")
        out = done if out is None else out.unionByName(done)
        rest = store(rest.join(full, "vec_id", "left_anti"), "anchors")
    if out is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return near.join(out.withColumn("window", F.col("window").cast("int")), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")
    )
