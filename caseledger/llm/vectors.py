"""Tables of vectors, packed into blocks that tasks compare by matrix products.

A vector takes part if it is there, has no missing or non-finite component and
is as long as most others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger.llm.tables import frees_memory

#: Vectors in a block, about: two megabytes with 64 components.
BLOCK = 4096
#: Vectors in a block of queries.
QUERY_BLOCK = 512


def complete_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has only finite components and the most common length (of several, the largest).

    An empty vector never takes part.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & (F.size(vector) > 0))
    common = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(vector) == (common["length"] if common else 0))


def one_row_per_id(rows: DataFrame, key: str) -> DataFrame:
    """The rows themselves if ``key`` never repeats; otherwise the greatest row of each ``key``."""
    if rows.groupBy(key).count().where("count > 1").isEmpty():
        return rows
    return rows.groupBy(key).agg(F.max(F.struct(*rows.columns)).alias("row")).select("row.*")


def pack_blocks(rows: DataFrame, slices: Column) -> DataFrame:
    """Blocks of the rows of each ``part``; ``slices`` says over how many blocks a part is spread.

    Rows have part, vec_id and further columns of whole numbers or lists of
    numbers of one length.  A block holds each column's values in one binary,
    as 64-bit integers and floating-point numbers.  Rows go to blocks by their
    id, so blocks are of about equal size however large a part is.
    """
    columns = [c for c in rows.columns if c != "part"]

    def pack(group: pa.Table) -> pa.Table:
        packed = {"part": group["part"][:1]}
        for c in columns:
            values = group[c].combine_chunks()
            nested = pa.types.is_list(values.type)
            packed[c] = pa.array([(values.flatten() if nested else values).to_numpy(zero_copy_only=False).astype(float if nested else np.int64).tobytes()])
        return pa.table(packed)

    rows = rows.withColumn("part", F.col("part").cast("int")).withColumn("slice", F.pmod(F.xxhash64("vec_id"), slices))
    return rows.groupBy("part", "slice").applyInArrow(pack, ", ".join(["part int", *[f"{c} binary" for c in columns]]))


def everywhere(rows: DataFrame, parts: int) -> DataFrame:
    """Every row once in each of ``parts`` parts."""
    return rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))


def spread(rows: DataFrame, parts: int) -> DataFrame:
    """Every row in one of ``parts`` parts of about equal size."""
    return rows.withColumn("part", F.pmod(F.xxhash64(F.col("vec_id"), F.lit("part")), F.lit(parts)))


def block_pairs(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every block of queries, its columns named query_..., beside every block of the same part.

    Queries may stand in every part, which Spark's size estimate leaves out, so
    neither side is ever broadcast: it would pass through the driver whole.
    """
    queries = queries.select("part", *[F.col(c).alias(f"query_{c}") for c in queries.columns if c != "part"])
    return queries.hint("merge").join(blocks, "part")


def whole(value: bytes) -> np.ndarray:
    """A block's column of whole numbers."""
    return np.frombuffer(value, dtype=np.int64)


def matrix(value: bytes, rows: int) -> np.ndarray:
    """A block's column of lists, one list a row."""
    return np.frombuffer(value, dtype=float).reshape(rows, -1)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Consecutive values cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(values))


def _nearest(query_ids: np.ndarray, a: np.ndarray, ids: np.ndarray, b: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries and rows, and scores, of each query's ``k`` nearest other rows of a block.

    The matrix product only selects: as its last digits depend on a vector's
    place in the block, scores are summed anew in one fixed order, so that
    equal vectors tie.
    """
    near = a @ b.T
    near[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(near, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(query_ids), -np.finfo(float).max)
    slack = 1e-12 * np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1).max()
    i, j = np.nonzero(near >= np.maximum(least - slack, -np.finfo(float).max)[:, None])
    scores = np.concatenate([(a[i[s : s + BLOCK]] * b[j[s : s + BLOCK]]).sum(axis=1) for s in range(0, len(i), BLOCK)] or [np.zeros(0)])
    order = np.lexsort((ids[j], -scores, i))
    i, j, scores = i[order], j[order], scores[order]
    kept = np.arange(len(i)) - np.searchsorted(i, i) < k
    return i[kept], j[kept], scores[kept]


def nearest_in_parts(queries: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner product among the blocks of each query's parts, nearest first.

    Ties go to smaller ids; a query never finds its own id.  Returns query_id,
    rank, vec_id and score.
    """

    @frees_memory
    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                asking, ids = whole(row["query_vec_id"]), whole(row["vec_id"])
                i, j, scores = _nearest(asking, matrix(row["query_vector"], len(asking)), ids, matrix(row["vector"], len(ids)), k)
                counts = np.bincount(i, minlength=len(asking))
                yield pa.record_batch({"query_id": asking, "vec_id": lists(ids[j], counts), "score": lists(scores, counts)})

    found = block_pairs(queries, blocks).mapInArrow(compare, "query_id long, vec_id array<long>, score array<double>")
    found = found.select("query_id", F.inline(F.arrays_zip("vec_id", "score")))
    return first_of(found, k, ["query_id"], "vec_id").select("query_id", "rank", "vec_id", "score")


def first_of(found: DataFrame, k: int, of: list[str], tie: str) -> DataFrame:
    """The ``k`` rows with the highest score of each group, with their rank; ties go to smaller ``tie``."""
    order = Window.partitionBy(*of).orderBy(F.desc("score"), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
