"""Nearest neighbours by a partition learned from the data.

The neighbour graph of a sample is cut into balanced parts, a small classifier
learns which parts hold a vector's neighbours, and every row is filed under its
most probable part.  A query is compared with all rows of its most probable
parts.  How many parts that takes is measured: for some queries the nearest of
all rows are found exactly, and the least number of parts that gives the wanted
recall on them is used for all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.llm.routing import Router, balanced_parts, fit_router
from caseledger.llm.tables import frees_memory, store
from caseledger.llm.vectors import (
    BLOCK,
    QUERY_BLOCK,
    complete_vectors,
    everywhere,
    nearest_in_parts,
    one_row_per_id,
    pack_blocks,
    spread,
)

#: Vectors, about, of which the neighbour graph is built.
SAMPLE = 16_384
#: Neighbours of each vector in the graph.
DEGREE = 16
#: Queries, about, whose exact neighbours tell how many parts must be searched.
TRIALS = 400


def _about(rows: DataFrame, wanted: int, count: int, seed: str) -> DataFrame:
    """About ``wanted`` of ``count`` rows, chosen by a hash of their ids."""
    share = int(min(1.0, wanted / max(count, 1)) * 2**30)
    return rows.where(F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(2**30)) < share)


def exact_neighbours(queries: DataFrame, rows: DataFrame, k: int, count: int) -> DataFrame:
    """The ``k`` nearest of all ``rows`` for each query; ``count`` is the number of rows."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(tasks, count // 1024))
    queries, rows = queries.select("vec_id", "vector"), rows.select("vec_id", "vector")
    blocks = pack_blocks(spread(rows, parts), F.lit(-(-count // (parts * BLOCK))))
    asked = queries.count()
    return nearest_in_parts(pack_blocks(everywhere(queries, parts), F.lit(max(1, asked // QUERY_BLOCK))), blocks, k)


def learn_partition(rows: DataFrame, count: int) -> Router:
    """A classifier of vectors into balanced parts of the neighbour graph of a sample.

    The sample's size is bounded, and with it what the driver gets: its
    vectors and ``DEGREE`` neighbours of each.  There is a part for every 1,024
    rows, 8 at least and, as a part needs some 128 vectors of the sample, 128
    at most; larger parts are searched in blocks.
    """
    sample = store(_about(rows, SAMPLE, count, "sample"), "sample")
    taken = sample.select("vec_id", "vector").toArrow()
    ids = taken["vec_id"].to_numpy()
    x = taken["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    graph = exact_neighbours(sample, sample, DEGREE, len(ids)).select("query_id", "vec_id").toArrow()
    order = np.argsort(ids)
    heads, tails = (order[np.searchsorted(ids, graph[c].to_numpy(), sorter=order)] for c in ("query_id", "vec_id"))
    halvings = int(np.clip(np.log2(max(count / 1024, 1)), 3, 7))
    part = balanced_parts(len(ids), heads, tails, halvings)
    targets = np.zeros((len(ids), 2**halvings), dtype=np.float32)
    targets[np.arange(len(ids)), part] = DEGREE / 2
    np.add.at(targets, (heads, part[tails]), 1)
    return fit_router(x, targets / targets.sum(axis=1, keepdims=True))


def _routed(rows: DataFrame, router: Router, parts: int) -> DataFrame:
    """Every row with the list of its ``parts`` most probable parts."""

    @frees_memory
    def route(batches):
        for batch in batches:
            x = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            best = router.order(x)[:, :parts].astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * parts), pa.array(best.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "parts"])

    rows = rows.select("vec_id", "vector")
    return rows.mapInArrow(route, "vec_id long, vector array<float>, parts array<int>")


def _parts_needed(trials: DataFrame, filed: DataFrame, k: int, count: int, parts: int, recall: float) -> int:
    """The least number of parts in which the trial queries find ``recall`` of their nearest rows."""
    true = exact_neighbours(trials, filed, k, count)
    place = F.array_position("parts", F.col("part")).alias("place")
    near = true.join(filed.select("vec_id", "part"), "vec_id").join(trials.select(F.col("vec_id").alias("query_id"), "parts"), "query_id")
    found = dict(near.select(place).groupBy("place").count().collect())  # a row for each part at most
    total, so_far = sum(found.values()), 0
    for m in range(1, parts + 1):
        so_far += found.get(m, 0)
        if so_far >= recall * total:
            return m
    return parts


def nearest_neighbours(
    vectors: DataFrame, is_query: F.Column, k: int = 20, recall: float = 0.95, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows nearest to each row for which ``is_query`` holds, by inner product.

    Returns query_id, rank (from 1), vec_id and score, nearest first, ties to
    smaller ids.  All rows are candidates but the query itself.  Vectors that
    are missing, zero or of another length than most, or hold a missing or
    non-finite component, take no part; rows that share an id count once.
    ``recall`` is the share of the true neighbours that some 400 queries must
    find; where the data have no structure, that takes most parts.  Without
    rows the result is empty.
    """
    rows = complete_vectors(vectors.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<float>").alias("vector"), is_query.alias("asks")), "vector")
    rows = one_row_per_id(rows.where(F.exists("vector", lambda x: x != 0)), "vec_id")
    rows = store(rows.select(F.col("vec_id").cast("long"), "vector", "asks"), "vectors")
    count = rows.count()
    if not count:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = learn_partition(rows, count)
    parts = router.output.shape[1]
    filed = store(_routed(rows, router, 1).withColumn("part", F.col("parts")[0]), "filed")
    sizes = dict(filed.groupBy("part").count().collect())
    blocks = pack_blocks(filed.drop("parts"), F.array(*[F.lit(-(-sizes.get(p, 1) // BLOCK)) for p in range(parts)])[F.col("part")])

    queries = store(_routed(rows.where("asks"), router, parts), "queries")
    asked = queries.count()
    searched = _parts_needed(store(_about(queries, TRIALS, asked, "trial"), "trials"), filed, k, count, parts, recall)
    sent = queries.select("vec_id", "vector", F.explode(F.slice("parts", 1, searched)).alias("part"))
    return nearest_in_parts(pack_blocks(sent, F.lit(-(-asked // QUERY_BLOCK))), blocks, k)
