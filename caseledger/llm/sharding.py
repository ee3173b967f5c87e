"""Cut a table into equal shards along a Hilbert curve through its metadata.

Rows that are near in all dimensions end up in the same shard, so a filter on
any of them can skip most files by their minimum and maximum values.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from caseledger.llm.tables import store

#: Bits per dimension: each is cut at 2**BITS quantiles.
BITS = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with coordinates below 2**bits (one row each).

    Skilling's method: undo the rotations and reflections of every level, then
    read the Gray code of the bits, interleaved, from the highest level down.
    """
    x = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            set_ = (x[i] & bit) != 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(set_, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1, (1 << level) - 1, 0)
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            index = (index << 1) | (((axis ^ flip) >> level) & 1)
    return index


def _is_number(rows: DataFrame, name: str) -> bool:
    return isinstance(rows.schema[name].dataType, NumericType)


def _text_cuts(rows: DataFrame, name: str) -> list[str]:
    """At most 2**BITS - 1 values that cut the rows, in the order of whole values, into cells of about equal size.

    Values are counted first and the counts added up in order, within ranges of
    values and over the ranges, so neither a common value nor many different
    ones meet in one task.
    """
    counts = rows.where(F.col(name).isNotNull()).groupBy(F.col(name).cast("string").alias("value")).count()
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = store(counts.repartitionByRange(partitions, "value").withColumn("range", F.spark_partition_id()), "values")
    everything = Window.orderBy("range")  # a row for each range
    ranges = counts.groupBy("range").agg(F.sum("count").alias("n")).select(
        "range", (F.sum("n").over(everything) - F.col("n")).alias("first"),
        F.sum("n").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all"),
    )
    upto = F.col("first") + F.sum("count").over(Window.partitionBy("range").orderBy("value"))
    placed = counts.join(F.broadcast(ranges), "range").withColumn("upto", upto)
    cell, before = (F.expr(f"({x}) * {1 << BITS} div all") for x in ("upto", "upto - count"))
    return sorted(r["value"] for r in placed.where((cell > before) & (cell < 1 << BITS)).select("value").collect())


def _cells(values: pd.Series, cuts: np.ndarray | list[str]) -> np.ndarray:
    """Quantile cell of each value, 0 for nulls."""
    if isinstance(cuts, np.ndarray):
        return np.where(values.isna(), 0, np.searchsorted(cuts, values.to_numpy(float), "right"))
    place, distinct = pd.factorize(values)
    return np.array([*(bisect_left(cuts, v) for v in distinct), 0])[place]


def hilbert_shards(rows: DataFrame, key: str, dimensions: list[str], shards: int = 16) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (0, 1, ... within it) to every row.

    Shards are runs along the curve whose row counts differ by one at most.
    Each dimension is quantised at its quantiles (approximate ones, if it is a
    number); a null counts as the least value.  Equal cells are ordered by ``key``, and rows repeated in
    full by chance.  Other columns are carried along (select only what the
    result needs), except earlier ones named shard or slot.
    """
    rows = rows.drop("shard", "slot")
    steps = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    numbers = [d for d in dimensions if _is_number(rows, d)]
    doubles = rows.select(*(F.col(d).cast("double").alias(f"d{i}") for i, d in enumerate(numbers)))
    cuts = {d: np.unique(np.array(c, float)) for d, c in zip(numbers, doubles.approxQuantile(doubles.columns, steps, 0.004), strict=True)}
    cuts = [cuts[d] if d in cuts else _text_cuts(rows, d) for d in dimensions]

    @F.pandas_udf("long")
    def curve(*values: pd.Series) -> pd.Series:
        cells = [_cells(v, c) for c, v in zip(cuts, values, strict=True)]
        return pd.Series(hilbert_index(np.stack(cells, 1), BITS))

    ordered = rows.withColumn("_curve", curve(*(F.col(d).cast("double" if _is_number(rows, d) else "string") for d in dimensions)))
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(partitions, "_curve", key).sortWithinPartitions("_curve", key)
    own = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ordered = store(ordered.select(*rows.columns, F.spark_partition_id().alias("_part"), own.alias("_own")), "curve")

    # One row per partition; the table's order is that of the partitions.
    parts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    everything = Window.orderBy("_part")
    parts = parts.select(
        "_part",
        (F.sum("_n").over(everything) - F.col("_n")).alias("_first"),
        F.sum("_n").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"),
    )
    place = F.col("_first") + F.col("_own")
    shard = F.expr(f"(_first + _own) * {shards} div _all")
    return (
        ordered.join(F.broadcast(parts), "_part")
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", place - F.expr(f"(shard * _all + {shards - 1}) div {shards}"))
        .select(*rows.columns, "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str, sort: list[str]) -> None:
    """Write one folder per shard, its files sorted for tight minimum and maximum values."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", *sort).write.partitionBy("shard").parquet(path)
