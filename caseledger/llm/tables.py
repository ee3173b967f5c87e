"""Stored intermediate tables and joins that broadcast only what was measured."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.session import scratch_dir, setting

#: Rows of a few numbers each that a join may broadcast: about 16 MB.
BROADCAST_ROWS = 400_000
#: Setting for the size of the batches that Python steps receive, and its value while tables are stored, however long the texts.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it.  The folder is new and goes when the application ends.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    with setting(spark, *BATCH_BYTES):
        df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def store_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``store``, but in buckets of ``key``, so that joins on it leave the table where it lies.

    Rows without a key would all share one bucket; leave them out.
    """
    spark = df.sparkSession
    path, buckets = scratch_dir(spark, name), int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{path.rpartition('-')[2]}".replace("-", "_")
    with setting(spark, *BATCH_BYTES):
        df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(table)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.table(table)


def join_small(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "left", rows: int | None = None) -> DataFrame:
    """Join a stored table to a larger one without moving the larger one, if that is safe.

    ``small`` is counted (or ``rows`` says how many numbers-sized rows it
    amounts to); up to ``BROADCAST_ROWS`` it is broadcast, beyond that Spark
    joins by shuffling both sides.
    """
    rows = small.count() if rows is None else rows
    return big.join(F.broadcast(small) if rows <= BROADCAST_ROWS else small, on, how)


def frees_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Wrap a function over batches so that its Python process hands freed memory back when it is done.

    Spark keeps these processes for later tasks, beside an executor's own memory.
    """

    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # with glibc
            trim(0)

    return run
