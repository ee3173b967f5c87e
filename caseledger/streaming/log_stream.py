"""Streaming upkeep of the curated log and of totals derived from it.

The form-response log is read as a file stream in arrival order.  Each
micro-batch is merged into the curated log with ``foreachBatch``:

- the batch's latest version of each response is compared with the stored
  current version; an older or repeated version never replaces a newer one;
- changed responses are written to ``changes/bucket=B/batch_id=N``, where
  B is a hash bucket of the response id, and the stored current table is
  the latest version of each response among them.  A batch looks up earlier
  versions only in the buckets its own responses hash to, and only the few
  columns that counts depend on; texts are moved once, when they arrive;
- every change also names the version it replaces and so yields count deltas:
  minus the old version's contribution, plus the new one's.  Month counts and
  per-report-month totals are sums of those deltas, so edits retract what they
  replace and late rows still land in their month.  A stream that only serves
  counts stores ``COUNT_COLUMNS`` of each response and never moves its texts.

Everything a batch writes goes to paths named by its batch id and is written
with overwrite, and a batch reads only changes of earlier batches.  When a
restart replays a batch after a failure, it therefore rewrites exactly the
same files: the checkpoint gives exactly-once results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseledger.config import FULL_LEVEL
from caseledger.operators.curate import CURATED_COLUMNS, current_responses, response_bucket
from caseledger.operators.periods import ReportMonths
from caseledger.session import path_exists, setting
from caseledger.sources.tables import table_path

DEDUP_COLUMNS = ("response_id", "submitted_at", "program_id", "resident", "surgery_date", "specialty", "level")
# Hash buckets of the change log; a micro-batch reads the buckets of its responses only.
CHANGE_BUCKETS = 40
# What a version's part in the counts depends on.
COUNTED = ("program_id", "resident", "event_date", "level")
# What a stream stores of each response when it keeps counts, but no curated log.
COUNT_COLUMNS = ("response_id", "submitted_at", "first_submitted_at", *COUNTED)
STATE_ON_DISK = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def file_version(spark: SparkSession, path: str) -> str:
    """Length and modification time of a single file; empty for a folder, whose files are known by name."""
    fs, p = _fs(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return ""
    status = fs.getFileStatus(p)
    return f"-{status.getLen()}-{status.getModificationTime()}"


def log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The surgery log as a file stream.

    ``source`` is a folder into which log Parquet files arrive, or a data
    folder holding ``surgery_log.parquet`` as a single file.
    """
    if is_directory(spark, source) and path_exists(spark, table_path(source, "surgery_log")) and not is_directory(
        spark, table_path(source, "surgery_log")
    ):
        schema = spark.read.parquet(table_path(source, "surgery_log")).schema
        reader = spark.readStream.schema(schema).option("pathGlobFilter", "surgery_log.parquet")
    else:
        target = table_path(source, "surgery_log") if is_directory(spark, table_path(source, "surgery_log")) else source
        schema = spark.read.parquet(target).schema
        reader = spark.readStream.schema(schema)
        source = target
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


# ---------------------------------------------------------------- curated log

def read_curated(spark: SparkSession, table_dir: str) -> DataFrame:
    """The curated log: the latest version of every response."""
    changes = spark.read.parquet(os.path.join(table_dir, "changes"))
    if changes.select("batch_id").distinct().count() == 1:  # a batch holds each response once
        return changes.select(*CURATED_COLUMNS)
    return latest_changes(changes, CURATED_COLUMNS)


def latest_changes(changes: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The latest version of each response, with its first submission in any batch."""
    cols = [c for c in columns if c not in ("response_id", "first_submitted_at")]
    g = changes.groupBy("response_id").agg(
        F.max_by(F.struct(*cols), F.col("submitted_at")).alias("v"), F.min("first_submitted_at").alias("first_submitted_at")
    )
    return g.select("response_id", "first_submitted_at", "v.*").select(*columns)


def _month_deltas(changes: DataFrame) -> DataFrame:
    """Changes of calendar-month counts: versions that now count, less those they replace.

    ``n_named`` counts responses with a resident.
    """
    now = F.when(F.col("counts"), F.struct(*COUNTED))
    both = F.array(F.struct(now.alias("v"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("v"), F.lit(-1).alias("sign")))
    dated = changes.select(F.inline(both)).where("v.event_date IS NOT NULL").select("v.*", "sign")
    return dated.groupBy("program_id", F.trunc("event_date", "month").alias("month")).agg(
        F.sum("sign").alias("n"),
        F.sum(F.when(F.col("level") == F.lit(FULL_LEVEL), F.col("sign")).otherwise(0)).alias("n_full"),
        F.sum(F.when(F.col("resident").isNotNull(), F.col("sign")).otherwise(0)).alias("n_named"),
    )


def merge_batch(
    batch: DataFrame, batch_id: int, table_dir: str, months: ReportMonths, columns: tuple[str, ...] = CURATED_COLUMNS
) -> None:
    """Merge one micro-batch of raw log rows into the stored responses (``columns`` of them) and the delta tables."""
    spark = batch.sparkSession
    changes_dir = os.path.join(table_dir, "changes")
    bucket = response_bucket(CHANGE_BUCKETS)
    changed = current_responses(batch, columns)
    replaced = F.struct(*[F.col(f"old.{c}").alias(c) for c in COUNTED])
    known = [r[0] for r in batch.select(bucket).distinct().collect()] if path_exists(spark, changes_dir) else []
    if known:
        stored_schema = changed.withColumn("bucket", bucket).withColumn("batch_id", F.lit(batch_id)).schema
        stored = spark.read.schema(stored_schema).parquet(changes_dir).where(F.col("bucket").isin(*known) & (F.col("batch_id") < batch_id))
        old = latest_changes(stored, ("response_id", "submitted_at", "first_submitted_at", *COUNTED))
        old = old.select("response_id", F.struct(*old.columns[1:]).alias("old"))
        newer = F.col("old").isNull() | (F.col("submitted_at") > F.col("old.submitted_at"))
        changed = changed.join(old, "response_id", "left").where(newer | (F.col("first_submitted_at") < F.col("old.first_submitted_at")))
        changed = changed.select(*columns, newer.alias("counts"), F.when(newer & F.col("old").isNotNull(), replaced).alias("replaced"))
    else:
        changed = changed.select(*columns, F.lit(True).alias("counts"), F.when(F.lit(False), F.struct(*COUNTED)).alias("replaced"))
    changed = changed.withColumn("bucket", bucket).withColumn("batch_id", F.lit(batch_id))
    (
        changed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "batch_id")
        .parquet(changes_dir)
    )
    written = spark.read.schema(changed.schema).parquet(changes_dir).where(F.col("batch_id") == batch_id)
    month_dir = os.path.join(table_dir, "month_deltas", f"batch_id={batch_id}")
    month_deltas = _month_deltas(written)
    month_deltas.coalesce(1).write.mode("overwrite").parquet(month_dir)  # a row for each program and month
    totals = spark.read.schema(month_deltas.schema).parquet(month_dir)
    totals = totals.select("program_id", F.explode(months.months_of_event(F.col("month"))).alias("report_month"), F.col("n_named").alias("n"))
    totals = totals.groupBy("program_id", "report_month").agg(F.sum("n").alias("n"))
    totals.coalesce(1).write.mode("overwrite").parquet(os.path.join(table_dir, "total_deltas", f"batch_id={batch_id}"))


def start_log_upkeep(
    stream: DataFrame, table_dir: str, checkpoint_dir: str, months: ReportMonths, available_now: bool = True,
    columns: tuple[str, ...] = CURATED_COLUMNS,
) -> StreamingQuery:
    """Start the stream that merges arriving responses into ``table_dir``.

    With ``COUNT_COLUMNS`` it keeps month counts and report totals only;
    ``read_curated`` needs every column.
    """
    w = stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, table_dir, months, columns)).option(
        "checkpointLocation", checkpoint_dir
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_month_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calendar-month counts per program from the delta log; months back at 0 have no row."""
    d = spark.read.parquet(os.path.join(table_dir, "month_deltas"))
    g = d.groupBy("program_id", "month").agg(F.sum("n").alias("n"), F.sum("n_full").alias("n_full"))
    return g.where(F.col("n") != 0).select("program_id", "month", "n", "n_full")


def read_report_totals(spark: SparkSession, table_dir: str, programs: DataFrame, months: ReportMonths) -> DataFrame:
    """Year-to-date totals per program and report month from the delta log; 0 where nothing counts."""
    d = spark.read.parquet(os.path.join(table_dir, "total_deltas"))
    g = d.groupBy("program_id", "report_month").agg(F.sum("n").alias("n"))
    grid = months.explode_to(programs.select("program_id"))
    return grid.join(g, ["program_id", "report_month"], "left").select(
        "program_id", "report_month", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


# ---------------------------------------------------------------- re-delivery suppression

def start_duplicate_suppression(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Pass each distinct (response_id, submitted_at) version on once, into a Parquet file sink.

    The de-duplication state keeps every version key seen, with no watermark,
    so a copy arriving long after the first delivery is still suppressed.  The
    state lies on disk, as it may outgrow an executor's memory; the
    file sink's commit log makes a restart neither lose nor repeat output.
    """
    distinct = stream.select(*DEDUP_COLUMNS).dropDuplicates(["response_id", "submitted_at"])
    writer = (
        distinct.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with setting(stream.sparkSession, *STATE_ON_DISK):
        return writer.start()
