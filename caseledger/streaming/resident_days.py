"""Surgeries per resident and day, kept up to date by the response stream.

Spark's streaming state holds the versions of every response.  When a newer one
arrives, the old one is taken out of its resident's day and the new one put in,
so a batch touches the state of its own responses and never reads the log, or
what earlier batches wrote, again.

Each batch writes its sums to a folder named by its id; a batch replayed after
a failure starts from the same state and replaces the same folder.  Reports of
any month add up the days of their academic year, one row per resident, day
and batch instead of one per response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseledger.functions.dates import academic_start_of, academic_year, parse_day_first
from caseledger.operators.counts import KEYS, by_frequency
from caseledger.operators.periods import ReportMonths
from caseledger.operators.roster import banded_roster, resolve_roster
from caseledger.session import path_exists, setting
from caseledger.streaming.log_stream import STATE_ON_DISK

DAY = ("program_id", "resident", "event_date")
# A batch saves only what it changed in the state, and looks no response up again just to count the state's rows.
SMALL_COMMITS = ("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
UNCOUNTED = ("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
# Streams with state have this off; the sums are formed after the state, so their few rows need not fill a file for every part of it.
FEW_FILES = ("spark.sql.adaptive.enabled", "true")
STORED = "program_id bigint, resident string, event_date date, n bigint, academic_year int"


def _moves(batch: DataFrame) -> DataFrame:
    """How a batch changes the surgeries per resident and day.

    Rows are the batch's responses with all their ``versions``.  Those that
    arrived before ``now``, the time of the batch, say what counted until then.
    """
    before = F.array_max(F.filter("versions", lambda v: v["arrived"] != F.col("now")))
    both = F.array(F.struct(F.array_max("versions").alias("v"), F.lit(1).alias("n")), F.struct(before.alias("v"), F.lit(-1).alias("n")))
    days = batch.select(F.inline(both)).where("v.event_date IS NOT NULL AND v.resident IS NOT NULL")
    return days.groupBy(*[F.col(f"v.{c}").alias(c) for c in DAY]).agg(F.sum("n").alias("n")).where("n <> 0")


def start_resident_days(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start the stream that keeps the surgeries per resident and day in ``table_dir``.

    Copies and late older versions of a response change nothing.  Responses
    without a resident or a readable date count nowhere until an edit gives
    them both.
    """
    now = F.current_timestamp()  # one time for a whole batch, the same when it is replayed
    version = F.struct("submitted_at", now.alias("arrived"), "program_id", "resident", parse_day_first("surgery_date").alias("event_date"))
    versions = stream.select("response_id", version.alias("version")).groupBy("response_id").agg(F.collect_set("version").alias("versions"))

    def write(batch: DataFrame, batch_id: int) -> None:
        days = _moves(batch).withColumn("academic_year", academic_year("event_date"))
        with setting(batch.sparkSession, *FEW_FILES):
            days.write.mode("overwrite").partitionBy("academic_year").parquet(f"{table_dir}/batch_id={batch_id}")

    writer = versions.withColumn("now", now).writeStream.foreachBatch(write).outputMode("update").option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    spark = stream.sparkSession
    with setting(spark, *STATE_ON_DISK), setting(spark, *SMALL_COMMITS), setting(spark, *UNCOUNTED):
        return writer.start()


def report_days(spark: SparkSession, table_dir: str, residents: DataFrame, months: ReportMonths) -> DataFrame:
    """Surgeries per resident in each report's period, with cohort and dropout status.

    Like the enriched log, but one row per report month, program and resident
    with ``n`` surgeries, at least one; only the academic years of ``months`` are read.
    """
    if path_exists(spark, table_dir):
        days = spark.read.schema(STORED).parquet(table_dir)
    else:
        days = spark.createDataFrame([], STORED)
    first, last = (academic_start_of(d).year for d in months.period)
    days = days.where(F.col("academic_year").between(first, last))
    days = days.withColumn("report_month", F.explode(months.months_of_event(F.col("event_date"))))
    totals = days.groupBy(*KEYS, "resident").agg(F.sum("n").alias("n")).where("n > 0")
    roster = resolve_roster(banded_roster(residents, months)).withColumnRenamed("name", "resident")
    return totals.join(roster, [*KEYS, "resident"], "left").withColumn("active", ~F.coalesce("dropped_out", F.lit(False)))


def ytd_counts_of_days(days: DataFrame) -> DataFrame:
    """Year-to-date count per active resident, busiest first."""
    return by_frequency(days.where("active").select(*KEYS, "resident", "cohort", "n"))
