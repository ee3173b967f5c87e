"""Activity over all years: calendar months, logging delays, inactivity and surgical cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseledger.config import FULL_LEVEL
from caseledger.operators.quality import RECORD_PATTERN


def program_activity_by_month(current: DataFrame) -> DataFrame:
    """Per program and calendar month: surgeries, distinct resident texts and records, fully performed share."""
    rows = current.where(F.col("event_date").isNotNull())
    g = rows.groupBy("program_id", F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("resident").alias("residents"),
        F.count_distinct("record_no").alias("records"),
        F.count_if(F.col("level") == F.lit(FULL_LEVEL)).alias("n_full"),
    )
    return g.select("program_id", "month", "n", "residents", "records", (F.col("n_full") / F.col("n")).alias("full_share"))


def calendar_month_activity(current: DataFrame) -> DataFrame:
    """Exact calendar-month counts per program and resident text (no month-end overlap)."""
    rows = current.where(F.col("resident").isNotNull() & F.col("event_date").isNotNull())
    return rows.groupBy("program_id", "resident", F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("level") == F.lit(FULL_LEVEL)).alias("n_full"),
    )


def monthly_counts(current: DataFrame) -> DataFrame:
    """Calendar-month surgeries and fully performed surgeries per program."""
    rows = current.where(F.col("event_date").isNotNull())
    return rows.groupBy("program_id", F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("level") == F.lit(FULL_LEVEL)).alias("n_full"),
    )


def late_submissions(current: DataFrame) -> DataFrame:
    """Days from surgery to first submission, per program and surgery month."""
    rows = current.where(F.col("event_date").isNotNull()).withColumn(
        "delay", F.datediff(F.to_date("first_submitted_at"), F.col("event_date"))
    )
    return rows.groupBy("program_id", F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("delay") > 30).alias("n_late"),
        F.max("delay").cast("int").alias("max_delay"),
    )


def resident_inactivity_gaps(current: DataFrame) -> DataFrame:
    """Longest stretch between consecutive distinct surgery dates per program and resident text.

    Dates are made distinct first, so a resident's window holds at most one
    row per calendar day however many surgeries were logged.
    """
    days = (
        current.where(F.col("resident").isNotNull() & F.col("event_date").isNotNull())
        .select("program_id", "resident", "event_date")
        .distinct()
    )
    w = Window.partitionBy("program_id", "resident").orderBy("event_date")
    gaps = days.withColumn("prev", F.lag("event_date").over(w))
    gaps = gaps.withColumn("gap", F.datediff("event_date", "prev"))
    g = gaps.groupBy("program_id", "resident").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min(F.when(F.col("gap").isNotNull(), F.struct((-F.col("gap")).alias("neg"), "prev", "event_date"))).alias("best"),
    )
    return g.select(
        "program_id", "resident", "n_days",
        (-F.col("best.neg")).cast("int").alias("gap_days"),
        F.col("best.prev").alias("gap_start"),
        F.col("best.event_date").alias("gap_end"),
    )


def case_rows(current: DataFrame) -> DataFrame:
    """Responses that belong to a surgical case: a 7-digit record and a readable date."""
    return current.where(F.col("record_no").rlike(RECORD_PATTERN) & F.col("event_date").isNotNull())


def surgery_case_teams(current: DataFrame) -> DataFrame:
    """One row per case (program, record, date): responses, distinct residents and specialties."""
    return case_rows(current).groupBy("program_id", "record_no", "event_date").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_distinct("resident").alias("team_size"),
        F.count_distinct("specialty").alias("n_specialties"),
    )
