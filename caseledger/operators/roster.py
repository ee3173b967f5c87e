"""Roster banding: which training year each roster line is in for a report month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.config import DROPOUT_MARK
from caseledger.functions.dates import cohort_of, parse_day_first
from caseledger.operators.periods import ReportMonths


def typed_roster(residents: DataFrame) -> DataFrame:
    """Roster lines with the entry date read day first and the exact dropout mark."""
    return residents.select(
        "roster_id",
        "program_id",
        "name",
        parse_day_first("entry_raw").alias("entry_date"),
        F.coalesce(F.col("dropout_raw") == F.lit(DROPOUT_MARK), F.lit(False)).alias("dropout_marked"),
    )


def assign_cohorts(residents: DataFrame, report_month: dt.date) -> DataFrame:
    """Every roster line with its training year (r1, r2, r3 or null) for one report month."""
    r = typed_roster(residents)
    return r.select(
        "roster_id", "program_id", "name", "entry_date",
        cohort_of(F.col("entry_date"), F.lit(report_month)).alias("cohort"),
        "dropout_marked",
    )


def banded_roster(residents: DataFrame, months: ReportMonths) -> DataFrame:
    """Roster lines that hold a cohort, once per report month in which they do.

    Each line is sent only to the months where its entry date can place it in
    r1, r2 or r3 (at most 36), so no roster x month product is formed.
    """
    r = typed_roster(residents).where(F.col("entry_date").isNotNull())
    r = r.withColumn("report_month", F.explode(months.months_of_entry(F.col("entry_date"))))
    r = r.withColumn("cohort", cohort_of(F.col("entry_date"), F.col("report_month")))
    return r.where(F.col("cohort").isNotNull())


def resolve_roster(banded: DataFrame) -> DataFrame:
    """One cohort and dropout status per report month, program and exact name.

    The most senior cohort wins (r3 over r2 over r1); the resident dropped out
    if any line of that name in the winning cohort carries the mark.  Taking
    the maximum of (cohort, mark) does both in one aggregate.
    """
    g = banded.groupBy("report_month", "program_id", "name").agg(
        F.max(F.struct("cohort", "dropout_marked")).alias("w")
    )
    return g.select(
        "report_month", "program_id", "name",
        F.col("w.cohort").alias("cohort"),
        F.col("w.dropout_marked").alias("dropped_out"),
    )
