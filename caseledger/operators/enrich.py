"""The enriched log: current responses in a report period with cohort and dropout status.

Every report section reads it.  One row per (report month, response) for the
responses dated inside that month's academic period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.functions.dates import elapsed_months, in_month_floor, month_index
from caseledger.operators.periods import ReportMonths
from caseledger.operators.roster import banded_roster, resolve_roster

ENRICH_INPUT = ("response_id", "program_id", "first_submitted_at", "resident", "event_date", "specialty", "level")
ENRICHED_COLUMNS = (
    "response_id", "program_id", "first_submitted_at", "resident", "event_date",
    "specialty", "level", "cohort", "dropped_out",
)


def enrich_log(
    current: DataFrame, residents: DataFrame, months: ReportMonths, pairs: DataFrame | None = None
) -> DataFrame:
    """Attach cohort and dropout status to every current response in each report period.

    ``current`` is the current-version log (at least ``ENRICH_INPUT``).  The
    roster row of the same program and report month whose name equals the
    resident exactly gives ``cohort`` and ``dropped_out``; both are null when
    none matches.  Derived columns used by the report sections:

    - ``active``: the row is not a dropout's (unmatched rows are active);
    - ``in_month``: dated after the period end moved back one month;
    - ``month_j``: the event month's position in the academic year (0 = March);
    - ``bucket``: the first monthly cutoff at or after the event date.  Cutoffs
      fall on the report month's day in every month, so 31 March counts from
      April on in a report whose month has 30 days.

    Plan: the log is exploded only into the report months whose period holds
    it (one month for a single report), then left-joined to the resolved
    roster on (report_month, program_id, name).  The roster side is an
    aggregate a few rows per resident, which adaptive execution broadcasts
    when its measured size allows.  A left equi-join never multiplies rows
    because the resolved roster is unique per key.

    ``pairs`` (report_month, program_id), when given, keeps only those
    reports, for runs that serve some programs in some months.
    """
    log = current.select(*ENRICH_INPUT).where(F.col("event_date").isNotNull())
    log = log.withColumn("report_month", F.explode(months.months_of_event(F.col("event_date"))))
    if pairs is not None:
        log = log.join(pairs.select("report_month", "program_id"), ["report_month", "program_id"], "left_semi")
    roster = resolve_roster(banded_roster(residents, months)).withColumnRenamed("name", "resident")
    e = log.join(roster, ["report_month", "program_id", "resident"], "left")
    return with_report_flags(e)


def with_report_flags(e: DataFrame) -> DataFrame:
    """Add active, in_month, month_j and bucket to an enriched frame."""
    rm = F.col("report_month")
    j = month_index("event_date")
    cutoff = F.add_months(F.last_day(rm), j - (elapsed_months(rm) - 1))
    return e.select(
        "report_month", *ENRICHED_COLUMNS,
        (~F.coalesce(F.col("dropped_out"), F.lit(False))).alias("active"),
        (F.col("event_date") > in_month_floor(rm)).alias("in_month"),
        j.alias("month_j"),
        F.when(F.col("event_date") <= cutoff, j).otherwise(j + 1).alias("bucket"),
    )


def report_month_rows(e: DataFrame) -> DataFrame:
    """Enriched rows a report counts as 'this month' (dropouts and unmatched kept)."""
    return e.where(F.col("in_month"))


def log_slice(
    e: DataFrame,
    cohort: str | None = None,
    resident: str | None = None,
    level: str | None = None,
    specialty: str | None = None,
) -> DataFrame:
    """Enriched rows matching every given parameter exactly; null values never match."""
    cond: Column = F.lit(True)
    for name, value in (("cohort", cohort), ("resident", resident), ("level", level), ("specialty", specialty)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return e.where(cond)
