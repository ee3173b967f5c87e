"""Reports that have changed since a coordinator asked for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger.functions.dates import in_month_floor
from caseledger.operators.counts import KEYS
from caseledger.operators.curate import version_spans
from caseledger.operators.periods import ReportMonths
from caseledger.operators.roster import banded_roster, resolve_roster

CORRECTION_SCHEMA = (
    "request_id bigint, program_id bigint, report_month date, resident string, "
    "month_then bigint, month_now bigint, ytd_then bigint, ytd_now bigint"
)


def report_corrections(log: DataFrame, residents: DataFrame, requests: DataFrame) -> DataFrame:
    """Residents whose counts differ between a handed-out report and the same report today.

    ``requests`` has request_id, program_id, report_month and requested_at;
    requests without a month or time are left out.  A report held the rows
    submitted before it was requested, each response at its latest version
    then.  One row per request and resident whose month count or year-to-date
    count changed; a resident missing from a report's table counts as 0.  The
    roster is the same then and now, so a dropout's year-to-date count is 0 in
    both.

    Plan: the requests of one report (program and month) are numbered by time,
    and today is the number after the last.  A version of a response was in
    the reports from one number to another, so it adds 1 at the first and
    takes it away after the last.  Running sums of those steps give a
    resident's counts at every request from one pass over the log, whose rows
    are summed before they meet a request; only steps that differ from today
    are joined to the requests.
    """
    requests = requests.where(F.col("report_month").isNotNull() & F.col("requested_at").isNotNull())
    month_rows = requests.select("report_month").distinct().collect()  # 12 for each of 9,999 years at most
    if not month_rows:
        return requests.sparkSession.createDataFrame([], CORRECTION_SCHEMA)
    months = ReportMonths([r["report_month"] for r in month_rows])
    times = requests.groupBy(*KEYS).agg(F.collect_set("requested_at").alias("times"))

    def asked_until(moment: str) -> Column:
        return F.size(F.filter("times", lambda t: t <= F.col(moment)))

    step = "struct<number:int,n:int>"
    seen = (
        version_spans(log, ["program_id", "resident", "event_date"])
        .where(F.col("resident").isNotNull() & F.col("event_date").isNotNull())
        .withColumn("report_month", F.explode(months.months_of_event(F.col("event_date"))))
        .join(times, list(KEYS))
        .select(
            *KEYS, "resident", (F.col("event_date") > in_month_floor("report_month")).cast("int").alias("in_month"),
            (asked_until("valid_from") + 1).alias("first"),
            F.when(F.col("valid_until").isNotNull(), asked_until("valid_until")).alias("last"),
        )
        .where(F.col("last").isNull() | (F.col("first") <= F.col("last")))
    )
    steps = seen.select(
        *KEYS, "resident", "in_month",
        F.explode(F.array(
            F.struct(F.lit(1), F.lit(0)).cast(step),  # residents who came later had 0 before
            F.struct("first", F.lit(1)).cast(step),
            F.when(F.col("last").isNotNull(), F.struct(F.col("last") + 1, F.lit(-1)).cast(step)),
        )).alias("step"),
    ).where(F.col("step").isNotNull())
    steps = steps.groupBy(*KEYS, "resident", F.col("step.number").alias("number")).agg(
        F.sum("step.n").alias("ytd"), F.sum(F.col("step.n") * F.col("in_month")).alias("month")
    )

    own = Window.partitionBy(*KEYS, "resident")
    so_far = own.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = steps.select(
        *KEYS, "resident", "number", F.lead("number").over(own.orderBy("number")).alias("next"),
        *[F.sum(c).over(so_far).alias(f"{c}_then") for c in ("month", "ytd")],
        *[F.sum(c).over(own).alias(f"{c}_now") for c in ("month", "ytd")],
    )
    dropouts = resolve_roster(banded_roster(residents, months)).where("dropped_out").select(*KEYS, F.col("name").alias("resident"), "dropped_out")
    counts = counts.join(dropouts, [*KEYS, "resident"], "left")
    for c in ("ytd_then", "ytd_now"):
        counts = counts.withColumn(c, F.when(F.col("dropped_out"), F.lit(0)).otherwise(F.col(c)))
    # A resident's last step is today's state, so every changed one has a next.
    changed = counts.where("month_then <> month_now OR ytd_then <> ytd_now")
    changed = changed.withColumn("number", F.explode(F.sequence(F.col("number"), F.col("next") - 1)))
    numbered = requests.select("request_id", *KEYS, F.dense_rank().over(Window.partitionBy(*KEYS).orderBy("requested_at")).alias("number"))
    return numbered.join(changed, [*KEYS, "number"]).select(
        "request_id", "program_id", "report_month", "resident", "month_then", "month_now", "ytd_then", "ytd_now"
    )
