"""Running totals and sliding shares across the months of an academic year.

Instead of recounting the log once per month, each operator aggregates the
log once into per-month counts and derives the monthly series from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.config import COHORTS, FULL_LEVEL, LEVELS
from caseledger.functions.dates import academic_start, elapsed_months, month_name, year_label
from caseledger.functions.text import percent_label, round_tenth
from caseledger.operators.counts import KEYS, cohort_grid

MAX_MONTHS = 12


def _spine(df: DataFrame, name: str = "month_idx") -> DataFrame:
    """Repeat each row once per elapsed month of its report month (0 = March)."""
    m = elapsed_months("report_month")
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), m - 1)))


def month_spine(months_df: DataFrame) -> DataFrame:
    """One row per elapsed month of each report month, with its cutoff and share window.

    ``cutoff`` is the running-total bound (the report month's day in that month,
    clamped to a shorter month's end); the share window is the labelled month
    and the next one.
    """
    s = _spine(months_df)
    rm = F.col("report_month")
    start = academic_start(rm)
    n = elapsed_months(rm)
    return s.select(
        "report_month", "month_idx",
        F.add_months(F.last_day(rm), F.col("month_idx") - (n - 1)).alias("cutoff"),
        F.add_months(start, F.col("month_idx")).alias("window_start"),
        F.date_sub(F.add_months(start, F.col("month_idx") + 2), 1).alias("window_end"),
    )


def _cutoff_name() -> F.Column:
    return month_name(F.add_months(academic_start("report_month"), F.col("month_idx")))


def cumulative_by_resident(e: DataFrame) -> DataFrame:
    """Running count of each active cohort member at each monthly cutoff.

    One aggregate per resident computes all twelve running counts at once
    (``count_if(bucket <= k)``), then the series is exploded; idle months
    carry the previous value by construction and the series never decreases.
    """
    rows = e.where(F.col("active") & F.col("cohort").isNotNull())
    g = rows.groupBy(*KEYS, "resident").agg(
        F.max("cohort").alias("cohort"),
        F.array(*[F.count_if(F.col("bucket") <= k) for k in range(MAX_MONTHS)]).alias("cum"),
    )
    s = _spine(g)
    return s.select(
        *KEYS, "cohort", "resident", F.col("month_idx").cast("int").alias("month_idx"),
        _cutoff_name().alias("month_name"),
        F.element_at("cum", F.col("month_idx") + 1).alias("cum_n"),
    )


def _running_and_heads(e: DataFrame, grid: DataFrame) -> DataFrame:
    """Per program: running active rows per cohort at each cutoff and the cohort headcounts.

    The log is first reduced to one row per resident and cohort holding the
    resident's running counts, then summed per program, so the counts and
    the headcounts share one read and one shuffle of the log.
    """
    cutoffs = range(MAX_MONTHS)
    act = F.col("active")
    per_resident = e.groupBy(*KEYS, "cohort", "resident").agg(
        (F.count_if(act) > 0).alias("has_active"),
        *[F.count_if(act & (F.col("bucket") <= k)).alias(f"upto_{k}") for k in cutoffs],
    )
    of = {c: F.col("cohort") == c for c in COHORTS}
    g = per_resident.groupBy(*KEYS).agg(
        *[F.array(*[F.sum(F.when(of[c], F.col(f"upto_{k}")).otherwise(0)) for k in cutoffs]).alias(f"cum_{c}") for c in COHORTS],
        *[F.count_if(of[c] & F.col("has_active") & F.col("resident").isNotNull()).alias(f"a_{c}") for c in COHORTS],
    )
    g = g.join(grid.select(*KEYS).withColumn("in_grid", F.lit(True)), list(KEYS), "left")
    heads = [F.when(F.col("in_grid"), F.col(f"a_{c}")).otherwise(F.lit(0)).alias(f"h_{c}") for c in COHORTS]
    return g.select(*KEYS, *[f"cum_{c}" for c in COHORTS], *heads)


def cumulative_cohort_avg(e: DataFrame, headcount: DataFrame | None = None, *, grid: DataFrame | None = None) -> DataFrame:
    """Running rows per active resident for each cohort and pooled, at each cutoff.

    Rounded by exact binary value; null where the headcount (or the pooled
    headcount) is 0.  One row per program with rows in the report and month.
    Pass ``headcount`` when it is at hand; otherwise pass ``grid`` (the
    programs that get a headcount) and both come from one pass over ``e``.
    """
    if headcount is None:
        s = _spine(_running_and_heads(e, grid))
    else:
        active = F.col("active") & F.col("cohort").isNotNull()
        aggs = [
            F.array(*[F.count_if(active & (F.col("cohort") == c) & (F.col("bucket") <= k)) for k in range(MAX_MONTHS)]).alias(
                f"cum_{c}"
            )
            for c in COHORTS
        ]
        g = e.groupBy(*KEYS).agg(*aggs)
        h = headcount.groupBy(*KEYS).agg(
            *[F.sum(F.when(F.col("cohort") == c, F.col("headcount")).otherwise(0)).alias(f"h_{c}") for c in COHORTS]
        )
        s = _spine(g).join(h, list(KEYS), "left")
    counts = {c: F.element_at(f"cum_{c}", F.col("month_idx") + 1) for c in COHORTS}
    heads = {c: F.coalesce(F.col(f"h_{c}"), F.lit(0)) for c in COHORTS}
    ratio = {c: F.when(heads[c] > 0, round_tenth(F.try_divide(counts[c], heads[c]))) for c in COHORTS}
    total_n = counts["r1"] + counts["r2"] + counts["r3"]
    total_h = heads["r1"] + heads["r2"] + heads["r3"]
    pooled = F.when(total_h > 0, round_tenth(F.try_divide(total_n, total_h)))
    return s.select(
        *KEYS, F.col("month_idx").cast("int").alias("month_idx"), _cutoff_name().alias("month_name"),
        *[ratio[c].cast("double").alias(c) for c in COHORTS], pooled.cast("double").alias("pooled"),
    )


def level_share_by_cohort(e: DataFrame, grid: DataFrame) -> DataFrame:
    """Share of each level in a cohort's active rows over two-month windows sliding by one.

    A row of month j counts toward the windows labelled j and j - 1, so the
    log is exploded at most twofold and aggregated once.  Every (report
    month, program) of ``grid``, cohort and elapsed month gets a row; an empty window has n = 0 and shares 0.0.
    """
    rows = e.where(F.col("active") & F.col("cohort").isNotNull())
    rows = rows.withColumn(
        "month_idx", F.explode(F.array(F.col("month_j"), F.col("month_j") - 1))
    ).where(F.col("month_idx") >= 0)
    counts = rows.groupBy(*KEYS, "cohort", "month_idx").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("level") == F.lit(v)).alias(f"k_{c}") for v, c in LEVELS],
    )
    j = _spine(cohort_grid(grid)).join(counts, [*KEYS, "cohort", "month_idx"], "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    shares = [
        F.when(n == 0, F.lit(0.0)).otherwise(round_tenth(F.try_divide(F.col(f"k_{c}"), n) * 100)).alias(c)
        for _, c in LEVELS
    ]
    return j.select(
        *KEYS, "cohort", F.col("month_idx").cast("int").alias("month_idx"),
        _cutoff_name().alias("month_name"), n.alias("n"), *shares,
    )


def level_share_labels(shares: DataFrame) -> DataFrame:
    """One printable label per share row and level: '0%' for an empty window, else 'x.y%'."""
    stacked = ", ".join(f"'{c}', {c}" for _, c in LEVELS)
    long = shares.selectExpr(*KEYS, "cohort", "month_idx", "n", f"stack({len(LEVELS)}, {stacked}) AS (level, share)")
    return long.select(*KEYS, "cohort", "month_idx", "level", percent_label("share", "n").alias("label"))


def cumulative_series_wide(cumulative: DataFrame) -> DataFrame:
    """Running counts transposed for charting: months are rows, residents are keys.

    One row per report month, program, cohort and month, with ``series``
    mapping each cohort member to the running count at that cutoff (the line
    chart's columns).  The map holds one entry per cohort member, so its size
    is bounded by the roster, not by the log.
    """
    return cumulative.groupBy(*KEYS, "cohort", "month_idx", "month_name").agg(
        F.map_from_entries(F.collect_list(F.struct("resident", "cum_n"))).alias("series")
    )


def cumulative_series_columns(cumulative: DataFrame, residents: list[str]) -> DataFrame:
    """One cohort's running counts with one column per resident, for a given resident list.

    The caller passes the (bounded) list of one program's cohort members, so the
    pivot's width is fixed up front.
    """
    return (
        cumulative.groupBy(*KEYS, "month_idx", "month_name")
        .pivot("resident", residents)
        .agg(F.first("cum_n"))
    )


def level_progression(e: DataFrame) -> DataFrame:
    """Level mix of active cohort rows per program, academic year and cohort (unrounded fractions)."""
    rows = e.where(F.col("active") & F.col("cohort").isNotNull())
    g = rows.groupBy(year_label("report_month").alias("year_label"), "program_id", "cohort").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("level") == F.lit(v)).alias(f"k_{c}") for v, c in LEVELS],
    )
    return g.select(
        "program_id", "year_label", "cohort", "n",
        *[(F.col(f"k_{c}") / F.col("n")).alias(c) for _, c in LEVELS],
    )


def resident_training_record(e: DataFrame) -> DataFrame:
    """Surgeries of each resident by training year and specialty, dropouts included.

    ``e`` is the enriched log of reports that each cover another academic year,
    so no surgery counts twice.  Rows without a cohort are left out; a null
    specialty is a row of its own.
    """
    return e.where(F.col("cohort").isNotNull()).groupBy("program_id", "resident", "cohort", "specialty").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("level") == F.lit(FULL_LEVEL)).alias("fully_performed"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
