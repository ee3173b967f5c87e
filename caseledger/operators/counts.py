"""Year-to-date and report-month counts per resident, program and cohort.

All operators take the enriched log ``e`` (see ``enrich_log``) and keep its
``report_month`` column, so one call serves any number of report months.
Rankings are applied to aggregated rows only (a few per resident), never to
the log itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger.config import COHORTS
from caseledger.functions.text import name_label, round_tenth_scaled
from caseledger.operators.periods import ReportMonths

KEYS = ("report_month", "program_id")


def rank_rows(df: DataFrame, *order: Column, name: str = "position", partition=KEYS) -> DataFrame:
    """1-based row number per report month and program in the given order."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def by_frequency(df: DataFrame, n: str = "n", name: str = "position") -> DataFrame:
    """Rank by count descending, then resident ascending by code point."""
    return rank_rows(df, F.col(n).desc(), F.col("resident").asc(), name=name)


def program_grid(programs: DataFrame, months: ReportMonths) -> DataFrame:
    """Every program once per report month: the rows of tables that list every program.

    Generated by exploding the month list, without a join.  Callers that
    report only some (report month, program) pairs pass those pairs instead.
    """
    return months.explode_to(programs.select("program_id")).select(*KEYS)


def cohort_grid(grid: DataFrame) -> DataFrame:
    """Each (report month, program) of ``grid`` once per cohort."""
    return grid.select(*KEYS).withColumn("cohort", F.explode(F.array(*[F.lit(c) for c in COHORTS])))


def ytd_counts(e: DataFrame) -> DataFrame:
    """Year-to-date count per active, named resident, busiest first."""
    g = (
        e.where(F.col("active") & F.col("resident").isNotNull())
        .groupBy(*KEYS, "resident")
        .agg(F.max("cohort").alias("cohort"), F.count(F.lit(1)).alias("n"))
    )
    return by_frequency(g)


def ytd_dropout_counts(e: DataFrame) -> DataFrame:
    """Year-to-date count per resident marked as dropped out, busiest first."""
    g = (
        e.where(F.col("dropped_out") & F.col("resident").isNotNull())
        .groupBy(*KEYS, "resident")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return by_frequency(g)


def dropout_activity(e: DataFrame) -> DataFrame:
    """Year-to-date and in-month counts of dropped-out residents."""
    return (
        e.where(F.col("dropped_out"))
        .groupBy(*KEYS, "resident")
        .agg(
            F.max("cohort").alias("cohort"),
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("in_month")).alias("n_in_month"),
        )
    )


def _per_program_total(e: DataFrame, grid: DataFrame, cond: Column) -> DataFrame:
    counts = e.where(cond).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
    return grid.select(*KEYS).join(counts, list(KEYS), "left").select(*KEYS, F.coalesce("n", F.lit(0)).alias("n"))


def ytd_total(e: DataFrame, grid: DataFrame) -> DataFrame:
    """Year-to-date total per program of ``grid``, dropouts included, null residents excluded; 0 when none."""
    return _per_program_total(e, grid, F.col("resident").isNotNull())


def month_total(e: DataFrame, grid: DataFrame) -> DataFrame:
    """Report-month total per program of ``grid``, dropouts included, null residents excluded; 0 when none."""
    return _per_program_total(e, grid, F.col("in_month") & F.col("resident").isNotNull())


def cohort_headcount(e: DataFrame, grid: DataFrame) -> DataFrame:
    """Distinct active residents with at least one row per cohort; three rows per program."""
    h = (
        e.where(F.col("active") & F.col("cohort").isNotNull())
        .groupBy(*KEYS, "cohort")
        .agg(F.count_distinct("resident").alias("headcount"))
    )
    return cohort_grid(grid).join(h, [*KEYS, "cohort"], "left").select(
        *KEYS, "cohort", F.coalesce("headcount", F.lit(0)).alias("headcount")
    )


def cohort_rows_and_headcount(e: DataFrame, grid: DataFrame, **conditions: Column) -> DataFrame:
    """Per (report month, program, cohort): the headcount of ``cohort_headcount`` and row counts, in one pass.

    The log is reduced to one row per resident and cohort, then summed per
    cohort, so it is read and shuffled once for the headcount and the counts
    together.  Each keyword names a column counting the rows that meet its
    condition.  The headcount is 0 for programs outside ``grid``; only
    cohorts with rows appear.
    """
    per_resident = (
        e.where(F.col("cohort").isNotNull())
        .groupBy(*KEYS, "cohort", "resident")
        .agg(
            (F.count_if(F.col("active")) > 0).alias("has_active"),
            *[F.count_if(c).alias(k) for k, c in conditions.items()],
        )
    )
    g = per_resident.groupBy(*KEYS, "cohort").agg(
        F.count_if(F.col("has_active") & F.col("resident").isNotNull()).alias("active_heads"),
        *[F.sum(k).alias(k) for k in conditions],
    )
    j = g.join(cohort_grid(grid).withColumn("in_grid", F.lit(True)), [*KEYS, "cohort"], "left")
    heads = F.when(F.col("in_grid"), F.col("active_heads")).otherwise(F.lit(0)).alias("headcount")
    return j.select(*KEYS, "cohort", heads, *conditions)


def month_counts(e: DataFrame) -> DataFrame:
    """Report-month count per named resident, dropouts included, busiest first; no zero rows."""
    g = (
        e.where(F.col("in_month") & F.col("resident").isNotNull())
        .groupBy(*KEYS, "resident")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return by_frequency(g)


def month_cohort_avg(e: DataFrame, headcount: DataFrame | None = None, *, grid: DataFrame | None = None) -> DataFrame:
    """Report-month rows per cohort (dropouts included) over the active headcount.

    Rounded by scaling (rint(x * 10) / 10); null when the headcount is 0.
    Cohorts without in-month rows are absent.  Pass ``headcount`` when it is
    at hand; otherwise pass ``grid`` and both come from one pass over ``e``.
    """
    if headcount is None:
        j = cohort_rows_and_headcount(e, grid, n=F.col("in_month")).where(F.col("n") > 0)
    else:
        n = (
            e.where(F.col("in_month") & F.col("cohort").isNotNull())
            .groupBy(*KEYS, "cohort")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        j = n.join(headcount, [*KEYS, "cohort"], "left").withColumn(
            "headcount", F.coalesce("headcount", F.lit(0))
        )
    avg = F.when(F.col("headcount") > 0, round_tenth_scaled(F.try_divide(F.col("n"), F.col("headcount"))))
    return j.select(*KEYS, "cohort", "n", "headcount", avg.cast("double").alias("average"))


def active_residents(e: DataFrame) -> DataFrame:
    """Distinct active named residents in order of first appearance.

    ``first_seen_at`` is the earliest first submission among the resident's
    rows; ties are broken by the least response_id submitted at that time.
    """
    g = (
        e.where(F.col("active") & F.col("resident").isNotNull())
        .groupBy(*KEYS, "resident")
        .agg(
            F.max("cohort").alias("cohort"),
            F.min(F.struct("first_submitted_at", "response_id")).alias("first"),
        )
    )
    g = rank_rows(g, F.col("first.first_submitted_at"), F.col("first.response_id"))
    return g.select(*KEYS, "resident", "cohort", F.col("first.first_submitted_at").alias("first_seen_at"), "position")


def active_with_counts(e: DataFrame, *aggs: Column) -> DataFrame:
    """Active residents, as in ``active_residents``, with aggregates over all rows of each.

    One grouped pass gives both the roster and the counts, so a table that
    lists every active resident with their counts reads and shuffles the log
    once instead of once per side.  ``aggs`` see every row of the resident,
    active or not; the roster fields look at active rows only.
    """
    act = F.col("active")
    g = (
        e.where(F.col("resident").isNotNull())
        .groupBy(*KEYS, "resident")
        .agg(
            F.max(F.when(act, F.col("cohort"))).alias("cohort"),
            F.min(F.when(act, F.struct("first_submitted_at", "response_id"))).alias("first"),
            *aggs,
        )
        .where(F.col("first").isNotNull())
    )
    g = rank_rows(g, F.col("first.first_submitted_at"), F.col("first.response_id"))
    return g.withColumn("first_seen_at", F.col("first.first_submitted_at")).drop("first")


def observed_specialties(e: DataFrame) -> DataFrame:
    """Distinct specialty values (exact text, null included) in order of first appearance."""
    g = e.groupBy(*KEYS, "specialty").agg(F.min(F.struct("first_submitted_at", "response_id")).alias("first"))
    g = rank_rows(g, F.col("first.first_submitted_at"), F.col("first.response_id"))
    return g.select(*KEYS, "specialty", "position")


def in_month_by_resident(e: DataFrame) -> DataFrame:
    """In-month row count per named resident, all rows of the resident counted."""
    return (
        e.where(F.col("in_month") & F.col("resident").isNotNull())
        .groupBy(*KEYS, "resident")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def month_counts_zero_filled(e: DataFrame, active: DataFrame | None = None) -> DataFrame:
    """In-month count of every active resident of the year, 0 when idle, with chart labels.

    Pass ``active`` when it is already at hand (several tables from one
    materialized log); without it roster and counts come from one pass.
    """
    if active is None:
        j = active_with_counts(e, F.count_if(F.col("in_month")).alias("n"))
    else:
        j = active.join(in_month_by_resident(e), [*KEYS, "resident"], "left")
    return j.select(
        *KEYS, "resident", F.coalesce("n", F.lit(0)).alias("n"), "position",
        name_label("resident").alias("label"),
    )


def top_residents(ytd: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest residents of each cohort per program; boundary ties are all kept."""
    w = Window.partitionBy(*KEYS, "cohort").orderBy(F.col("n").desc())
    r = ytd.where(F.col("cohort").isNotNull()).withColumn("rank", F.rank().over(w).cast("int"))
    return r.where(F.col("rank") <= k).select(*KEYS, "cohort", "resident", "n", "rank")


def cohort_benchmark(e: DataFrame, headcount: DataFrame | None = None, *, grid: DataFrame | None = None) -> DataFrame:
    """Programs compared by year-to-date rows per active resident in each cohort.

    Ranked within each cohort with gaps after ties (1, 2, 2, 4).  Pass
    ``headcount`` when it is at hand; otherwise pass ``grid`` and both come
    from one pass over ``e``.
    """
    if headcount is None:
        j = cohort_rows_and_headcount(e, grid, n_rows=F.col("active")).where(F.col("headcount") > 0)
    else:
        n = (
            e.where(F.col("active") & F.col("cohort").isNotNull())
            .groupBy(*KEYS, "cohort")
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        j = headcount.where(F.col("headcount") > 0).join(n, [*KEYS, "cohort"], "left")
    j = j.withColumn("avg_ytd", F.coalesce("n_rows", F.lit(0)) / F.col("headcount"))
    w = Window.partitionBy("report_month", "cohort")
    return j.select(
        *KEYS, "cohort", "headcount", "avg_ytd",
        F.rank().over(w.orderBy(F.col("avg_ytd").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_programs"),
    )
