"""Zero-filled cross-tabs of report-month counts by participation level and specialty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.config import FULL_LEVEL, LEVELS, SPECIALTIES, SPECIALTY_VALUES
from caseledger.functions.text import name_label
from caseledger.operators.counts import KEYS, active_with_counts, rank_rows


def _level_counts(cond=None) -> list:
    base = F.lit(True) if cond is None else cond
    return [F.count_if(base & (F.col("level") == F.lit(v))).alias(c) for v, c in LEVELS]


def _specialty_counts(cond=None) -> list:
    base = F.lit(True) if cond is None else cond
    return [F.count_if(base & (F.col("specialty") == F.lit(v))).alias(c) for v, c in SPECIALTIES]


def _zero_filled(e: DataFrame, active: DataFrame | None, cond: Column | None, counts, columns: tuple[str, ...]) -> DataFrame:
    """In-month ``counts`` (a builder of aggregates under a condition) for every active resident.

    Without ``active`` the roster and the counts come from one grouped pass
    over ``e``; with it the counts are joined to the given roster.
    """
    in_month = F.col("in_month") if cond is None else F.col("in_month") & cond
    if active is None:
        j = active_with_counts(e, *counts(in_month))
    else:
        c = e.where(F.col("in_month") & F.col("resident").isNotNull()).groupBy(*KEYS, "resident").agg(*counts(cond))
        j = active.join(c, [*KEYS, "resident"], "left")
    return j.select(*KEYS, "resident", "position", *[F.coalesce(c, F.lit(0)).alias(c) for c in columns])


def level_crosstab(e: DataFrame, active: DataFrame | None = None) -> DataFrame:
    """In-month counts by participation level for every active resident of the year."""
    return _zero_filled(e, active, None, _level_counts, tuple(c for _, c in LEVELS))


def level_totals(e: DataFrame, grid: DataFrame) -> DataFrame:
    """Footer of the level table: in-month counts per level over every row of each program of ``grid``."""
    counts = e.where(F.col("in_month")).groupBy(*KEYS).agg(*_level_counts())
    cols = [c for _, c in LEVELS]
    return grid.select(*KEYS).join(counts, list(KEYS), "left").select(
        *KEYS, *[F.coalesce(c, F.lit(0)).alias(c) for c in cols]
    )


def specialty_crosstab(e: DataFrame, active: DataFrame | None = None, full_only: bool = False) -> DataFrame:
    """In-month counts by the standard specialties for every active resident of the year.

    With ``full_only`` only surgeries performed fully under supervision count;
    the rows and positions stay the same (all-zero rows are kept).
    """
    cond = (F.col("level") == F.lit(FULL_LEVEL)) if full_only else None
    return _zero_filled(e, active, cond, _specialty_counts, tuple(c for _, c in SPECIALTIES))


def specialty_mix(e: DataFrame, observed: DataFrame, full_only: bool = False) -> DataFrame:
    """Stacked-bar data: each busy resident's in-month rows per observed specialty value.

    Rows are the residents with an active in-month row, busiest first; the
    categories are every specialty value seen in the program this year (null
    included, always 0).  With ``full_only`` only fully performed surgeries
    count, while rows, order and categories stay those of all levels.

    The output is the resident x category grid the chart draws, formed by an
    equi-join of two aggregates on (report_month, program_id); neither side
    grows with the log, only with the residents and distinct values.  The
    log's rows are counted once per resident and specialty; each resident's
    row then holds its own counts as a map (at most one entry per observed
    value), so busyness and cells come from the same pass.
    """
    rows = e.where(F.col("active") & F.col("in_month") & F.col("resident").isNotNull())
    full = F.col("level") == F.lit(FULL_LEVEL)
    cell_n = F.count_if(full) if full_only else F.count(F.lit(1))
    per_cell = rows.groupBy(*KEYS, "resident", "specialty").agg(F.count(F.lit(1)).alias("busy"), cell_n.alias("n"))
    named = F.when(F.col("specialty").isNotNull(), F.struct("specialty", "n"))
    per_resident = per_cell.groupBy(*KEYS, "resident").agg(
        F.sum("busy").alias("busy"), F.map_from_entries(F.collect_list(named)).alias("cells")
    )
    per_resident = rank_rows(
        per_resident, F.col("busy").desc(), F.col("resident").asc(), name="resident_position"
    ).drop("busy")
    categories = observed.select(*KEYS, "specialty", F.col("position").alias("category_position"))
    grid = per_resident.join(categories, list(KEYS), "inner")
    n = F.when(F.col("specialty").isNotNull(), F.try_element_at("cells", F.col("specialty")))
    return grid.select(
        *KEYS, "resident", "specialty", F.coalesce(n, F.lit(0)).alias("n"),
        "resident_position", "category_position", name_label("resident").alias("label"),
    )


def specialty_coverage_gaps(e: DataFrame) -> DataFrame:
    """Standard specialties with no active row so far, per active cohort member.

    Covered values are collected per resident only among the 11 standard
    texts, so the set is bounded; the gaps are the standard list minus it.
    """
    standard = F.array(*[F.lit(v) for v in SPECIALTY_VALUES])
    rows = e.where(F.col("active") & F.col("cohort").isNotNull())
    g = rows.groupBy(*KEYS, "resident").agg(
        F.max("cohort").alias("cohort"),
        F.collect_set(F.when(F.col("specialty").isin(*SPECIALTY_VALUES), F.col("specialty"))).alias("covered"),
    )
    gaps = g.select(*KEYS, "resident", "cohort", F.explode(F.array_except(standard, F.col("covered"))).alias("specialty"))
    return gaps
