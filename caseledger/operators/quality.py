"""Data-quality checks that find rows a report would silently drop, misfile or double count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger.config import LEVEL_VALUES, SPECIALTY_VALUES
from caseledger.functions.dates import academic_year, in_month_floor
from caseledger.functions.normalize import norm_name
from caseledger.operators.counts import KEYS, cohort_grid
from caseledger.operators.roster import typed_roster

RECORD_PATTERN = r"^[0-9]{7}\z"


def roster_names(residents: DataFrame) -> DataFrame:
    """Distinct (program_id, name) pairs of the roster."""
    return residents.select("program_id", "name").distinct()


def quarantine_log_rows(current: DataFrame, residents: DataFrame) -> DataFrame:
    """Current responses failing at least one check, with one flag per check."""
    names = roster_names(residents).withColumn("on_roster", F.lit(True)).withColumnRenamed("name", "resident")
    j = current.join(names, ["program_id", "resident"], "left")
    flags = {
        "bad_date": F.col("event_date").isNull(),
        "unknown_specialty": ~F.coalesce(F.col("specialty").isin(*SPECIALTY_VALUES), F.lit(False)),
        "unknown_level": ~F.coalesce(F.col("level").isin(*LEVEL_VALUES), F.lit(False)),
        "unknown_resident": F.col("on_roster").isNull(),
        "bad_record": ~F.coalesce(F.col("record_no").rlike(RECORD_PATTERN), F.lit(False)),
    }
    n = sum((f.cast("int") for f in flags.values()), F.lit(0))
    out = j.select("response_id", "program_id", *[f.alias(k) for k, f in flags.items()], n.cast("int").alias("n_issues"))
    return out.where(F.col("n_issues") > 0)


def unmatched_log_names(current: DataFrame, residents: DataFrame) -> DataFrame:
    """Log names matching no roster name of their program exactly, with row counts and date range."""
    names = roster_names(residents).withColumnRenamed("name", "resident")
    rows = current.where(F.col("resident").isNotNull()).join(names, ["program_id", "resident"], "left_anti")
    return rows.groupBy("program_id", "resident").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def name_reconciliation(unmatched: DataFrame, residents: DataFrame) -> DataFrame:
    """Roster names equal to an unmatched log name up to spacing, case and Unicode form.

    Both sides are keyed by the normalized text and equi-joined per program;
    ``n_candidates`` above 1 marks an ambiguous suggestion.
    """
    roster = roster_names(residents).select("program_id", F.col("name").alias("roster_name"))
    roster = roster.withColumn("key", norm_name(F.col("roster_name")))
    logs = unmatched.select("program_id", "resident", "n").withColumn("key", norm_name(F.col("resident")))
    pairs = logs.join(roster, ["program_id", "key"], "inner")
    w = Window.partitionBy("program_id", "resident")
    return pairs.select(
        "program_id", "resident", "roster_name", "n",
        F.count(F.lit(1)).over(w).cast("int").alias("n_candidates"),
    )


def roster_quality_issues(residents: DataFrame) -> DataFrame:
    """Roster lines with an unreadable entry date, a repeated name, or a near-miss dropout mark."""
    typed = typed_roster(residents).join(residents.select("roster_id", "dropout_raw"), "roster_id")
    repeats = residents.groupBy("program_id", "name").agg(F.count(F.lit(1)).alias("lines"))
    j = typed.join(repeats, ["program_id", "name"], "left")
    raw = F.col("dropout_raw")
    trimmed_upper = F.upper(F.regexp_replace(raw, r"^\s+|\s+$", ""))
    flags = {
        "bad_entry": F.col("entry_date").isNull(),
        "duplicate_name": F.col("lines") > 1,
        "near_dropout": F.coalesce((raw != F.lit("SIM")) & (trimmed_upper == F.lit("SIM")), F.lit(False)),
    }
    n = sum((f.cast("int") for f in flags.values()), F.lit(0))
    out = j.select("roster_id", "program_id", "name", *[f.alias(k) for k, f in flags.items()], n.cast("int").alias("n_issues"))
    return out.where(F.col("n_issues") > 0)


def idle_roster_residents(resolved: DataFrame, e: DataFrame) -> DataFrame:
    """Active roster residents of a cohort without any row in the report period."""
    seen = e.where(F.col("resident").isNotNull()).select(*KEYS, F.col("resident").alias("name")).distinct()
    return (
        resolved.where(~F.col("dropped_out"))
        .join(seen, [*KEYS, "name"], "left_anti")
        .select(*KEYS, "name", "cohort")
    )


def cohort_roster_summary(resolved: DataFrame, e: DataFrame, grid: DataFrame) -> DataFrame:
    """Roster names, dropouts, idle residents and logging headcount per program and cohort.

    The log is reduced to one row per resident holding the cohorts of its
    active rows (at most one entry per cohort) and joined once to the
    resolved roster, which has one row per name, so every name and every
    logging resident appears in exactly one joined row.  Each joined row adds
    to its roster cohort (name, dropout, idle when it logged nothing) and to
    each of its logged cohorts (headcount), so idle residents and headcounts
    come from one read of the log.
    """
    logged = (
        e.where(F.col("resident").isNotNull())
        .groupBy(*KEYS, F.col("resident").alias("name"))
        .agg(F.collect_set(F.when(F.col("active"), F.col("cohort"))).alias("logged_cohorts"))
        .withColumn("seen", F.lit(True))
    )
    j = resolved.withColumn("listed", F.lit(True)).join(logged, [*KEYS, "name"], "full_outer")

    def one(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    def as_logged(c: Column) -> Column:
        return F.struct(
            c.alias("cohort"), F.lit(0).alias("roster_names"), F.lit(0).alias("dropouts"),
            F.lit(0).alias("idle"), F.lit(1).alias("headcount"),
        )

    as_listed = F.struct(
        F.col("cohort").alias("cohort"), F.lit(1).alias("roster_names"), one(F.col("dropped_out")).alias("dropouts"),
        one(~F.col("dropped_out") & F.col("seen").isNull()).alias("idle"), F.lit(0).alias("headcount"),
    )
    listed = F.array_compact(F.array(F.when(F.col("listed"), as_listed)))
    cohorts = F.coalesce(F.col("logged_cohorts"), F.array().cast("array<string>"))
    parts = j.select(*KEYS, F.explode(F.concat(listed, F.transform(cohorts, as_logged))).alias("p"))
    cols = ("roster_names", "dropouts", "idle", "headcount")
    agg = parts.groupBy(*KEYS, F.col("p.cohort").alias("cohort")).agg(*[F.sum(f"p.{c}").alias(c) for c in cols])
    out = cohort_grid(grid).join(agg, [*KEYS, "cohort"], "left")
    return out.select(*KEYS, "cohort", *[F.coalesce(c, F.lit(0)).alias(c) for c in cols])


def duplicate_submissions(current: DataFrame) -> DataFrame:
    """Responses with identical content under different ids, which reports count twice."""
    keys = ["program_id", "resident", "record_no", "surgery_date", "specialty", "level", "procedure"]
    g = current.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.min(F.struct("first_submitted_at", "response_id")).alias("first"),
        F.max("first_submitted_at").alias("last_at"),
    )
    g = g.where(F.col("n_responses") >= 2)
    return g.select(
        "program_id",
        F.col("first.response_id").alias("keep_id"),
        "resident", "record_no", "surgery_date", "n_responses",
        F.timestamp_diff("SECOND", F.col("first.first_submitted_at"), F.col("last_at")).alias("span_seconds"),
    )


def in_report_month(d: Column, month: dt.date) -> Column:
    """Whether date ``d`` is a 'this month' row of the report for ``month``."""
    m = F.lit(month)
    return (academic_year(d) == academic_year(m)) & (d <= F.last_day(m)) & (d > in_month_floor(m))


def month_overlap_rows(current: DataFrame, month: dt.date, previous: dt.date) -> DataFrame:
    """Responses counted as 'this month' in both the report for ``month`` and the one before."""
    d = F.col("event_date")
    return current.where(in_report_month(d, month) & in_report_month(d, previous)).select(
        "response_id", "program_id", "resident", "event_date"
    )

