"""The monthly report as datasets: every section for every program, partitioned by report month.

One enriched log serves all sections of a run.  It is written once to a
scratch folder under the shared folder, so the fifteen section jobs reuse it
instead of recomputing the current-version log, and a lost executor does not
send them back to the raw log.  Sections are written concurrently.  A run may cover many report months at once (serving
requests, backfills); each section is then computed once over all of them.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.functions.dates import shift_months
from caseledger.operators import counts, crosstabs, trends
from caseledger.operators.counts import KEYS
from caseledger.operators.curate import current_responses, versions_now_and_before
from caseledger.operators.enrich import ENRICH_INPUT, enrich_log
from caseledger.operators.periods import ReportMonths, period_columns
from caseledger.session import path_exists, scratch_dir
from caseledger.sources.tables import current_log, read_table

# What a section's rows are about, besides a program in a report month.
SECTION_KEYS = {
    "cover": (),
    "ytd_counts": ("resident",),
    "cohort_headcount": ("cohort",),
    "cumulative_cohort_avg": ("month_idx",),
    "cumulative_by_resident": ("resident", "month_idx"),
    "month_counts": ("resident",),
    "month_cohort_avg": ("cohort",),
    "month_counts_zero_filled": ("resident",),
    "level_crosstab": ("resident",),
    "level_totals": (),
    "level_share_by_cohort": ("cohort", "month_idx"),
    "specialty_crosstab": ("resident",),
    "specialty_mix": ("resident", "specialty"),
    "specialty_crosstab_full": ("resident",),
    "specialty_mix_full": ("resident", "specialty"),
}
SECTIONS = tuple(SECTION_KEYS)
# The table that lists which run is current in a month, next to the sections.
RUNS = "runs"


def report_sections(
    e: DataFrame, grid: DataFrame, store: Callable[[DataFrame, str], DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Every report section for the (report month, program) pairs of ``grid`` (lazy frames).

    Sections that list every program (cover, totals, headcounts, shares) list
    the pairs of ``grid``; the others list what ``e`` holds, so ``e`` should
    cover the same pairs.  ``store(frame, name)`` may write the small tables
    that several sections share, so that each is formed from ``e`` once.
    """
    store = store or (lambda df, name: df)
    headcount = store(counts.cohort_headcount(e, grid), "headcount")
    active = store(counts.active_residents(e), "active")
    observed = store(counts.observed_specialties(e), "observed")
    cover = grid.select(*KEYS, *period_columns(F.col("report_month")))
    return {
        "cover": cover,
        "ytd_counts": counts.ytd_counts(e),
        "cohort_headcount": headcount,
        "cumulative_cohort_avg": trends.cumulative_cohort_avg(e, headcount),
        "cumulative_by_resident": trends.cumulative_by_resident(e),
        "month_counts": counts.month_counts(e),
        "month_cohort_avg": counts.month_cohort_avg(e, headcount),
        "month_counts_zero_filled": counts.month_counts_zero_filled(e, active),
        "level_crosstab": crosstabs.level_crosstab(e, active),
        "level_totals": crosstabs.level_totals(e, grid),
        "level_share_by_cohort": trends.level_share_by_cohort(e, grid),
        "specialty_crosstab": crosstabs.specialty_crosstab(e, active),
        "specialty_mix": crosstabs.specialty_mix(e, observed),
        "specialty_crosstab_full": crosstabs.specialty_crosstab(e, active, full_only=True),
        "specialty_mix_full": crosstabs.specialty_mix(e, observed, full_only=True),
    }


def month_path(table_dir: str, month: dt.date) -> str:
    return os.path.join(table_dir, f"report_month={month.isoformat()}")


def write_by_month(df: DataFrame, table_dir: str, months: ReportMonths) -> DataFrame:
    """Replace the given months of a month-partitioned table with ``df``; returns rows per month and program.

    Months with rows are replaced through dynamic partition overwrite (other
    months stay untouched).  A month left without
    rows is overwritten with an empty file set, so a rerun also clears a
    section that became empty.  The returned counts are read back from what
    was written.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (
            df.hint("rebalance", "report_month")  # splits a large month over several writers
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("report_month")
            .parquet(table_dir)
        )
        present = {r["report_month"] for r in df.select("report_month").distinct().collect()}
    finally:
        df.unpersist()
    empty = df.drop("report_month").limit(0)
    for m in months.months:
        if m not in present:
            empty.write.mode("overwrite").parquet(month_path(table_dir, m))
    stored = df.sparkSession.read.parquet(table_dir).where(F.col("report_month").isin(*months.months))
    return stored.groupBy("report_month", "program_id").agg(F.count(F.lit(1)).alias("n_rows"))


def reporting_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programs that have roster lines or log rows."""
    used = (
        read_table(spark, data_dir, "residents", ["program_id"])
        .union(read_table(spark, data_dir, "surgery_log", ["program_id"]))
        .distinct()
    )
    return read_table(spark, data_dir, "programs", ["program_id"]).join(used, "program_id", "left_semi")


def enriched(
    spark: SparkSession, data_dir: str, months: ReportMonths, log: DataFrame | None = None, pairs: DataFrame | None = None
) -> DataFrame:
    """Enriched log for ``months`` (and only ``pairs`` when given) straight from the tables (lazy)."""
    current = current_responses(log, ENRICH_INPUT) if log is not None else current_log(spark, data_dir, ENRICH_INPUT, months.period)
    residents = read_table(spark, data_dir, "residents", ["roster_id", "program_id", "name", "entry_raw", "dropout_raw"])
    return enrich_log(current, residents, months, pairs)


def materialize(df: DataFrame, path: str, *folders: str) -> DataFrame:
    """Write ``df`` once to a fresh folder and read it back, cutting the lineage.

    Parquet keeps the columns separate, so later readers scan only the
    columns and row groups they need, and of the columns ``folders`` only the
    values they ask for.
    """
    df.write.mode("errorifexists").partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def write_section(df: DataFrame, table_dir: str, months: ReportMonths, run: int) -> None:
    """Add one run's rows to a section, next to those of earlier runs; they count once the run is committed."""
    rows = df.withColumn("run", F.lit(run)).hint("rebalance", "report_month")  # splits a large month over several writers
    rows.write.mode("append").partitionBy("report_month", "run").parquet(table_dir)
    paths = [f"{month_path(table_dir, m)}/run={run}" for m in months.months]
    if not any(path_exists(df.sparkSession, p) for p in paths):
        df.drop("report_month").limit(0).write.parquet(paths[0])  # so that a section without any rows can be read


def commit_run(spark: SparkSession, out_dir: str, months: ReportMonths, run: int) -> None:
    """Make one run current in all sections of its months, by adding a single file to the list of runs."""
    rows = [(m, run) for m in months.months]
    spark.createDataFrame(rows, "report_month date, run long").coalesce(1).write.mode("append").parquet(os.path.join(out_dir, RUNS))


def read_section(spark: SparkSession, out_dir: str, section: str) -> DataFrame:
    """A written section: for each month the rows of the last complete run."""
    runs = spark.read.parquet(os.path.join(out_dir, RUNS)).groupBy("report_month").agg(F.max("run")).collect()  # a row for each month
    current = F.create_map(*[F.lit(x) for r in runs for x in r])
    stored = spark.read.parquet(os.path.join(out_dir, section))
    return stored.where(F.col("run") == current[F.col("report_month")]).drop("run")


def write_sections(sections: dict[str, DataFrame], out_dir: str, months: ReportMonths, parallel: int = 8) -> DataFrame:
    """Replace the months in every section at once; rows written per month, program and section.

    Sections are written concurrently, one Spark job each, beside what is
    there.  Readers see the new rows of all sections, and no others for these
    months, from the moment the last one is complete; a run that stops before
    changes nothing.  Other months stay untouched.  Rows of earlier runs stay
    stored until someone removes their ``run=`` folders.
    """
    spark, run = next(iter(sections.values())).sparkSession, time.time_ns()
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(sections)))) as pool:
        list(pool.map(lambda s: write_section(s[1], os.path.join(out_dir, s[0]), months, run), sections.items()))
    commit_run(spark, out_dir, months, run)
    written = None
    for name in sections:
        rows = read_section(spark, out_dir, name).where(F.col("report_month").isin(*months.months))
        rows = rows.select("report_month", "program_id", F.lit(name).alias("section"))
        written = rows if written is None else written.unionByName(rows)
    return written.groupBy("report_month", "program_id", "section").agg(F.count(F.lit(1)).alias("n_rows"))


def section_measures(spark: SparkSession, out_dir: str) -> DataFrame:
    """All written sections in one long table: a row for each stored row and number in it.

    ``item`` holds what the row is about besides its program, ``measure`` the
    column's name and ``value`` its number.  The cover counts as one row per
    program with its number of months.
    """
    long = None
    for section, keys in SECTION_KEYS.items():
        rows = read_section(spark, out_dir, section)
        numbers = [c for c, kind in rows.dtypes if kind in ("int", "bigint", "double") and c not in (*KEYS, *keys)]
        item = F.array(*[F.col(k).cast("string") for k in keys]).cast("array<string>")
        values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
        rows = rows.select("report_month", "program_id", F.lit(section).alias("section"), item.alias("item"), F.inline(values))
        long = rows if long is None else long.unionByName(rows)
    return long


def write_report(
    spark: SparkSession, data_dir: str, months: ReportMonths, out_dir: str,
    pairs: DataFrame | None = None,
    with_enriched: Callable[[DataFrame, DataFrame], None] | None = None,
    log: DataFrame | None = None,
) -> DataFrame:
    """Compute and write every section for ``months``; returns rows written per program, month and section.

    Without ``pairs`` every program is reported in every month; with
    ``pairs`` (report_month, program_id) only those reports are computed.
    The enriched log is written once to a scratch folder under the shared
    folder and every section reads it; ``with_enriched(e, grid)`` may write
    more results from it before the scratch folder is removed.  ``log`` takes
    the place of the folder's own log, for example as it stood at a date.
    """
    scratch = scratch_dir(spark, "report")
    if pairs is None:
        grid = counts.program_grid(read_table(spark, data_dir, "programs", ["program_id"]), months)
    else:
        grid = pairs.select(*KEYS)
    try:
        # Most sections are about the report month alone, a small part of the academic year.
        e = materialize(enriched(spark, data_dir, months, log, pairs), os.path.join(scratch, "enriched"), "in_month")
        sections = report_sections(e, grid, lambda df, name: materialize(df, os.path.join(scratch, name)))
        written = write_sections(sections, out_dir, months)
        if with_enriched is not None:
            with_enriched(e, grid)
    finally:
        remove_own_folder(spark, scratch)
    grid = months.explode_to(reporting_programs(spark, data_dir))
    grid = grid.withColumn("section", F.explode(F.array(*[F.lit(s) for s in SECTIONS])))
    return grid.join(written, ["report_month", "program_id", "section"], "left").select(
        "program_id", "report_month", "section", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def monthly_program_report(spark: SparkSession, data_dir: str, month: dt.date, out_dir: str) -> DataFrame:
    """Write every section of one month's report for every program; rows written per program and section."""
    return write_report(spark, data_dir, ReportMonths.single(month), out_dir)


def report_sections_readback(spark: SparkSession, data_dir: str, month: dt.date, out_dir: str) -> DataFrame:
    """Rerun one month's report and return what storage holds of it and of the month before.

    Both months are first written from the log as it stood when ``month``
    ended, each response at its latest version then; ``month`` is then run
    again on the whole log.
    """
    both = ReportMonths([shift_months(month, -1), month])
    log = read_table(spark, data_dir, "surgery_log")
    then = log.where(F.col("submitted_at") < F.lit(shift_months(month, 1)).cast("timestamp_ntz"))
    write_report(spark, data_dir, both, out_dir, log=then)
    write_report(spark, data_dir, ReportMonths.single(month), out_dir)
    return section_measures(spark, out_dir).where(F.col("report_month").isin(*both.months))


def serve_report_requests(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the report once per distinct valid requested month and record every request's outcome.

    The distinct valid months are few (at most one per calendar month) and are
    gathered on the driver as job parameters; all of them are then computed in
    one pass, however often each was requested, and only for the requested
    (program, month) pairs.  Sections are written like the monthly report's,
    one partition per month holding that month's requested programs, and the
    year-to-date total of every requested pair goes to ``request_totals``
    for the request outcomes.
    """
    from caseledger.operators.periods import validate_report_requests

    requests = validate_report_requests(read_table(spark, data_dir, "report_requests"))
    month_rows = requests.where("valid").select("report_month").distinct().collect()  # 12 for each of 9,999 years at most
    status = F.when(F.col("valid"), F.lit("done")).otherwise(F.lit("rejected"))
    if not month_rows:
        return requests.select(
            "request_id", "program_id", "report_month", status.alias("status"), F.lit(None).cast("bigint").alias("ytd_total")
        )
    months = ReportMonths([r["report_month"] for r in month_rows])
    totals_dir = os.path.join(out_dir, "request_totals")
    pairs = requests.where("valid").select("report_month", "program_id").distinct()

    def write_totals(e: DataFrame, grid: DataFrame) -> None:
        write_by_month(counts.ytd_total(e, grid), totals_dir, months)

    write_report(spark, data_dir, months, out_dir, pairs=pairs, with_enriched=write_totals)
    ytd = spark.read.parquet(totals_dir).where(F.col("report_month").isin(*months.months))
    out = requests.join(ytd, ["program_id", "report_month"], "left")
    return out.select(
        "request_id", "program_id", "report_month", status.alias("status"),
        F.when(F.col("valid"), F.coalesce("n", F.lit(0))).cast("bigint").alias("ytd_total"),
    )


def backfill_academic_year(spark: SparkSession, data_dir: str, months: ReportMonths, out_dir: str) -> DataFrame:
    """Year-to-date resident counts as every month's report showed them, written by report month."""
    e = enriched(spark, data_dir, months)
    ytd = counts.ytd_counts(e).select("report_month", "program_id", "resident", "n", "position")
    write_by_month(ytd, out_dir, months)
    return spark.read.parquet(out_dir).where(F.col("report_month").isin(*months.months)).select(
        "report_month", "program_id", "resident", "n", "position"
    )


def late_row_restatement(spark: SparkSession, data_dir: str, month: dt.date) -> DataFrame:
    """Change of each program's year-to-date total between the first run of a month's report and now.

    The first run is taken at midnight starting the fifth day after the month's
    last day; the log as it stood then holds only rows submitted before it,
    each response at its latest version before it.  The year-to-date total
    counts dated rows with a resident in the report's period, dropouts
    included, so it needs no roster; both versions of every response come
    from one aggregation and both totals from one grouping.
    """
    months = ReportMonths.single(month)
    programs = read_table(spark, data_dir, "programs", ["program_id"])
    log = read_table(spark, data_dir, "surgery_log", ["response_id", "submitted_at", "program_id", "resident", "surgery_date"])
    first_run = F.date_add(F.last_day(F.lit(month)), 5).cast("timestamp_ntz")
    v = versions_now_and_before(log, first_run, ("response_id", "program_id", "resident", "event_date"))
    counted = v.where(F.col("resident").isNotNull() & F.col("event_date").isNotNull()).where(
        F.size(months.months_of_event(F.col("event_date"))) > 0
    )
    totals = counted.groupBy("program_id").agg(
        F.count_if(F.col("version") == F.lit("before")).alias("as_of_total"),
        F.count_if(F.col("version") == F.lit("now")).alias("final_total"),
    )
    j = programs.join(totals, "program_id", "left")
    as_of, final = F.coalesce("as_of_total", F.lit(0)), F.coalesce("final_total", F.lit(0))
    return j.select("program_id", as_of.alias("as_of_total"), final.alias("final_total"), (final - as_of).alias("delta"))
