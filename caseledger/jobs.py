"""Runnable jobs: one function per report table or analysis, taking (spark, data_dir).

Each job reads the logbook tables from ``data_dir`` (Parquet files named after
the tables), runs its operators and returns the result DataFrame without
triggering it, except for jobs whose purpose is to write tables or to run a
stream; those write first and return what they wrote.  Jobs that describe
one report use the month from ``caseledger.report.month`` (default 09/2023).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.config import COVERED_FIRST_MONTH, COVERED_LAST_MONTH, FULL_LEVEL
from caseledger.functions.dates import month_range, parse_month_text, shift_months
from caseledger.functions.text import name_label as name_label_expr
from caseledger.operators import counts, crosstabs, enrich, trends
from caseledger.operators.curate import current_responses, write_curated_log
from caseledger.operators.periods import ReportMonths
from caseledger.operators.roster import assign_cohorts as assign_cohorts_op
from caseledger.operators.roster import banded_roster
from caseledger.operators.roster import resolve_roster as resolve_roster_op
from caseledger.session import report_month_text
from caseledger.sources.tables import SMALL_PIECES, current_log, read_table


class Report:
    """Lazily built inputs of the report for a set of months over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, months: ReportMonths, log: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.months = months
        self._log = log
        self._e = None

    @classmethod
    def for_month(cls, spark: SparkSession, data_dir: str, month: str | None = None) -> "Report":
        return cls(spark, data_dir, ReportMonths.single(parse_month_text(report_month_text(spark, month))))

    @property
    def log(self) -> DataFrame:
        if self._log is None:
            self._log = read_table(self.spark, self.data_dir, "surgery_log")
        return self._log

    @property
    def residents(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "residents", ["roster_id", "program_id", "name", "entry_raw", "dropout_raw"])

    @property
    def programs(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "programs", ["program_id"])

    def current(self, columns=enrich.ENRICH_INPUT) -> DataFrame:
        if self._log is None:
            return current_log(self.spark, self.data_dir, columns, self.months.period)
        return current_responses(self._log, columns)

    @property
    def e(self) -> DataFrame:
        if self._e is None:
            self._e = enrich.enrich_log(self.current(), self.residents, self.months)
        return self._e

    @property
    def grid(self) -> DataFrame:
        """Every program once per report month."""
        return counts.program_grid(self.programs, self.months)

    def headcount(self) -> DataFrame:
        return counts.cohort_headcount(self.e, self.grid)

    def active(self) -> DataFrame:
        return counts.active_residents(self.e)

    def observed(self) -> DataFrame:
        return counts.observed_specialties(self.e)


def _single(df: DataFrame, *columns: str) -> DataFrame:
    """Drop the report_month key of a one-month result and order its columns."""
    return df.select(*columns)


# ---------------------------------------------------------------- curation

def upsert_surgery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into its curated table (current version of every response, surgery date parsed) and return that."""
    from caseledger.session import curated_log_dir, setting

    with setting(spark, *SMALL_PIECES):
        return write_curated_log(read_table(spark, data_dir, "surgery_log"), curated_log_dir(spark, data_dir))


def repaired_surgery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired log, and next to it the double submissions it leaves out; return the repaired log."""
    from caseledger.operators.repair import REPAIR_INPUT, mark_double_submissions, repair_responses
    from caseledger.session import folder_output_dir, stored_for_session

    repaired = repair_responses(current_log(spark, data_dir, REPAIR_INPUT), _residents(spark, data_dir))
    marked = stored_for_session(mark_double_submissions(repaired), "repaired")
    columns = ["response_id", "program_id", "resident", "event_date", "specialty", "level", "repaired"]
    kept, dropped = marked.where("doubles IS NULL").select(*columns), marked.where("doubles IS NOT NULL").select(*columns, "doubles")
    path = folder_output_dir(spark, "repaired_surgery_log", data_dir)
    dropped.write.mode("overwrite").parquet(f"{path}/dropped")
    kept.write.mode("overwrite").parquet(f"{path}/log")
    return spark.read.parquet(f"{path}/log")


# ---------------------------------------------------------------- periods and roster

def academic_period(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.periods import academic_period as op, validate_report_requests

    return op(validate_report_requests(read_table(spark, data_dir, "report_requests")))


def validate_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.periods import validate_report_requests as op

    return op(read_table(spark, data_dir, "report_requests"))


def report_request_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.periods import parse_report_month, report_request_demand as op

    r = read_table(spark, data_dir, "report_requests")
    rm = parse_report_month("month_text")
    v = r.select("program_id", "requested_at", "requested_by", rm.alias("report_month"), rm.isNotNull().alias("valid"))
    return op(v)


def assign_cohorts(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return assign_cohorts_op(rep.residents, rep.months.months[0])


def resolve_roster(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    r = resolve_roster_op(banded_roster(rep.residents, rep.months))
    return _single(r, "program_id", "name", "cohort", "dropped_out")


def name_label(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "residents", ["roster_id", "name"])
    return r.select("roster_id", "name", name_label_expr("name").alias("label"))


# ---------------------------------------------------------------- enriched log

def enrich_log(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(rep.e, *enrich.ENRICHED_COLUMNS)


def report_month_rows(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(
        enrich.report_month_rows(rep.e),
        "response_id", "program_id", "resident", "event_date", "specialty", "level", "cohort", "dropped_out",
    )


def log_slice(
    spark: SparkSession, data_dir: str, month: str | None = None,
    cohort: str | None = "r2", resident: str | None = None,
    level: str | None = FULL_LEVEL, specialty: str | None = None,
) -> DataFrame:
    """Drill-down rows of one report cell (by default: r2 surgeries performed fully)."""
    rep = Report.for_month(spark, data_dir, month)
    s = enrich.log_slice(rep.e, cohort=cohort, resident=resident, level=level, specialty=specialty)
    return _single(s, "response_id", "program_id", "resident", "event_date", "specialty", "level", "cohort", "dropped_out")


# ---------------------------------------------------------------- counts

def ytd_counts(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(counts.ytd_counts(rep.e), "program_id", "resident", "cohort", "n", "position")


def ytd_dropout_counts(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(counts.ytd_dropout_counts(rep.e), "program_id", "resident", "n", "position")


def dropout_activity(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(counts.dropout_activity(rep.e), "program_id", "resident", "cohort", "n", "n_in_month")


def ytd_total(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(counts.ytd_total(rep.e, rep.grid), "program_id", "n")


def month_total(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(counts.month_total(rep.e, rep.grid), "program_id", "n")


def cohort_headcount(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(rep.headcount(), "program_id", "cohort", "headcount")


def month_counts(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(counts.month_counts(rep.e), "program_id", "resident", "n", "position")


def month_cohort_avg(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(counts.month_cohort_avg(rep.e, grid=rep.grid), "program_id", "cohort", "n", "headcount", "average")


def active_residents(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(rep.active(), "program_id", "resident", "cohort", "first_seen_at", "position")


def observed_specialties(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(rep.observed(), "program_id", "specialty", "position")


def month_counts_zero_filled(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(counts.month_counts_zero_filled(rep.e), "program_id", "resident", "n", "position", "label")


def top_residents(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(counts.top_residents(counts.ytd_counts(rep.e)), "program_id", "cohort", "resident", "n", "rank")


def cohort_benchmark(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(
        counts.cohort_benchmark(rep.e, grid=rep.grid),
        "program_id", "cohort", "headcount", "avg_ytd", "rank", "n_programs",
    )


# ---------------------------------------------------------------- cross-tabs

LEVEL_TABLE = ("program_id", "resident", "position", "observed", "assisted", "under_half", "over_half", "fully_performed")
SPECIALTY_TABLE = (
    "program_id", "resident", "position", "pediatric", "spine", "shoulder_elbow", "hand", "hip", "knee",
    "foot_ankle", "trauma", "reconstruction", "tumor", "on_call",
)
MIX_TABLE = ("program_id", "resident", "specialty", "n", "resident_position", "category_position", "label")


def level_crosstab(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(crosstabs.level_crosstab(rep.e), *LEVEL_TABLE)


def level_totals(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(
        crosstabs.level_totals(rep.e, rep.grid),
        "program_id", "observed", "assisted", "under_half", "over_half", "fully_performed",
    )


def specialty_crosstab(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(crosstabs.specialty_crosstab(rep.e), *SPECIALTY_TABLE)


def specialty_crosstab_full(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(crosstabs.specialty_crosstab(rep.e, full_only=True), *SPECIALTY_TABLE)


def specialty_mix(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(crosstabs.specialty_mix(rep.e, rep.observed()), *MIX_TABLE)


def specialty_mix_full(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(crosstabs.specialty_mix(rep.e, rep.observed(), full_only=True), *MIX_TABLE)


def specialty_coverage_gaps(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(crosstabs.specialty_coverage_gaps(rep.e), "program_id", "resident", "cohort", "specialty")


# ---------------------------------------------------------------- trends

def cumulative_by_resident(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(
        trends.cumulative_by_resident(rep.e), "program_id", "cohort", "resident", "month_idx", "month_name", "cum_n"
    )


def cumulative_cohort_avg(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(
        trends.cumulative_cohort_avg(rep.e, grid=rep.grid),
        "program_id", "month_idx", "month_name", "r1", "r2", "r3", "pooled",
    )


SHARE_TABLE = (
    "program_id", "cohort", "month_idx", "month_name", "n",
    "observed", "assisted", "under_half", "over_half", "fully_performed",
)


def level_share_by_cohort(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    return _single(trends.level_share_by_cohort(rep.e, rep.grid), *SHARE_TABLE)


def level_share_labels(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    shares = trends.level_share_by_cohort(rep.e, rep.grid)
    return _single(trends.level_share_labels(shares), "program_id", "cohort", "month_idx", "level", "label")


def cumulative_series_wide(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    rep = Report.for_month(spark, data_dir, month)
    wide = trends.cumulative_series_wide(trends.cumulative_by_resident(rep.e))
    return _single(wide, "program_id", "cohort", "month_idx", "month_name", "series")


def level_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level mix per academic year, each year read from its February (full-year) report."""
    return trends.level_progression(Report(spark, data_dir, full_year_months()).e)


def resident_training_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resident's surgeries by training year and specialty over all covered academic years."""
    return trends.resident_training_record(Report(spark, data_dir, full_year_months()).e)


def full_year_months() -> ReportMonths:
    """The February reports, each of which covers a whole academic year."""
    return ReportMonths([dt.date(y + 1, 2, 1) for y in range(COVERED_FIRST_MONTH[0], COVERED_LAST_MONTH[0])])


def covered_months() -> ReportMonths:
    return ReportMonths(month_range(COVERED_FIRST_MONTH, COVERED_LAST_MONTH))


def previous_month(month: dt.date) -> dt.date:
    return shift_months(month, -1)



# ---------------------------------------------------------------- quality

def _current(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return current_log(spark, data_dir, columns)


def _residents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "residents", ["roster_id", "program_id", "name", "entry_raw", "dropout_raw"])


def quarantine_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag current responses a report would drop or misfile; written to a quarantine table."""
    from caseledger.operators.quality import quarantine_log_rows as op
    from caseledger.session import folder_output_dir

    cur = _current(spark, data_dir, ["response_id", "program_id", "resident", "record_no", "event_date", "specialty", "level"])
    q = op(cur, _residents(spark, data_dir))
    path = folder_output_dir(spark, "quarantine_log_rows", data_dir)
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unmatched_log_names(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.quality import unmatched_log_names as op

    cur = _current(spark, data_dir, ["response_id", "program_id", "resident", "event_date"])
    return op(cur, _residents(spark, data_dir))


def name_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.quality import name_reconciliation as op, unmatched_log_names as unmatched

    cur = _current(spark, data_dir, ["response_id", "program_id", "resident", "event_date"])
    res = _residents(spark, data_dir)
    return op(unmatched(cur, res), res)


def roster_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.quality import roster_quality_issues as op

    return op(_residents(spark, data_dir))


def idle_roster_residents(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    from caseledger.operators.quality import idle_roster_residents as op

    rep = Report.for_month(spark, data_dir, month)
    resolved = resolve_roster_op(banded_roster(rep.residents, rep.months))
    return _single(op(resolved, rep.e), "program_id", "name", "cohort")


def cohort_roster_summary(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    from caseledger.operators.quality import cohort_roster_summary as op

    rep = Report.for_month(spark, data_dir, month)
    resolved = resolve_roster_op(banded_roster(rep.residents, rep.months))
    out = op(resolved, rep.e, rep.grid)
    return _single(out, "program_id", "cohort", "roster_names", "dropouts", "idle", "headcount")


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.quality import duplicate_submissions as op

    cols = ["response_id", "program_id", "first_submitted_at", "resident", "record_no", "surgery_date",
            "specialty", "level", "procedure"]
    return op(_current(spark, data_dir, cols))


def month_overlap_rows(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    from caseledger.operators.quality import month_overlap_rows as op

    m = parse_month_text(report_month_text(spark, month))
    return op(_current(spark, data_dir, ["response_id", "program_id", "resident", "event_date"]), m, previous_month(m))


def edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.curate import edit_history as op

    return op(read_table(spark, data_dir, "surgery_log"))


# ---------------------------------------------------------------- activity over all years

def program_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.activity import program_activity_by_month as op

    return op(_current(spark, data_dir, ["response_id", "program_id", "resident", "record_no", "event_date", "level"]))


def calendar_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.activity import calendar_month_activity as op

    return op(_current(spark, data_dir, ["response_id", "program_id", "resident", "event_date", "level"]))


def late_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.activity import late_submissions as op

    return op(_current(spark, data_dir, ["response_id", "program_id", "first_submitted_at", "event_date"]))


def resident_inactivity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.activity import resident_inactivity_gaps as op

    return op(_current(spark, data_dir, ["response_id", "program_id", "resident", "event_date"]))


def surgery_case_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.activity import surgery_case_teams as op

    return op(_current(spark, data_dir, ["response_id", "program_id", "resident", "record_no", "event_date", "specialty"]))


def case_sharing_components(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.graph import case_sharing_components as op
    from caseledger.session import shared_dir

    shared_dir(spark)
    return op(_current(spark, data_dir, ["response_id", "program_id", "resident", "record_no", "event_date"]))


# ---------------------------------------------------------------- approximate summaries

def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.approx import approx_distinct_patients as op

    return op(_current(spark, data_dir, ["response_id", "program_id", "record_no", "event_date"]))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.activity import calendar_month_activity as months
    from caseledger.operators.approx import approx_volume_quantiles as op

    cur = _current(spark, data_dir, ["response_id", "program_id", "resident", "event_date", "level"])
    return op(months(cur))


def frequent_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    from caseledger.operators.approx import frequent_procedures as op

    return op(_current(spark, data_dir, ["response_id", "specialty", "procedure"]))


# ---------------------------------------------------------------- sharing

PSEUDONYM_CONF = "caseledger.pseudonym.secret"


def pseudonym_secret(spark: SparkSession) -> str:
    """The pseudonym key: ``caseledger.pseudonym.secret``, else a random key kept in the shared folder.

    The stored key is created once and reused, so pseudonyms stay stable
    across runs; it is never written into the shared table.
    """
    import secrets

    from caseledger.session import path_exists, shared_dir

    configured = spark.conf.get(PSEUDONYM_CONF, None)
    if configured:
        return configured
    path = shared_dir(spark) + "/caseledger-pseudonym-key"
    if not path_exists(spark, path):
        spark.createDataFrame([(secrets.token_hex(32),)], "key string").coalesce(1).write.mode("ignore").text(path)
    return spark.read.text(path).first()[0]


def pseudonymized_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shareable log (no patient name or e-mail, pseudonymous records) and return it."""
    from caseledger.operators.privacy import pseudonymized_log as op
    from caseledger.session import folder_output_dir, setting

    cols = ["response_id", "program_id", "record_no", "resident", "event_date", "specialty", "level", "procedure"]
    out = op(_current(spark, data_dir, cols), pseudonym_secret(spark))
    path = folder_output_dir(spark, "pseudonymized_log", data_dir)
    with setting(spark, *SMALL_PIECES):
        out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- raw sheet exports

def load_roster_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse roster CSV exports and write them partitioned by program."""
    from caseledger.session import folder_output_dir
    from caseledger.sources.exports import load_roster_exports as op

    rows = op(read_table(spark, data_dir, "sheet_exports"))
    path = folder_output_dir(spark, "roster_exports", data_dir)
    rows.write.mode("overwrite").partitionBy("program_id").parquet(path)
    return spark.read.parquet(path).select(
        "export_id", F.col("program_id").cast("bigint"), "line_no", "name", "entry_date", "dropout_raw", "end_raw"
    )


def load_log_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log CSV exports (personal columns dropped) and write them partitioned by program."""
    from caseledger.session import folder_output_dir
    from caseledger.sources.exports import load_log_exports as op

    rows = op(read_table(spark, data_dir, "sheet_exports"))
    path = folder_output_dir(spark, "log_exports", data_dir)
    rows.write.mode("overwrite").partitionBy("program_id").parquet(path)
    return spark.read.parquet(path).select(
        "export_id", F.col("program_id").cast("bigint"), "line_no", "valid", "submitted_at", "resident", "event_date",
        "specialty", "level",
    )


# ---------------------------------------------------------------- whole reports

def report_from_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a whole report for every exported log sheet and return its residents' counts."""
    from caseledger.plans.sheets import report_from_sheets as op
    from caseledger.session import folder_output_dir

    return op(read_table(spark, data_dir, "sheet_exports"), folder_output_dir(spark, "sheet_reports", data_dir))


def monthly_program_report(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    """Write every section of the month's report; rows written per program and section."""
    from caseledger.plans.report import monthly_program_report as op
    from caseledger.session import folder_output_dir

    m = parse_month_text(report_month_text(spark, month))
    return op(spark, data_dir, m, folder_output_dir(spark, "report", data_dir))


def printed_report(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    """The month's report for every program as printed lines, page by page."""
    from caseledger.plans.printed import printed_report as op
    from caseledger.session import stored_for_session

    rep = Report.for_month(spark, data_dir, month)
    return _single(op(stored_for_session(rep.e, "enriched"), rep.grid), "program_id", "page", "line", "cells")


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cutoff and share window of every elapsed month of each requested report month."""
    from caseledger.operators.periods import validate_report_requests as op

    months = op(read_table(spark, data_dir, "report_requests")).where("valid").select("report_month").distinct()
    return trends.month_spine(months)


def report_sections_readback(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    """Every number stored for the month and the one before, after a rerun of the month alone."""
    from caseledger.plans.report import report_sections_readback as op
    from caseledger.session import folder_output_dir

    m = parse_month_text(report_month_text(spark, month))
    return op(spark, data_dir, m, folder_output_dir(spark, "rerun_report", data_dir))


def serve_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each distinct valid requested report once and record every request's outcome."""
    from caseledger.plans.report import serve_report_requests as op
    from caseledger.session import folder_output_dir

    return op(spark, data_dir, folder_output_dir(spark, "served_reports", data_dir))


def report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents whose counts changed after a coordinator's report was handed out, for every request."""
    from caseledger.functions.dates import parse_report_month
    from caseledger.operators.corrections import report_corrections as op

    requests = read_table(spark, data_dir, "report_requests").withColumn("report_month", parse_report_month("month_text"))
    log = read_table(spark, data_dir, "surgery_log", ["response_id", "submitted_at", "program_id", "resident", "surgery_date"])
    return op(log, _residents(spark, data_dir), requests)


def backfill_academic_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date counts of every covered report month, written by report month."""
    from caseledger.plans.report import backfill_academic_year as op
    from caseledger.session import folder_output_dir

    return op(spark, data_dir, covered_months(), folder_output_dir(spark, "backfill_ytd_counts", data_dir))


def late_row_restatement(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    from caseledger.plans.report import late_row_restatement as op

    return op(spark, data_dir, parse_month_text(report_month_text(spark, month)))


# ---------------------------------------------------------------- streams

def _stream_dirs(spark: SparkSession, name: str, data_dir: str, layout: str = "") -> tuple[str, str]:
    """Table and progress of a stream; ``layout`` keeps apart what earlier versions stored in another form."""
    from caseledger.session import stream_dir
    from caseledger.sources.tables import table_path
    from caseledger.streaming.log_stream import file_version

    version = file_version(spark, table_path(data_dir, "surgery_log"))  # a replaced log is read in full
    base = stream_dir(spark, name, data_dir, layout + version)
    return base + "/table", base + "/checkpoint"


def _run_log_upkeep(spark: SparkSession, data_dir: str, counts_only: bool = False) -> str:
    """Consume what has arrived; the curated log and the counts each have a stream of their own."""
    from caseledger.streaming.log_stream import COUNT_COLUMNS, CURATED_COLUMNS, log_stream, start_log_upkeep

    months = covered_months()
    covered = f"{'count' if counts_only else 'log'}-upkeep-{months.months[0]:%Y%m}-{months.months[-1]:%Y%m}"  # totals hold these months only
    table, ckpt = _stream_dirs(spark, covered, data_dir, "-versions")
    columns = COUNT_COLUMNS if counts_only else CURATED_COLUMNS
    q = start_log_upkeep(log_stream(spark, data_dir), table, ckpt, months, columns=columns)
    q.awaitTermination()
    return table


def stream_surgery_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the log as a stream into a curated current-version table and return that table."""
    from caseledger.streaming.log_stream import read_curated

    return read_curated(spark, _run_log_upkeep(spark, data_dir))


def stream_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month counts per program maintained from the response stream."""
    from caseledger.streaming.log_stream import read_month_counts

    return read_month_counts(spark, _run_log_upkeep(spark, data_dir, counts_only=True))


def stream_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date totals of every program and covered report month maintained from the stream."""
    from caseledger.streaming.log_stream import read_report_totals

    programs = read_table(spark, data_dir, "programs", ["program_id"])
    return read_report_totals(spark, _run_log_upkeep(spark, data_dir, counts_only=True), programs, covered_months())


def stream_duplicate_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass the response stream on with exact re-deliveries removed."""
    from caseledger.streaming.log_stream import log_stream, start_duplicate_suppression

    out, ckpt = _stream_dirs(spark, "dedup", data_dir)
    start_duplicate_suppression(log_stream(spark, data_dir), out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def _resident_days(rep: Report) -> DataFrame:
    from caseledger.streaming.log_stream import log_stream
    from caseledger.streaming.resident_days import report_days, start_resident_days

    table, ckpt = _stream_dirs(rep.spark, "resident-days", rep.data_dir, "-versions")
    start_resident_days(log_stream(rep.spark, rep.data_dir), table, ckpt).awaitTermination()
    return report_days(rep.spark, table, rep.residents, rep.months)


def stream_ytd_counts(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    """The report's headline table from counts that the response stream keeps, without the log's history."""
    from caseledger.streaming.resident_days import ytd_counts_of_days

    counted = ytd_counts_of_days(_resident_days(Report.for_month(spark, data_dir, month)))
    return _single(counted, "program_id", "resident", "cohort", "n", "position")


def stream_cohort_headcount(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    """Active residents per training year from counts that the response stream keeps."""
    rep = Report.for_month(spark, data_dir, month)
    return _single(counts.cohort_headcount(_resident_days(rep), rep.grid), "program_id", "cohort", "headcount")


# ---------------------------------------------------------------- learned analytics

def specialty_from_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted specialty for responses whose specialty is null or not standard."""
    from caseledger.operators.models import specialty_from_procedure as op

    filled, _ = op(_current(spark, data_dir, ["response_id", "program_id", "specialty", "procedure", "diagnosis"]))
    return filled


def dropout_risk_scores(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    """Dropout risk of every active roster resident of the report month, from surgeries up to its last day."""
    from caseledger.operators.models import dropout_risk_scores as op

    rep = Report.for_month(spark, data_dir, month)
    cur = _current(spark, data_dir, ["response_id", "program_id", "resident", "event_date", "level"])
    cur = cur.where(F.col("event_date") <= F.last_day(F.lit(rep.months.months[0])))
    resolved = resolve_roster_op(banded_roster(rep.residents, rep.months))
    res = read_table(spark, data_dir, "residents", ["program_id", "name", "dropout_raw"])
    return _single(op(cur, res, resolved), "program_id", "resident", "cohort", "risk", "risk_rank")


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surgery count forecast per program for the month after the log's last submission."""
    from caseledger.operators.models import monthly_volume_forecast as op

    last = read_table(spark, data_dir, "surgery_log", ["submitted_at"]).agg(F.max("submitted_at")).first()[0]
    last_month = (last.date() if last else dt.date.today()).replace(day=1)  # an empty log has no forecasts
    return op(_current(spark, data_dir, ["response_id", "program_id", "event_date", "level"]), last_month)
