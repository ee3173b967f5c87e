"""Plan checks: report jobs stay in the JVM, form no pairwise joins and read only the columns they use."""

import contextlib
import io

import pytest

from caseledger import jobs

REPORT_JOBS = [
    "enrich_log", "ytd_counts", "ytd_total", "cohort_headcount", "month_counts", "month_cohort_avg",
    "active_residents", "observed_specialties", "month_counts_zero_filled", "level_crosstab", "level_totals",
    "specialty_crosstab", "specialty_crosstab_full", "specialty_mix", "specialty_mix_full",
    "cumulative_by_resident", "cumulative_cohort_avg", "level_share_by_cohort", "level_share_labels",
    "top_residents", "cohort_benchmark", "specialty_coverage_gaps", "idle_roster_residents",
    "program_activity_by_month", "calendar_month_activity", "duplicate_submissions", "surgery_case_teams",
    "level_progression",
]
PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_plan_has_no_pairwise_join_or_python(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert not any(p in plan for p in PAIRWISE), name
    assert not any(p in plan for p in PYTHON), name


def test_log_scan_reads_only_used_columns(spark, sf0001):
    plan = plan_text(jobs.ytd_counts(spark, sf0001))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "response_id" in line]
    assert schemas
    for s in schemas:
        for personal in ("patient_name", "email", "procedure", "notes", "diagnosis", "record_no"):
            assert personal not in s


def test_whole_stage_codegen_in_core_plan(spark, sf0001):
    df = jobs.ytd_counts(spark, sf0001)
    df.collect()
    plan = plan_text(df)
    assert "isFinalPlan=true" in plan
    codegen = [line for line in plan.splitlines() if "* HashAggregate" in line or "* Project" in line]
    assert codegen


ONE_LOG_READ = [
    "month_counts_zero_filled", "level_crosstab", "specialty_crosstab", "specialty_crosstab_full",
    "cohort_benchmark", "month_cohort_avg", "cumulative_cohort_avg", "cohort_roster_summary",
    "ytd_counts", "active_residents", "cohort_headcount", "month_counts",
]


def log_scans(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if line.startswith("Location") and "surgery_log" in line)


@pytest.mark.parametrize("name", ONE_LOG_READ)
def test_roster_and_counts_share_one_log_read(spark, sf0001, name):
    assert log_scans(plan_text(getattr(jobs, name)(spark, sf0001))) == 1, name


def test_specialty_mix_reads_the_log_for_rows_and_categories_only(spark, sf0001):
    assert log_scans(plan_text(jobs.specialty_mix(spark, sf0001))) == 2
