"""Whole-report runs: sections written per month, reruns replacing a month, request outcomes."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from caseledger.operators import counts
from caseledger.operators.periods import ReportMonths
from caseledger.plans import report
from caseledger.sources.tables import read_table
from tests.fixtures import REQUESTS_SCHEMA, edge_frames, write_tables

JUNE, MAY = dt.date(2021, 6, 1), dt.date(2021, 5, 1)

EXPECTED_JUNE_ROWS = {
    "cover": 1, "ytd_counts": 6, "cohort_headcount": 3, "cumulative_cohort_avg": 4, "cumulative_by_resident": 16,
    "month_counts": 6, "month_cohort_avg": 3, "month_counts_zero_filled": 6, "level_crosstab": 6, "level_totals": 1,
    "level_share_by_cohort": 12, "specialty_crosstab": 6, "specialty_mix": 40, "specialty_crosstab_full": 6,
    "specialty_mix_full": 40,
}


@pytest.fixture(scope="module")
def data_dirs(spark):
    log, residents, programs = edge_frames(spark)
    # Requests are made up for the test.
    requests = spark.createDataFrame(
        [
            (1, 1, "06/2021", dt.datetime(2021, 7, 3), "coord@example.org"),
            (2, 1, "6/2021", dt.datetime(2021, 7, 9), None),
            (3, 1, "13/2021", dt.datetime(2021, 7, 9), None),
            (4, 2, "06/2021", dt.datetime(2021, 7, 4), None),
            (5, 1, None, dt.datetime(2021, 7, 4), None),
        ],
        REQUESTS_SCHEMA,
    )
    full = write_tables(
        {"surgery_log": log, "residents": residents, "programs": programs, "report_requests": requests},
        tempfile.mkdtemp(prefix="tables-"),
    )
    no_log = write_tables(
        {"surgery_log": log.limit(0), "residents": residents, "programs": programs, "report_requests": requests},
        tempfile.mkdtemp(prefix="tables-"),
    )
    return full, no_log


def section_rows(spark, out, section, month):
    return report.read_section(spark, out, section).where(F.col("report_month") == F.lit(month))


def test_monthly_report_writes_every_section(spark, data_dirs):
    full, _ = data_dirs
    out = tempfile.mkdtemp(prefix="report-")
    summary = report.monthly_program_report(spark, full, JUNE, out)
    got = {(r.program_id, r.section): r.n_rows for r in summary.collect()}
    assert got == {(1, s): n for s, n in EXPECTED_JUNE_ROWS.items()}
    for section, n in EXPECTED_JUNE_ROWS.items():
        assert section_rows(spark, out, section, JUNE).where("program_id = 1").count() == n
    ytd = section_rows(spark, out, "ytd_counts", JUNE).orderBy("position").collect()
    assert [(r.resident, r.n) for r in ytd][:2] == [("Ana de Sa", 4), ("Eva", 3)]


def test_rerun_replaces_only_its_month_even_when_empty(spark, data_dirs):
    full, no_log = data_dirs
    out = tempfile.mkdtemp(prefix="report-")
    report.monthly_program_report(spark, full, MAY, out)
    report.monthly_program_report(spark, full, JUNE, out)
    may_before = section_rows(spark, out, "ytd_counts", MAY).count()
    assert section_rows(spark, out, "month_counts", JUNE).count() == 6
    summary = report.monthly_program_report(spark, no_log, JUNE, out)
    got = {r.section: r.n_rows for r in summary.where("program_id = 1").collect()}
    assert got["month_counts"] == 0 and got["specialty_mix"] == 0 and got["cover"] == 1
    assert section_rows(spark, out, "month_counts", JUNE).count() == 0
    assert section_rows(spark, out, "ytd_counts", JUNE).count() == 0
    assert section_rows(spark, out, "ytd_counts", MAY).count() == may_before > 0


def test_serve_requests_runs_each_month_once_and_records_outcomes(spark, data_dirs):
    full, _ = data_dirs
    out = tempfile.mkdtemp(prefix="served-")
    got = {r.request_id: (r.status, r.report_month, r.ytd_total) for r in report.serve_report_requests(spark, full, out).collect()}
    assert got == {
        1: ("done", JUNE, 12), 2: ("done", JUNE, 12), 3: ("rejected", None, None),
        4: ("done", JUNE, 0), 5: ("rejected", None, None),
    }
    cover = section_rows(spark, out, "cover", JUNE)
    assert sorted(r.program_id for r in cover.collect()) == [1, 2]
    assert section_rows(spark, out, "ytd_counts", JUNE).count() == 6


def test_backfill_matches_single_month_reports(spark, data_dirs):
    from caseledger import jobs

    full, _ = data_dirs
    out = tempfile.mkdtemp(prefix="backfill-")
    months = ReportMonths([dt.date(2021, m, 1) for m in (3, 4, 5, 6, 7)])
    back = report.backfill_academic_year(spark, full, months, out)
    for m in months.months:
        want = jobs.ytd_counts(spark, full, month=m.strftime("%m/%Y")).select("program_id", "resident", "n", "position")
        got = back.where(F.col("report_month") == F.lit(m)).select("program_id", "resident", "n", "position")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stopped_run_leaves_every_section_of_the_old_month(spark, data_dirs, monkeypatch):
    full, no_log = data_dirs
    out = tempfile.mkdtemp(prefix="report-")
    report.monthly_program_report(spark, full, JUNE, out)
    before = {s: sorted(map(str, section_rows(spark, out, s, JUNE).collect())) for s in report.SECTIONS}
    write = report.write_section

    def stop_midway(df, table_dir, *args):
        if table_dir.endswith("level_totals"):
            raise OSError("stopped")
        write(df, table_dir, *args)

    monkeypatch.setattr(report, "write_section", stop_midway)
    with pytest.raises(OSError):
        report.monthly_program_report(spark, no_log, JUNE, out)
    assert {s: sorted(map(str, section_rows(spark, out, s, JUNE).collect())) for s in report.SECTIONS} == before


def test_readback_after_a_rerun_finds_one_month_replaced(spark, sf0001):
    from caseledger import jobs

    september, august = dt.date(2023, 9, 1), dt.date(2023, 8, 1)
    stored = jobs.report_sections_readback(spark, sf0001, month="09/2023").collect()
    keys = [(r.report_month, r.program_id, r.section, tuple(r["item"]), r.measure) for r in stored]
    assert len(keys) == len(set(keys))
    values = dict(zip(keys, (r.value for r in stored)))
    log = read_table(spark, sf0001, "surgery_log")
    then = log.where("submitted_at < '2023-10-01'")
    for month, source in ((august, then), (september, log)):
        e = report.enriched(spark, sf0001, ReportMonths.single(month), source)
        want = {(month, r.program_id, "ytd_counts", (r.resident,), "n"): r.n for r in counts.ytd_counts(e).collect()}
        assert {k: v for k, v in values.items() if k[0] == month and k[2] == "ytd_counts" and k[4] == "n"} == want
        want = {(month, r.program_id, "month_cohort_avg", (r.cohort,), "average"): r.average for r in counts.month_cohort_avg(e, grid=counts.program_grid(read_table(spark, sf0001, "programs", ["program_id"]), ReportMonths.single(month))).collect()}
        assert {k: v for k, v in values.items() if k[0] == month and k[2] == "month_cohort_avg" and k[4] == "average"} == want
    assert {k[4] for k in keys if k[2] == "cover"} == {"n_months"} and {k[3] for k in keys if k[2] == "level_totals"} == {()}


def test_sections_read_the_report_month_apart_and_shared_tables_once(spark, data_dirs, monkeypatch):
    full, _ = data_dirs
    out, stored = tempfile.mkdtemp(prefix="report-"), {}
    write = report.materialize

    def noted(df, path, *folders):
        stored[path.rsplit("/", 1)[1]] = folders
        return write(df, path, *folders)

    monkeypatch.setattr(report, "materialize", noted)
    months = ReportMonths([MAY, JUNE])
    report.write_report(spark, full, months, out)
    assert stored == {"enriched": ("in_month",), "headcount": (), "active": (), "observed": ()}
    e = report.enriched(spark, full, months).cache()
    direct = report.report_sections(e, counts.program_grid(read_table(spark, full, "programs", ["program_id"]), months))
    for name, want in direct.items():
        got = report.read_section(spark, out, name).select(*want.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), name
