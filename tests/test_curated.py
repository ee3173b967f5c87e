"""The curated log is written once and report jobs read it instead of deduplicating the raw log."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from caseledger import jobs
from caseledger.operators import curate
from caseledger.operators.curate import CURATED_COLUMNS, _folders, current_responses, read_curated_log, write_curated_log
from caseledger.session import CURATED_CONF, OUTPUT_CONF, curated_log_dir, setting
from caseledger.sources.tables import read_table
from tests.compare import assert_same, spark_rows

SAME_WITH_CURATED = ["ytd_counts", "level_crosstab", "quarantine_log_rows", "unmatched_log_names", "surgery_case_teams"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def curated(spark, sf001):
    stored = jobs.upsert_surgery_log(spark, sf001)
    return curated_log_dir(spark, sf001), stored


def test_curated_table_equals_raw_derivation_and_rerun_adds_nothing(spark, sf001, curated):
    path, stored = curated
    want = current_responses(read_table(spark, sf001, "surgery_log")).select(*CURATED_COLUMNS)
    assert_same(spark_rows(stored), spark_rows(want), "curated")
    n = stored.count()
    again = jobs.upsert_surgery_log(spark, sf001)
    assert again.count() == n == again.select("response_id").distinct().count()


@pytest.mark.parametrize("name", SAME_WITH_CURATED)
def test_jobs_read_the_curated_log_with_equal_results(spark, sf001, curated, name):
    raw = spark_rows(getattr(jobs, name)(spark, sf001))
    spark.conf.set(CURATED_CONF, "true")
    try:
        df = getattr(jobs, name)(spark, sf001)
        assert "max_by" not in plan_text(df)
        assert_same(spark_rows(df), raw, name)
    finally:
        spark.conf.unset(CURATED_CONF)


def test_halves_merged_in_either_order_give_the_whole_log(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "surgery_log")
    late = log.submitted_at > log.selectExpr("percentile_approx(submitted_at, 0.5)").first()[0]
    want = spark_rows(current_responses(log).select(*CURATED_COLUMNS))
    for name, parts in (("forward", (~late, late)), ("backward", (late, ~late))):
        for part in parts:
            stored = write_curated_log(log.where(part), str(tmp_path / name))
        assert_same(spark_rows(stored), want, name)


def test_monthly_report_reads_its_academic_year_only(spark, sf001, curated):
    with setting(spark, CURATED_CONF, "true"):
        plan = plan_text(jobs.ytd_counts(spark, sf001, month="09/2023"))
        assert re.search(r"PartitionFilters: .*academic_year#\d+ >= 2023.*academic_year#\d+ <= 2023", plan)
        assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(event_date,2023-03-01\)", plan)
        assert "response_id" not in "".join(re.findall(r"Exchange\n.*\n?Arguments: hashpartitioning\(([^)]*)", plan))


def test_merge_rewrites_only_folders_that_hold_its_responses(spark, sf0001, tmp_path):
    path = str(tmp_path / "log")
    log = read_table(spark, sf0001, "surgery_log")
    write_curated_log(log, path)
    before = set(_folders(spark, path))
    edited = current_responses(log).where("event_date BETWEEN '2022-05-01' AND '2022-05-31'").orderBy("response_id").limit(1)
    key = edited.first()["response_id"]
    edit = log.where(F.col("response_id") == key).withColumn("surgery_date", F.lit("01/06/2021")).withColumn("submitted_at", F.lit("2026-01-01").cast("timestamp_ntz"))
    stored = write_curated_log(edit, path)
    after = set(_folders(spark, path))
    assert {f[0] for f in before - after} == {2021, 2022} and len(before - after) == 2
    assert_same(spark_rows(stored), spark_rows(current_responses(log.unionByName(edit)).select(*CURATED_COLUMNS)), "edited")


def test_stopped_merge_leaves_the_log_as_it_was(spark, sf0001, tmp_path, monkeypatch):
    path = str(tmp_path / "log")
    log = read_table(spark, sf0001, "surgery_log")
    want = spark_rows(write_curated_log(log.where("response_id % 2 = 0"), path))

    def stop(*_):
        raise OSError("stopped")

    monkeypatch.setattr(curate, "path_exists", stop)
    with pytest.raises(OSError):
        write_curated_log(log, path)
    assert_same(spark_rows(read_curated_log(spark, path).select(*CURATED_COLUMNS)), want, "after the stop")


def test_first_merge_stores_nothing_in_between(spark, sf0001, tmp_path, monkeypatch):
    log = read_table(spark, sf0001, "surgery_log")
    monkeypatch.delattr(curate, "stored_for_session")
    stored = write_curated_log(log, str(tmp_path / "log"))
    assert_same(spark_rows(stored), spark_rows(current_responses(log).select(*CURATED_COLUMNS)), "first merge")


def test_shareable_log_is_read_in_small_pieces(spark, sf0001, tmp_path, monkeypatch):
    used = []

    @contextlib.contextmanager
    def noted(spark, key, value):
        used.append(key)
        with setting(spark, key, value):
            yield

    with setting(spark, OUTPUT_CONF, str(tmp_path)):
        monkeypatch.setattr("caseledger.session.setting", noted)
        assert jobs.pseudonymized_log(spark, sf0001).count() == read_table(spark, sf0001, "surgery_log").select("response_id").distinct().count()
    assert used == ["spark.sql.files.maxPartitionBytes"]
