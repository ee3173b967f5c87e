"""Counts kept by the response stream equal those of the whole log."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseledger import jobs
from caseledger.session import OUTPUT_CONF, setting
from caseledger.sources.tables import read_table
from caseledger.streaming.resident_days import _moves
from tests.compare import spark_rows
from tests.test_streaming import arrival_files


def same_report(spark, data_dir, month):
    for kept, whole in ((jobs.stream_ytd_counts, jobs.ytd_counts), (jobs.stream_cohort_headcount, jobs.cohort_headcount)):
        got = spark_rows(kept(spark, data_dir, month))
        assert got and got == spark_rows(whole(spark, data_dir, month))


def test_reports_after_every_arrival(spark, sf0001, tmp_path):
    """Edits, copies and older versions that come late leave the counts of the log as it then stands."""
    data = tmp_path / "data"
    (data / "surgery_log.parquet").mkdir(parents=True)
    for name in ("residents", "programs"):
        read_table(spark, sf0001, name).write.parquet(str(data / f"{name}.parquet"))
    with setting(spark, OUTPUT_CONF, str(tmp_path / "out")):
        for k, part in enumerate(arrival_files(sf0001, 3)):
            pq.write_table(part, data / "surgery_log.parquet" / f"part-{k}.parquet")
            same_report(spark, str(data), "02/2025" if k else "02/2021")
        same_report(spark, str(data), "09/2023")
        (table,) = (tmp_path / "out").glob("streams/resident-days/*/table")
        batches = sorted(table.glob("batch_id=*"))
        assert len(batches) == 3  # the reports in between had no new rows to read
        assert not list(batches[-1].rglob("*.parquet"))  # copies and older versions change nothing


@pytest.mark.parametrize("rows", [0, 1])
def test_a_log_without_countable_rows(spark, sf0001, tmp_path, rows):
    data = str(tmp_path / "data")
    for name in ("residents", "programs"):
        read_table(spark, sf0001, name).write.parquet(f"{data}/{name}.parquet")
    read_table(spark, sf0001, "surgery_log").limit(rows).withColumn("resident", F.lit(None).cast("string")).write.parquet(f"{data}/surgery_log.parquet")
    with setting(spark, OUTPUT_CONF, str(tmp_path / "out")):
        assert jobs.stream_ytd_counts(spark, data).isEmpty()
        assert {r.headcount for r in jobs.stream_cohort_headcount(spark, data).collect()} == {0}


def test_a_batch_moves_only_what_its_newer_versions_change(spark):
    """Made-up responses: an edit, a copy and a new one, all arriving at 10:00."""
    version = "struct<submitted_at:timestamp,arrived:timestamp,program_id:bigint,resident:string,event_date:date>"
    rows = spark.sql(f"""
        SELECT response_id, CAST(versions AS array<{version}>) AS versions, TIMESTAMP '2024-01-02 10:00:00' AS now FROM VALUES
        (1, array(struct('2024-01-01 08:00:00', '2024-01-02 09:00:00', 7L, 'Ana', '2024-01-01'), struct('2024-01-01 09:00:00', '2024-01-02 10:00:00', 7L, 'Bia', '2024-01-01'))),
        (2, array(struct('2024-01-01 08:00:00', '2024-01-02 09:00:00', 7L, 'Caio', '2024-01-01'), struct('2024-01-01 08:00:00', '2024-01-02 10:00:00', 7L, 'Caio', '2024-01-01'))),
        (3, array(struct('2024-01-01 08:00:00', '2024-01-02 10:00:00', 7L, 'Davi', '2024-01-01'))) AS t(response_id, versions)""")
    assert {(r.resident, r.n) for r in _moves(rows).collect()} == {("Ana", -1), ("Bia", 1), ("Davi", 1)}


def test_a_small_batch_fills_one_file_for_each_academic_year(spark, sf0001, tmp_path):
    with setting(spark, OUTPUT_CONF, str(tmp_path)):
        assert jobs.stream_ytd_counts(spark, sf0001).count()
    years = list(tmp_path.glob("streams/resident-days/*/table/batch_id=0/academic_year=*"))
    assert len(years) > 1 and all(len(list(y.glob("*.parquet"))) == 1 for y in years)
