"""Streams over arrival-ordered files, stopped and restarted, equal the batch results."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseledger import jobs
from caseledger.functions.dates import month_range
from caseledger.operators.activity import monthly_counts
from caseledger.operators.curate import current_responses
from caseledger.operators.counts import program_grid, ytd_total
from caseledger.operators.enrich import ENRICH_INPUT, enrich_log
from caseledger.operators.periods import ReportMonths
from caseledger.session import OUTPUT_CONF, setting
from caseledger.streaming.log_stream import (
    COUNT_COLUMNS,
    log_stream,
    read_curated,
    read_month_counts,
    read_report_totals,
    start_duplicate_suppression,
    start_log_upkeep,
)
from tests.compare import assert_same, spark_rows

MONTHS = ReportMonths(month_range((2019, 3), (2025, 2)))


def arrival_files(data_dir: str, n_files: int = 5) -> list:
    """The log in submission order cut into files; old versions of edited responses and a batch of
    exact copies are held back to the last file, so they arrive late and out of order."""
    t = pq.read_table(os.path.join(data_dir, "surgery_log.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[("submitted_at", "ascending"), ("response_id", "ascending")]))
    ids = t.column("response_id").to_pylist()
    seen, older = {}, set()
    for i in range(len(ids) - 1, -1, -1):
        if ids[i] in seen and t.column("submitted_at")[i].as_py() < seen[ids[i]]:
            older.add(i)
        seen.setdefault(ids[i], t.column("submitted_at")[i].as_py())
    late = sorted(older)[: max(1, len(older) // 2)]
    keep = [i for i in range(len(ids)) if i not in set(late)]
    size = (len(keep) + n_files - 2) // (n_files - 1)
    chunks = [t.take(keep[k:k + size]) for k in range(0, len(keep), size)]
    chunks.append(t.take(late + list(range(0, min(50, len(ids))))))
    return chunks


@pytest.fixture(scope="module")
def streamed(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(base, "incoming")
    os.makedirs(source)
    chunks = arrival_files(sf0001)
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "ckpt")
    dedup_out, dedup_ckpt = os.path.join(base, "dedup"), os.path.join(base, "dedup_ckpt")
    half = len(chunks) // 2
    for k, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(source, f"part-{k:03d}.parquet"))
        if k == half - 1 or k == len(chunks) - 1:
            start_log_upkeep(log_stream(spark, source, max_files_per_trigger=1), table, ckpt, MONTHS).awaitTermination()
            start_duplicate_suppression(log_stream(spark, source, max_files_per_trigger=2), dedup_out, dedup_ckpt).awaitTermination()
    return table, dedup_out


def test_curated_log_equals_batch_upsert(spark, sf0001, streamed):
    table, _ = streamed
    log = spark.read.parquet(os.path.join(sf0001, "surgery_log.parquet"))
    assert_same(spark_rows(read_curated(spark, table)), spark_rows(current_responses(log)), "curated")


def test_month_counts_equal_batch(spark, sf0001, streamed):
    table, _ = streamed
    log = spark.read.parquet(os.path.join(sf0001, "surgery_log.parquet"))
    want = monthly_counts(current_responses(log, ["response_id", "program_id", "event_date", "level"]))
    got = read_month_counts(spark, table)
    assert_same(spark_rows(got), spark_rows(want.select("program_id", "month", "n", "n_full")), "month counts")


def test_report_totals_equal_batch(spark, sf0001, streamed):
    table, _ = streamed
    log = spark.read.parquet(os.path.join(sf0001, "surgery_log.parquet"))
    residents = spark.read.parquet(os.path.join(sf0001, "residents.parquet"))
    programs = spark.read.parquet(os.path.join(sf0001, "programs.parquet")).select("program_id")
    e = enrich_log(current_responses(log, ENRICH_INPUT), residents, MONTHS)
    want = ytd_total(e, program_grid(programs, MONTHS)).select("program_id", "report_month", "n")
    got = read_report_totals(spark, table, programs, MONTHS)
    assert got.count() == programs.count() * 72
    assert_same(spark_rows(got), spark_rows(want), "report totals")


def test_duplicate_suppression_keeps_each_version_once(spark, sf0001, streamed):
    _, out = streamed
    log = spark.read.parquet(os.path.join(sf0001, "surgery_log.parquet"))
    cols = ["response_id", "submitted_at", "program_id", "resident", "surgery_date", "specialty", "level"]
    want = log.select(*cols).dropDuplicates(["response_id", "submitted_at"])
    got = spark.read.parquet(out).select(*cols)
    assert got.count() == got.select("response_id", "submitted_at").distinct().count()
    assert_same(spark_rows(got), spark_rows(want), "dedup")


def test_one_batch_is_stored_and_read_without_grouping_again(spark, sf0001, tmp_path):
    table = str(tmp_path / "table")
    start_log_upkeep(log_stream(spark, sf0001), table, str(tmp_path / "ckpt"), MONTHS).awaitTermination()
    curated = read_curated(spark, table)
    assert "Exchange" not in curated._jdf.queryExecution().executedPlan().toString()
    log = spark.read.parquet(os.path.join(sf0001, "surgery_log.parquet"))
    assert_same(spark_rows(curated), spark_rows(current_responses(log)), "one batch")


def test_totals_follow_from_the_month_counts_of_a_batch(spark, streamed):
    table, _ = streamed
    months = spark.read.parquet(os.path.join(table, "month_deltas"))
    february = months.where("month(month) = 2 AND year(month) BETWEEN 2020 AND 2025")
    totals = spark.read.parquet(os.path.join(table, "total_deltas"))
    whole_years = totals.where("month(report_month) = 2").agg(F.sum("n")).first()[0]
    assert february.count() and whole_years == months.where("month BETWEEN '2019-03-01' AND '2025-02-01'").agg(F.sum("n_named")).first()[0]


def test_counts_alone_need_no_texts(spark, sf0001, streamed, tmp_path):
    """Batches of a stream that keeps only counts store no texts and give the counts of the whole upkeep."""
    source, table = tmp_path / "incoming", str(tmp_path / "out")
    source.mkdir()
    for k, chunk in enumerate(arrival_files(sf0001, 3)):
        pq.write_table(chunk, source / f"part-{k}.parquet")
    arriving = log_stream(spark, str(source), max_files_per_trigger=1)
    start_log_upkeep(arriving, table, str(tmp_path / "ckpt"), MONTHS, columns=COUNT_COLUMNS).awaitTermination()
    assert not {"procedure", "diagnosis", "notes", "email"} & set(spark.read.parquet(f"{table}/changes").columns)
    programs = spark.read.parquet(os.path.join(sf0001, "programs.parquet")).select("program_id")
    assert_same(spark_rows(read_month_counts(spark, table)), spark_rows(read_month_counts(spark, streamed[0])), "month counts")
    totals = [spark_rows(read_report_totals(spark, t, programs, MONTHS)) for t in (table, streamed[0])]
    assert_same(*totals, "report totals")


def test_count_jobs_leave_the_texts_where_they_are(spark, sf0001, tmp_path):
    with setting(spark, OUTPUT_CONF, str(tmp_path)):
        assert jobs.stream_month_counts(spark, sf0001).count() and jobs.stream_report_totals(spark, sf0001).count()
    (changes,) = tmp_path.glob("streams/*/*/table/changes")  # both jobs share one stream
    assert "procedure" not in spark.read.parquet(str(changes)).columns
