"""Stream jobs take up where an earlier run stopped."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from caseledger import jobs
from caseledger.session import OUTPUT_CONF


def test_a_second_run_reads_only_new_files(spark, sf0001, tmp_path):
    log = spark.read.parquet(os.path.join(sf0001, "surgery_log.parquet"))
    arriving = str(tmp_path / "data" / "surgery_log.parquet")
    half = F.pmod(F.xxhash64("response_id", "submitted_at"), F.lit(2))  # splits the versions of a response too
    spark.conf.set(OUTPUT_CONF, str(tmp_path / "out"))
    try:
        for part in (0, 1, None):
            if part is not None:
                log.where(half == part).coalesce(1).write.mode("append").parquet(arriving)
            curated = jobs.stream_surgery_log_upsert(spark, str(tmp_path / "data"))
            passed = jobs.stream_duplicate_suppression(spark, str(tmp_path / "data"))
            seen = log if part != 0 else log.where(half == 0)
            assert curated.count() == seen.select("response_id").distinct().count()
            assert passed.count() == seen.select("response_id", "submitted_at").distinct().count()
        latest = {tuple(r) for r in log.groupBy("response_id").agg(F.max("submitted_at")).collect()}
        assert {tuple(r) for r in curated.select("response_id", "submitted_at").collect()} == latest
        (commits,) = (tmp_path / "out").glob("streams/log-upkeep-*/*/checkpoint/commits")
        assert sorted(f.name for f in commits.iterdir() if f.name.isdigit()) == ["0", "1"]  # the third run had no batch
    finally:
        spark.conf.unset(OUTPUT_CONF)


def test_a_replaced_log_file_is_read_in_full(spark, sf0001, tmp_path):
    log = pq.read_table(os.path.join(sf0001, "surgery_log.parquet"))
    data = tmp_path / "data"
    data.mkdir()
    spark.conf.set(OUTPUT_CONF, str(tmp_path / "out"))
    try:
        for part in (log.slice(0, 100), log):
            pq.write_table(part, data / "surgery_log.parquet")
            curated = jobs.stream_surgery_log_upsert(spark, str(data))
            passed = jobs.stream_duplicate_suppression(spark, str(data))
            rows = part.select(["response_id", "submitted_at"]).to_pylist()
            assert curated.count() == len({r["response_id"] for r in rows})
            assert passed.count() == len({tuple(r.values()) for r in rows})
    finally:
        spark.conf.unset(OUTPUT_CONF)
