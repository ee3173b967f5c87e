"""Readers for the logbook tables stored as Parquet.

Each reader selects only the columns its callers use, so the Parquet scan
reads no other column (column pruning reaches the ``ReadSchema``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.functions.dates import academic_start_of

# Rows of the log take many times the room of their files, so jobs that sort whole responses as they read
# them take the files in small pieces: a task's memory then doesn't grow with the log.
SMALL_PIECES = ("spark.sql.files.maxPartitionBytes", "16m")
TABLES = ("programs", "residents", "surgery_log", "report_requests", "sheet_exports")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def programs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "programs")


def residents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "residents")


def surgery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "surgery_log")


def report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_requests")


def sheet_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_exports")


def current_log(
    spark: SparkSession, data_dir: str, columns: list[str] | tuple[str, ...] | None = None, period: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Current responses (``columns`` of them) of the log in ``data_dir``.

    With the setting ``caseledger.curated.log`` at true, the curated log that
    ``upsert_surgery_log`` wrote for this folder is read, already one row per
    response; otherwise, or without one, the raw log is deduplicated here.
    Callers that only use surgeries dated in ``period`` (first and last day)
    name it, and only the academic years it touches are read from the curated
    log.
    """
    from caseledger.operators.curate import CURATED_COLUMNS, current_responses, read_curated_log
    from caseledger.session import CURATED_CONF, curated_log_dir

    if spark.conf.get(CURATED_CONF, "false").lower() == "true":
        log = read_curated_log(spark, curated_log_dir(spark, data_dir))
        if log is not None:
            if period:
                first, last = (academic_start_of(d).year for d in period)
                log = log.where(F.col("academic_year").between(first, last) & F.col("event_date").between(*period))
            return log.select(*(columns or CURATED_COLUMNS))
    return current_responses(read_table(spark, data_dir, "surgery_log"), columns)
