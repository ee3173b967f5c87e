"""Session helpers: building a session for the command line and locating shared storage."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from caseledger.config import DEFAULT_REPORT_MONTH

MONTH_CONF = "caseledger.report.month"
OUTPUT_CONF = "caseledger.output.dir"
# When true, jobs read current responses from the curated log that
# ``upsert_surgery_log`` wrote for their own data folder, if there is one, instead
# of deduplicating the raw log; this saves one shuffle of the whole log per job.
CURATED_CONF = "caseledger.curated.log"


def build_session(app_name: str = "caseledger", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def report_month_text(spark: SparkSession, month: str | None = None) -> str:
    """The report month of a job: the argument, else the session setting, else the default."""
    if month:
        return month
    return spark.conf.get(MONTH_CONF, DEFAULT_REPORT_MONTH) or DEFAULT_REPORT_MONTH


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    ``spark.checkpoint.dir`` itself, which is the same in every session, not the
    folder that a session makes in it for its checkpoints.  Only a local session
    without one gets a fresh temporary folder, also set as checkpoint dir.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    d = tempfile.mkdtemp(prefix="caseledger-")
    sc.setCheckpointDir(d)
    return d


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a job's written tables: ``caseledger.output.dir`` or the shared folder."""
    base = spark.conf.get(OUTPUT_CONF, None) or os.path.join(shared_dir(spark), "caseledger-output")
    return os.path.join(base, name)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run's intermediate tables."""
    return os.path.join(shared_dir(spark), "caseledger-scratch", f"{name}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def stored_for_session(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh scratch folder and read it back; the folder goes when the application ends."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def _folder_key(data_dir: str) -> str:
    return hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()


def folder_output_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder of a table that a job writes for one data folder; no two data folders share it."""
    return output_dir(spark, f"{name}/{_folder_key(data_dir)}")


def curated_log_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the curated log of one data folder; no two data folders share it."""
    return folder_output_dir(spark, "curated_log", data_dir)


def stream_dir(spark: SparkSession, name: str, data_dir: str, version: str = "") -> str:
    """Folder of one stream's table and progress over one version of a data folder.

    It is the same in every session, so a stream started again resumes.
    """
    return output_dir(spark, f"streams/{name}/{_folder_key(data_dir)}{version}")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change one setting of the session for a while, then restore it."""
    own = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if own is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, own)
