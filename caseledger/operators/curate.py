"""Current version of every form response.

A response can be edited (a new row with the same response_id and a later
submitted_at) and rows can arrive twice as exact copies.  Reports read the
current content: the row with the latest submitted_at.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseledger.functions.dates import academic_year, parse_day_first
from caseledger.session import path_exists, stored_for_session

CURATED_COLUMNS = (
    "response_id", "program_id", "submitted_at", "first_submitted_at", "email", "resident",
    "patient_name", "record_no", "surgery_date", "event_date", "specialty", "procedure",
    "diagnosis", "level", "notes", "studied",
)


# Buckets of response_id in each academic year of the curated log, and the columns that name a folder of it.
BUCKETS = 8
FOLDER = ("academic_year", "bucket", "version")


def response_bucket(buckets: int) -> F.Column:
    """One of ``buckets`` (a divisor of 200) by ``response_id``.

    Neighbouring tasks of a grouping by ``response_id`` over 200 partitions,
    Spark's default, hold rows of the same bucket, so grouped rows can be
    written to folders of buckets as they lie, in few files.
    """
    return F.floor(F.pmod(F.hash("response_id"), F.lit(200)) / (200 // buckets)).cast("int")


def current_responses(log: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per response_id holding its latest version.

    ``first_submitted_at`` is the earliest submission of the response and
    ``event_date`` is ``surgery_date`` read day first.  ``columns`` limits the
    payload carried through the shuffle (always keep what callers need); by
    default every curated column is returned.

    Plan: a single aggregation keyed by response_id.  ``max_by(struct(...),
    submitted_at)`` picks the latest version (copies share their submission
    time and content, so any of them will do); partial aggregation collapses
    copies and versions map-side before the exchange, so even a response
    repeated very many times costs one row per map task in the shuffle.
    """
    wanted = list(columns) if columns else list(CURATED_COLUMNS)
    payload = []
    for c in wanted:
        if c == "event_date":
            if "surgery_date" not in payload:
                payload.append("surgery_date")
        elif c not in ("response_id", "submitted_at", "first_submitted_at") and c not in payload:
            payload.append(c)
    agg = log.groupBy("response_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.col("submitted_at")).alias("v"),
        F.max("submitted_at").alias("submitted_at"),
        F.min("submitted_at").alias("first_submitted_at"),
    )
    flat = agg.select(
        "response_id",
        "first_submitted_at",
        "submitted_at",
        *[F.col(f"v.{c}").alias(c) for c in payload],
    )
    if "event_date" in wanted:
        flat = flat.withColumn("event_date", parse_day_first("surgery_date"))
    return flat.select(*wanted)


def versions_now_and_before(log: DataFrame, cutoff: F.Column, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Each response's current version and its latest version submitted before ``cutoff``, in one frame.

    ``version`` is 'now' or 'before'; a response first submitted after the
    cutoff has no 'before' row.  One aggregation per response_id finds both:
    ``max_by`` skips rows whose ordering value is null, so ordering by the
    submission time only where it is before the cutoff picks the earlier
    version in the same pass, and the log is read and shuffled once.
    """
    payload = []
    for c in columns:
        name = "surgery_date" if c == "event_date" else c
        if name not in ("response_id", "submitted_at") and name not in payload:
            payload.append(name)
    before = F.when(F.col("submitted_at") < cutoff, F.col("submitted_at"))
    v = F.struct(F.col("submitted_at"), *[F.col(c) for c in payload])
    agg = log.groupBy("response_id").agg(
        F.max_by(v, F.col("submitted_at")).alias("now"),
        F.max_by(v, before).alias("before"),
    )
    tagged = agg.select(
        "response_id",
        F.explode(F.array(
            F.struct(F.lit("now").alias("version"), F.col("now").alias("v")),
            F.struct(F.lit("before").alias("version"), F.col("before").alias("v")),
        )).alias("t"),
    ).where(F.col("t.v").isNotNull())
    flat = tagged.select(
        F.col("t.version").alias("version"), "response_id", F.col("t.v.submitted_at").alias("submitted_at"),
        *[F.col(f"t.v.{c}").alias(c) for c in payload],
    )
    if "event_date" in columns:
        flat = flat.withColumn("event_date", parse_day_first("surgery_date"))
    return flat.select("version", *columns)


def version_spans(log: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Every version of each response and how long it was the current one.

    ``valid_from`` is its submission, ``valid_until`` the next version's; null
    while it is still current.  Copies of a version are merged before they
    meet the response's other versions.  ``event_date`` may be asked for.
    """
    stored = ["surgery_date" if c == "event_date" else c for c in columns]
    versions = log.groupBy("response_id", F.col("submitted_at").alias("valid_from")).agg(F.max(F.struct(*stored)).alias("v"))
    following = F.lead("valid_from").over(Window.partitionBy("response_id").orderBy("valid_from"))
    spans = versions.select("response_id", "valid_from", following.alias("valid_until"), "v.*")
    if "event_date" in columns:
        spans = spans.withColumn("event_date", parse_day_first("surgery_date"))
    return spans.select("response_id", "valid_from", "valid_until", *columns)


def latest_snapshot(spark: SparkSession, path: str) -> str | None:
    """The newest complete one of the tables written side by side in ``path``, if there is any."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    names = sorted((f.getPath().getName() for f in fs.listStatus(folder)), reverse=True)
    done = (n for n in names if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS")))
    return next((f"{path}/{n}" for n in done), None)


def _folders(spark: SparkSession, path: str) -> list[tuple[int, int, int]]:
    """Academic year, bucket and version of every folder that makes up the curated log now."""
    newest = latest_snapshot(spark, f"{path}/versions")
    return [tuple(r) for r in spark.read.parquet(newest).select(*FOLDER).collect()] if newest else []


def _folder(path: str, year: int, bucket: int, version: int) -> str:
    return f"{path}/data/academic_year={year}/bucket={bucket}/version={version}"


def _written(spark: SparkSession, path: str, version: int) -> list[tuple[int, int, int]]:
    """The folders that one merge has written."""
    if not path_exists(spark, f"{path}/data"):
        return []
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/data/academic_year=*/bucket=*/version={version}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return [tuple(int(part.partition("=")[2]) for part in f.getPath().toString().split("/")[-3:]) for f in found]


def _stored(spark: SparkSession, path: str, folders: list[tuple[int, int, int]]) -> DataFrame:
    return spark.read.option("basePath", f"{path}/data").parquet(*[_folder(path, *f) for f in folders])


def read_curated_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The curated log at ``path``, laid out by ``academic_year`` and ``bucket``; None if there is none yet."""
    folders = _folders(spark, path)
    return _stored(spark, path, folders) if folders else None


def write_curated_log(log: DataFrame, path: str) -> DataFrame:
    """Merge log rows into the curated log at ``path`` and return the table as stored.

    A response keeps its latest version and its first submission time, whether
    they come from these rows or from what was stored, so rows merged in any
    order or split, or twice, give the same table.

    The table is laid out by the academic year of the surgery (0 without a
    readable date) and by a bucket of ``response_id``, so a report reads its
    own year only.  A merge writes new versions of just those folders that
    hold its responses, before or after, and then lists the folders that count
    from now on.  Readers follow the newest complete list, so a stop midway
    loses nothing.  One merge may run at a time; older versions stay until
    someone removes them.
    """
    spark = log.sparkSession
    place = [F.coalesce(academic_year("event_date"), F.lit(0)).alias("academic_year"), response_bucket(BUCKETS).alias("bucket")]
    merged = current_responses(log).select(*CURATED_COLUMNS, *place)
    before, replaced = _folders(spark, path), []
    if before:
        merged = stored_for_session(merged, "merge")
        moved = _stored(spark, path, before).select("response_id", "academic_year", "bucket").join(merged.select("response_id"), "response_id", "left_semi")
        touched = merged.select("academic_year", "bucket").union(moved.select("academic_year", "bucket")).distinct()
        touched = {tuple(r) for r in touched.collect()}  # academic years times buckets at most
        replaced = [f for f in before if f[:2] in touched]
    if replaced:
        rest = [c for c in CURATED_COLUMNS if c not in ("response_id", "first_submitted_at")]
        both = merged.select(*CURATED_COLUMNS).unionByName(_stored(spark, path, replaced).select(*CURATED_COLUMNS))
        merged = both.groupBy("response_id").agg(
            F.max_by(F.struct(*rest), "submitted_at").alias("v"), F.min("first_submitted_at").alias("first_submitted_at")
        ).select("response_id", "first_submitted_at", "v.*").select(*CURATED_COLUMNS, *place)
    version = time.time_ns()
    merged = merged.withColumn("version", F.lit(version))
    merged.sortWithinPartitions(*FOLDER, "event_date").write.mode("append").partitionBy(*FOLDER).parquet(f"{path}/data")
    now = [f for f in before if f not in replaced] + _written(spark, path, version)
    spark.createDataFrame(now, "academic_year int, bucket int, version long").coalesce(1).write.parquet(f"{path}/versions/{version:020d}")
    if not now:
        return spark.createDataFrame([], merged.select(*CURATED_COLUMNS).schema)
    return _stored(spark, path, now).select(*CURATED_COLUMNS)


def edit_history(log: DataFrame) -> DataFrame:
    """Audit of edited responses: versions, and which report fields changed.

    One row per response_id with at least two distinct submitted_at values.
    The first and the current version are compared null-safely.
    """
    fields = ("level", "specialty", "surgery_date")
    agg = log.groupBy("response_id").agg(
        F.count_distinct("submitted_at").alias("n_versions"),
        F.min(F.struct("submitted_at", *fields)).alias("first"),
        F.max(F.struct("submitted_at", "program_id", *fields)).alias("last"),
    )
    return agg.where(F.col("n_versions") >= 2).select(
        "response_id",
        F.col("last.program_id").alias("program_id"),
        F.col("n_versions").cast("int").alias("n_versions"),
        (~F.col("first.level").eqNullSafe(F.col("last.level"))).alias("level_changed"),
        (~F.col("first.specialty").eqNullSafe(F.col("last.specialty"))).alias("specialty_changed"),
        (~F.col("first.surgery_date").eqNullSafe(F.col("last.surgery_date"))).alias("date_changed"),
    )
