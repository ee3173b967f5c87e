"""Readers for roster and log sheets saved as CSV files.

Sheets are exported as comma-separated UTF-8 with a header row, CRLF line
ends and double-quoted fields that may hold commas, quotes and newlines.
Columns are taken by position, not by header text (the resident question of
the log form ends in a space), and every field is read as text; dates are
parsed afterwards with the day-first rules of the reports.  The result has
the layout of the ``residents`` and ``surgery_log`` tables, so every report
job can run on it.

A large file is read by many tasks.  Whether a line starts a record depends on
all quotes before it, so a first pass counts lines and quotes in each part of
a file; their running sums tell every task whether its part begins inside a
quoted field and with which line.  Records that reach over the end of a part
are put together afterwards.  A quote inside a field that is not quoted itself
would break that count, and so would a quote that is never closed; exported
sheets have neither.

A line break inside a quoted field comes back as a single ``\n`` whatever the
file used.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseledger.session import setting, stored_for_session

ROSTER_FIELDS = ("name", "entry_raw", "dropout_raw", "end_raw")
LOG_FIELDS = (
    "submitted_raw", "email", "resident", "patient_name", "record_no", "surgery_date", "specialty",
    "procedure", "diagnosis", "level", "notes", "studied",
)
SUBMITTED_FORMAT = "dd/MM/yyyy HH:mm:ss"
# Texts that spreadsheets write for a missing value.
MISSING = ("NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null")


# Number of lines of a file that ids tell apart; beyond it they run into the bits of the file's hash.
LINES = 2**28


def _parts(lines: DataFrame) -> DataFrame:
    """Every part of every file with the lines before it and whether it begins inside a quoted field."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    parts = lines.groupBy("file", "start").agg(F.count(F.lit(1)).alias("lines"), F.sum(quotes).alias("quotes"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(
        "file", "start",
        F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("first_line"),
        (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("quoted"),
    )


def _join_lines(batches):
    """Records of each part: lines up to the first one that ends outside quotes.

    What continues a record of an earlier part, and a record that the part
    doesn't end, are marked to be put together.
    """

    def record(part, at, lines, continues, whole):
        return part, at, "\n".join(lines), continues, whole

    part, at, held, inside, continues = None, 0, [], False, False
    for batch in batches:
        values, starts, firsts = batch["value"].to_pylist(), batch["part"].to_numpy(), batch["first_line"].to_numpy()
        opening = batch["quoted"].to_numpy(zero_copy_only=False)
        odd = pc.count_substring(batch["value"], '"').to_numpy() % 2 == 1
        out = []
        for i, value in enumerate(values):
            if starts[i] != part:
                if held:
                    out.append(record(part, at - len(held), held, continues, False))
                part, at, held, inside = starts[i], firsts[i], [], opening[i]
                continues = inside
            held.append(value)
            at += 1
            inside ^= odd[i]
            if not inside:
                out.append(record(part, at - len(held), held, continues, not continues))
                held, continues = [], False
        if out:
            yield _record_batch(out)
    if held:
        yield _record_batch([record(part, at - len(held), held, continues, False)])


RECORDS = "part long, line long, text string, continues boolean, whole boolean"


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_())
    names = [f.split()[0] for f in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([x.item() if isinstance(x, np.generic) else x for x in c], t) for c, t in zip(zip(*rows), types)], names)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Text of every record of the files at ``path``: file (a hash of its path), line (from 0) and text.

    The records are stored for the rest of the session.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    cores = str(spark.sparkContext.defaultParallelism)
    pinned = spark.conf.get("spark.sql.files.minPartitionNum", None) or cores
    with setting(spark, "spark.sql.files.minPartitionNum", pinned):  # both passes cut files alike
        parts = stored_for_session(_parts(lines).withColumn("part", F.xxhash64("file", "start")), "csv-parts")
        # A row for each part of a file (128 MB by default), so it can be broadcast; that keeps lines in order.
        known = lines.join(F.broadcast(parts), ["file", "start"], "left")
        known = known.select("value", F.coalesce("part", F.raise_error(F.lit("a file changed while it was read")).cast("long")).alias("part"), "first_line", "quoted")
        records = stored_for_session(known.mapInArrow(_join_lines, RECORDS), "csv-records")
    records = records.join(F.broadcast(parts.select("part", F.xxhash64("file").alias("file"))), "part")
    pieces = records.where(~F.col("whole"))
    begun = F.last(F.when(~F.col("continues"), F.col("line")), ignorenulls=True).over(Window.partitionBy("file").orderBy("line"))
    joined = pieces.withColumn("begun", begun).groupBy("file", "begun").agg(F.array_sort(F.collect_list(F.struct("line", "text"))).alias("pieces"))
    joined = joined.select("file", F.col("begun").alias("line"), F.array_join("pieces.text", "\n").alias("text"))
    return records.where("whole").select("file", "line", "text").unionByName(joined)


def _read(spark: SparkSession, path: str, fields: tuple[str, ...], program_id: int) -> DataFrame:
    """Fields of every record after the header, and an id that rises with the line and differs between files and programs."""
    records = csv_records(spark, path).where((F.col("line") > 0) & (F.trim("text") != ""))
    schema = ", ".join(f"`{f}` string" for f in fields)
    row = F.from_csv("text", F.lit(schema), {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    rows = records.select(row.alias("r"), (F.shiftrightunsigned(F.xxhash64("file", F.lit(program_id)), 29) * LINES + F.col("line")).alias("line_id"))
    return rows.select(*[F.when(~F.col(f"r.{f}").isin(*MISSING), F.col(f"r.{f}")).alias(f) for f in fields], "line_id")


def read_roster_csv(spark: SparkSession, path: str, program_id: int) -> DataFrame:
    """Roster sheet(s) at ``path`` as residents rows of one program."""
    r = _read(spark, path, ROSTER_FIELDS, program_id)
    return r.select(
        F.col("line_id").alias("roster_id"),
        F.lit(program_id).cast("bigint").alias("program_id"),
        *ROSTER_FIELDS,
        F.lit(None).cast("string").alias("email"),
    )


def read_log_csv(spark: SparkSession, path: str, program_id: int) -> DataFrame:
    """Log sheet(s) at ``path`` as surgery_log rows of one program; each line is its own response."""
    r = _read(spark, path, LOG_FIELDS, program_id)
    submitted = F.try_to_timestamp(F.col("submitted_raw"), F.lit(SUBMITTED_FORMAT)).cast("timestamp_ntz")
    return r.select(
        F.col("line_id").alias("response_id"),
        submitted.alias("submitted_at"),
        *[c for c in LOG_FIELDS if c != "submitted_raw"],
        F.lit(program_id).cast("bigint").alias("program_id"),
    )
