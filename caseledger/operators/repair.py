"""Repair of the curated log, so that reports count each surgery once and in the right place.

Reports compare names, specialties and levels exactly, so a response with a
typing variant vanishes from their tables, and a form sent twice counts twice.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from caseledger.config import LEVEL_VALUES, SPECIALTY_VALUES
from caseledger.functions.dates import parse_day_first
from caseledger.operators.quality import name_reconciliation, unmatched_log_names

REPAIR_INPUT = (
    "response_id", "program_id", "first_submitted_at", "resident", "record_no", "surgery_date", "specialty", "level", "procedure",
)
#: Equal responses this close together are one surgery submitted twice.
DOUBLE_MINUTES = 15
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def fold_text(text: str) -> str:
    """The text without accents, white space and letter case."""
    letters = (c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
    return re.sub(r"\s+", "", "".join(letters)).upper()


@pandas_udf(StringType())
def folded(s: pd.Series) -> pd.Series:
    """``fold_text`` of a column; Spark SQL has no Unicode normalization."""
    return s.map({t: fold_text(t) for t in s.dropna().unique()})


def standard_value(column: str, values: tuple[str, ...]) -> Column:
    """The standard value that a text equals apart from accents, white space and case, else the text."""
    known = F.create_map(*[F.lit(x) for v in values for x in (fold_text(v), v)])
    return F.coalesce(known[folded(column)], F.col(column))


def surgery_day(column: str) -> Column:
    """The surgery date read day first, or as yyyy-MM-dd."""
    iso = F.when(F.col(column).rlike(ISO_DATE) & ~F.col(column).startswith("0000"), F.try_to_date(F.col(column), "yyyy-MM-dd"))
    return F.coalesce(parse_day_first(column), iso)


def repair_responses(current: DataFrame, residents: DataFrame) -> DataFrame:
    """Current responses with repaired resident, specialty, level and event_date, and whether that changed any.

    A name that is not on its program's roster becomes the one roster name
    that differs from it only in spacing, case and Unicode form, if there is
    exactly one.
    """
    proposed = name_reconciliation(unmatched_log_names(current.withColumn("event_date", F.lit(None).cast("date")), residents), residents)
    proposed = proposed.where("n_candidates = 1").select("program_id", "resident", "roster_name")
    repaired = {
        "resident": F.coalesce("roster_name", "resident"),
        "event_date": surgery_day("surgery_date"),
        "specialty": standard_value("specialty", SPECIALTY_VALUES),
        "level": standard_value("level", LEVEL_VALUES),
    }
    rows = current.join(proposed, ["program_id", "resident"], "left").select(
        "response_id", "program_id", "first_submitted_at", "record_no", F.md5(F.col("procedure").cast("binary")).alias("procedure_hash"),
        F.struct("resident", parse_day_first("surgery_date").alias("event_date"), "specialty", "level").alias("before"),
        *[value.alias(name) for name, value in repaired.items()],
    )
    changed = ~F.col("before").eqNullSafe(F.struct(*repaired))
    return rows.withColumn("repaired", changed).drop("before")


def mark_double_submissions(repaired: DataFrame) -> DataFrame:
    """Adds ``doubles``: the response just before, if it is equal and at most 15 minutes older, else null.

    Equal means the same program, resident, record, date, specialty, level and
    procedure, where missing values equal each other.  Each day's submissions
    are compared by themselves, so that content which repeats very often is
    spread over many tasks; those of a day's last minutes are also shown to
    the next day.
    """
    content = ["program_id", "resident", "record_no", "event_date", "specialty", "level", "procedure_hash"]
    gap = F.make_dt_interval(mins=F.lit(DOUBLE_MINUTES))
    at = F.col("first_submitted_at")
    days = F.array_distinct(F.array(F.to_date(at), F.to_date(at + gap)))
    rows = repaired.withColumn("day", F.explode(days))
    order = Window.partitionBy(*content, "day").orderBy("first_submitted_at", "response_id")
    before = F.lag(F.struct("response_id", "first_submitted_at")).over(order)
    rows = rows.withColumn("before", before).where(F.col("day") == F.to_date(at))
    close = F.col("before.first_submitted_at") + gap >= at
    return rows.withColumn("doubles", F.when(close, F.col("before.response_id"))).drop("day", "before")
