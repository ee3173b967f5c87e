"""Shareable copies of the log without direct personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pseudonymized_log(current: DataFrame, secret: str) -> DataFrame:
    """Current responses without patient name or e-mail; records become keyed pseudonyms.

    ``record_key`` is a SHA-256 digest of the secret, the program and the
    record number, so equal records of one program get equal keys across runs
    while the number cannot be read back without the secret.
    """
    key = F.sha2(F.concat_ws("\u001f", F.lit(secret), F.col("program_id").cast("string"), F.col("record_no")), 256)
    return current.select(
        "response_id", "program_id",
        F.when(F.col("record_no").isNotNull(), key).alias("record_key"),
        "resident", "event_date", "specialty", "level", "procedure",
    )
