"""Parsing of raw CSV sheet exports stored one file per row.

Each export body is a whole CSV file: comma separated, CRLF line ends,
double-quoted fields that may hold commas, doubled quotes and newlines, and
sometimes a leading byte-order mark.  Splitting a body into records needs a
quote-aware reader, so records are cut in Python (``mapInPandas``, one body
at a time, streamed as Arrow batches); typing the fields happens afterwards in
Spark expressions.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.functions.dates import parse_day_first

ROSTER_HEADER = ("NOME", "ENTRADA", "DESISTIU", "TÉRMINO")
LOG_HEADER = (
    "Carimbo de data/hora",
    "Endereço de e-mail",
    "RESIDENTE ",
    "NOME DO PACIENTE",
    "PRONTUÁRIO",
    "DATA DA CIRURGIA",
    "ESPECIALIDADE",
    "PROCEDIMENTO REALIZADO",
    "DIAGNÓSTICO COM CID",
    "NÍVEL DE PARTICIPAÇÃO",
    "INFORMAÇÕES ADICIONAIS",
    "Estudei para a cirurgia ? ( anônimo)",
)
RECORD_SCHEMA = "export_id bigint, program_id bigint, line_no int, header array<string>, fields array<string>"


def split_records(body: str) -> tuple[list[str], list[list[str]]]:
    """Header and data records of one CSV body, quotes and embedded newlines respected."""
    if body.startswith("﻿"):
        body = body[1:]
    csv.field_size_limit(2**31 - 1)  # a field may be as long as its file
    rows = list(csv.reader(io.StringIO(body, newline=""), delimiter=",", quotechar='"', doublequote=True))
    if not rows:
        return [], []
    return rows[0], rows[1:]


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for export_id, program_id, body in zip(pdf["export_id"], pdf["program_id"], pdf["body"]):
            header, records = split_records(body or "")
            if records:  # a frame without rows has no list type
                n = len(records)
                yield pd.DataFrame({
                    "export_id": [export_id] * n, "program_id": [program_id] * n, "line_no": range(1, n + 1),
                    "header": [header] * n, "fields": records,
                })


def export_records(exports: DataFrame, kind: str) -> DataFrame:
    """One row per data record of every export of ``kind``: its position, the file header and its fields."""
    files = exports.where(F.col("kind") == F.lit(kind)).select("export_id", "program_id", "body")
    return files.mapInPandas(_records, RECORD_SCHEMA)


def _field(pos: int) -> F.Column:
    """Field ``pos`` (0-based) as text; an empty or missing field is null."""
    v = F.get(F.col("fields"), pos)
    return F.when(v != F.lit(""), v)


def _position(header: tuple[str, ...], name: str) -> F.Column:
    """0-based position of ``name`` in the file's header, else its position in the fixed header."""
    found = F.array_position(F.col("header"), F.lit(name))
    return F.when(found > 0, found - 1).otherwise(F.lit(header.index(name)))


def _named_field(header: tuple[str, ...], name: str) -> F.Column:
    v = F.get(F.col("fields"), _position(header, name))
    return F.when(v != F.lit(""), v)


def load_roster_exports(exports: DataFrame) -> DataFrame:
    """Typed roster rows of the roster exports, entry date read day first."""
    r = export_records(exports, "roster")
    return r.select(
        "export_id", "program_id", "line_no",
        _named_field(ROSTER_HEADER, "NOME").alias("name"),
        parse_day_first(_named_field(ROSTER_HEADER, "ENTRADA")).alias("entry_date"),
        _named_field(ROSTER_HEADER, "DESISTIU").alias("dropout_raw"),
        _named_field(ROSTER_HEADER, "TÉRMINO").alias("end_raw"),
    )


def load_log_exports(exports: DataFrame) -> DataFrame:
    """Typed log rows of the log exports; records without exactly 12 fields are kept as invalid.

    Only the four columns reports use, plus the submission time, are output;
    patient name, e-mail and record number are dropped here.
    """
    r = export_records(exports, "log")
    valid = F.size("fields") == F.lit(len(LOG_HEADER))

    def pick(name: str) -> F.Column:
        return F.when(valid, _named_field(LOG_HEADER, name))

    return r.select(
        "export_id", "program_id", "line_no", valid.alias("valid"),
        F.try_to_timestamp(pick("Carimbo de data/hora"), F.lit("dd/MM/yyyy HH:mm:ss")).cast("timestamp_ntz").alias("submitted_at"),
        pick("RESIDENTE ").alias("resident"),
        parse_day_first(pick("DATA DA CIRURGIA")).alias("event_date"),
        pick("ESPECIALIDADE").alias("specialty"),
        pick("NÍVEL DE PARTICIPAÇÃO").alias("level"),
    )
