"""Helpers to compare Spark results with DuckDB results or with expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("programs", "residents", "surgery_log", "report_requests", "sheet_exports")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, dt.datetime):
        return (2, v.isoformat())
    if isinstance(v, dt.date):
        return (2, v.isoformat())
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, dict):
        return (4, tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    return (5, str(v))


def normalize(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> list:
    return normalize([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return normalize(con.execute(sql).fetchall())


def assert_same(got: list, want: list, label: str = "") -> None:
    if got == want:
        return
    gs, ws = set(got), set(want)
    extra = sorted(gs - ws)[:5]
    missing = sorted(ws - gs)[:5]
    raise AssertionError(
        f"{label}: {len(got)} rows vs {len(want)} expected\n  unexpected: {extra}\n  missing: {missing}"
    )
