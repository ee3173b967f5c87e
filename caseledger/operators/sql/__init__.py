"""Reference SQL (DuckDB dialect) stating what report queries return, used as test oracles.

``enriched_log.sql`` defines the shared input as common table expressions in
the plain form of the report rules (range comparisons, one count per
cutoff), for report month 09/2023; each other file selects one report table
from them.  Views named after the tables must exist.
"""

from __future__ import annotations

from importlib import resources

PREFIXED = "-- uses enriched_log"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """Complete SQL text of the named query, with the shared prefix when it needs it."""
    body = _read(name)
    if body.startswith(PREFIXED):
        return _read("enriched_log") + body[len(PREFIXED):]
    return body


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and p.name != "enriched_log.sql"
    )
