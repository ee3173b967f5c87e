"""Laws that tie report tables together, checked on the sf0.01 tables for report month 09/2023."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caseledger import jobs


@pytest.fixture(scope="module")
def tables(spark, sf001):
    names = ["ytd_counts", "ytd_dropout_counts", "ytd_total", "cumulative_by_resident", "specialty_crosstab",
             "specialty_crosstab_full", "level_crosstab", "level_totals", "cohort_roster_summary",
             "calendar_month_activity", "month_overlap_rows", "enrich_log", "upsert_surgery_log"]
    return {n: getattr(jobs, n)(spark, sf001).cache() for n in names}


def test_totals_add_up(tables):
    t = tables
    active = t["ytd_counts"].groupBy("program_id").agg(F.sum("n").alias("a"))
    dropped = t["ytd_dropout_counts"].groupBy("program_id").agg(F.sum("n").alias("d"))
    j = t["ytd_total"].join(active, "program_id", "left").join(dropped, "program_id", "left").na.fill(0)
    assert j.where(F.col("n") != F.col("a") + F.col("d")).count() == 0


def test_running_counts_never_decrease_and_end_at_ytd(tables):
    cum = tables["cumulative_by_resident"].collect()
    series = {}
    for r in sorted(cum, key=lambda r: (r.program_id, r.resident, r.month_idx)):
        series.setdefault((r.program_id, r.resident), []).append(r.cum_n)
    assert series
    ytd = {(r.program_id, r.resident): r.n for r in tables["ytd_counts"].collect()}
    for key, s in series.items():
        assert len(s) == 7
        assert all(a <= b for a, b in zip(s, s[1:]))
        assert s[-1] == ytd[key]


def test_full_crosstab_within_all_levels(tables):
    cols = ["pediatric", "spine", "shoulder_elbow", "hand", "hip", "knee", "foot_ankle", "trauma",
            "reconstruction", "tumor", "on_call"]
    a = tables["specialty_crosstab"].alias("a")
    b = tables["specialty_crosstab_full"].alias("b")
    j = a.join(b, ["program_id", "resident"])
    assert j.count() == a.count() == b.count()
    bad = j.where(" OR ".join(f"b.{c} > a.{c}" for c in cols))
    assert bad.count() == 0


def test_level_rows_within_footer(tables):
    cols = ["observed", "assisted", "under_half", "over_half", "fully_performed"]
    sums = tables["level_crosstab"].groupBy("program_id").agg(*[F.sum(c).alias(c) for c in cols])
    j = sums.alias("s").join(tables["level_totals"].alias("t"), "program_id")
    assert j.where(" OR ".join(f"s.{c} > t.{c}" for c in cols)).count() == 0


def test_roster_summary_balances(tables):
    s = tables["cohort_roster_summary"]
    assert s.where(F.col("headcount") + F.col("idle") != F.col("roster_names") - F.col("dropouts")).count() == 0


def test_calendar_months_partition_rows(tables):
    cur = tables["upsert_surgery_log"].where(F.col("resident").isNotNull() & F.col("event_date").isNotNull())
    assert tables["calendar_month_activity"].agg(F.sum("n")).first()[0] == cur.count()


def test_overlap_rows_are_previous_month_ends(tables):
    dates = {r.event_date for r in tables["month_overlap_rows"].select("event_date").distinct().collect()}
    assert dates <= {dt.date(2023, 8, 31)}


def test_enriched_log_one_row_per_response(tables):
    e = tables["enrich_log"]
    assert e.count() == e.select("response_id").distinct().count()
