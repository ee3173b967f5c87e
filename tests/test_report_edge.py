"""Golden values of every report section on the handmade edge fixture (report month 06/2021)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caseledger.operators import counts, crosstabs, enrich, trends
from caseledger.operators.curate import current_responses
from caseledger.operators.periods import ReportMonths
from tests.fixtures import edge_frames

JUNE = dt.date(2021, 6, 1)


@pytest.fixture(scope="module")
def edge(spark):
    log, residents, programs = edge_frames(spark)
    months = ReportMonths.single(JUNE)
    e = enrich.enrich_log(current_responses(log), residents, months).cache()
    return e, counts.program_grid(programs, months), months


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_enriched_log(edge):
    e, _, _ = edge
    assert e.count() == 12
    unmatched = rows(e.where(F.col("cohort").isNull()), "resident", "dropped_out")
    assert unmatched == [("Fabi", None), ("Hugo", None)]
    gil = rows(e.where(F.col("resident") == "Gil"), "cohort", "dropped_out")
    assert gil == [("r2", False)]


def test_year_to_date_counts(edge):
    e, grid, _ = edge
    got = rows(counts.ytd_counts(e), "position", "resident", "n")
    assert got == [(1, "Ana de Sa", 4), (2, "Eva", 3), (3, "Davi", 1), (4, "Fabi", 1), (5, "Gil", 1), (6, "Hugo", 1)]
    assert rows(counts.ytd_dropout_counts(e), "resident", "n") == [("Caio", 1)]
    assert rows(counts.ytd_total(e, grid), "program_id", "n") == [(1, 12), (2, 0)]


def test_headcount_and_month_averages(edge):
    e, grid, _ = edge
    h = counts.cohort_headcount(e, grid)
    assert rows(h.where("program_id = 1"), "cohort", "headcount") == [("r1", 1), ("r2", 2), ("r3", 1)]
    assert rows(h.where("program_id = 2"), "cohort", "headcount") == [("r1", 0), ("r2", 0), ("r3", 0)]
    avg = counts.month_cohort_avg(e, h)
    assert rows(avg, "cohort", "n", "headcount", "average") == [("r1", 3, 1, 3.0), ("r2", 1, 2, 0.5), ("r3", 3, 1, 3.0)]


def test_month_counts(edge):
    e, grid, _ = edge
    got = rows(counts.month_counts(e), "position", "resident", "n")
    assert got == [(1, "Eva", 3), (2, "Ana de Sa", 2), (3, "Caio", 1), (4, "Fabi", 1), (5, "Gil", 1), (6, "Hugo", 1)]
    assert rows(counts.month_total(e, grid), "program_id", "n") == [(1, 9), (2, 0)]


def test_zero_filled_month_counts_and_labels(edge):
    e, _, _ = edge
    active = counts.active_residents(e)
    assert rows(active, "position", "resident") == [
        (1, "Ana de Sa"), (2, "Davi"), (3, "Eva"), (4, "Fabi"), (5, "Gil"), (6, "Hugo"),
    ]
    z = counts.month_counts_zero_filled(e, active)
    assert rows(z, "resident", "n", "label") == [
        ("Ana de Sa", 2, "Ana\nSa"), ("Davi", 0, "Davi"), ("Eva", 3, "Eva"),
        ("Fabi", 1, "Fabi"), ("Gil", 1, "Gil"), ("Hugo", 1, "Hugo"),
    ]


def test_level_tables(edge):
    e, grid, _ = edge
    x = crosstabs.level_crosstab(e, counts.active_residents(e))
    sums = x.agg(*[F.sum(c) for c in ("observed", "assisted", "under_half", "over_half", "fully_performed")]).first()
    assert tuple(sums) == (1, 2, 1, 0, 3)
    t = crosstabs.level_totals(e, grid).where("program_id = 1").first()
    assert (t.observed, t.assisted, t.under_half, t.over_half, t.fully_performed) == (1, 3, 1, 0, 3)


def test_specialty_tables(edge):
    e, _, _ = edge
    active = counts.active_residents(e)
    cols = ["pediatric", "spine", "shoulder_elbow", "hand", "hip", "knee", "foot_ankle", "trauma", "reconstruction",
            "tumor", "on_call"]
    for full, total in ((False, 7), (True, 3)):
        x = crosstabs.specialty_crosstab(e, active, full_only=full)
        assert x.count() == 6
        assert sum(x.agg(*[F.sum(c) for c in cols]).first()) == total
    observed = counts.observed_specialties(e)
    assert observed.count() == 8
    for full, total in ((False, 8), (True, 3)):
        mix = crosstabs.specialty_mix(e, observed, full_only=full)
        assert mix.count() == 40
        assert mix.agg(F.sum("n")).first()[0] == total
        assert rows(mix.select("resident", "resident_position").distinct(), "resident_position", "resident") == [
            (1, "Eva"), (2, "Ana de Sa"), (3, "Fabi"), (4, "Gil"), (5, "Hugo"),
        ]


def test_running_counts(edge):
    e, _, _ = edge
    cum = trends.cumulative_by_resident(e)
    series = {}
    for r in cum.orderBy("resident", "month_idx").collect():
        series.setdefault(r.resident, []).append(r.cum_n)
    assert series == {"Ana de Sa": [1, 2, 2, 4], "Davi": [0, 1, 1, 1], "Eva": [0, 0, 0, 3], "Gil": [0, 0, 0, 1]}
    names = [r.month_name for r in cum.where("resident = 'Eva'").orderBy("month_idx").collect()]
    assert names == ["Março", "Abril", "Maio", "Junho"]


def test_running_averages_round_ties_by_binary_value(edge, spark):
    e, grid, _ = edge
    h = counts.cohort_headcount(e, grid)
    avg = trends.cumulative_cohort_avg(e, h).orderBy("month_idx").collect()
    assert [r.pooled for r in avg] == [0.2, 0.8, 0.8, 2.2]
    assert [r.r1 for r in avg] == [1.0, 2.0, 2.0, 4.0]


def test_level_shares(edge):
    e, grid, _ = edge
    s = trends.level_share_by_cohort(e, grid).where("program_id = 1")
    n = {}
    for r in s.orderBy("cohort", "month_idx").collect():
        n.setdefault(r.cohort, []).append(r.n)
    assert n == {"r1": [2, 1, 2, 1], "r2": [1, 1, 1, 1], "r3": [0, 0, 3, 3]}
    labels = trends.level_share_labels(s).where("cohort = 'r3'")
    got = {(r.month_idx, r.level): r.label for r in labels.collect()}
    assert got[(0, "fully_performed")] == "0%" and got[(1, "observed")] == "0%"
    assert got[(2, "fully_performed")] == "66.7%" and got[(3, "observed")] == "0.0%"
