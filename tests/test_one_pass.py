"""Tables built in one pass over the log equal the same tables built from a separate roster or headcount.

Standalone jobs derive the active roster or the cohort headcount from the
same grouped pass as their counts; the full report derives them once and
joins.  Both must give the same rows, over several report months at once,
on the scale tables and on the tables with nulls and repeated keys.
"""

import datetime as dt
import os

import pytest

from caseledger import jobs
from caseledger.operators import counts, crosstabs, trends
from caseledger.operators.periods import ReportMonths
from tests.conftest import data_root

MONTHS = [dt.date(2022, 7, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1), dt.date(2023, 9, 1), dt.date(2024, 2, 1)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def report(spark, request):
    d = os.path.join(data_root(), request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} tables")
    rep = jobs.Report(spark, d, ReportMonths(MONTHS))
    rep.e.cache()
    return rep


def test_roster_tables(report):
    e, active = report.e, report.active()
    assert rows(counts.month_counts_zero_filled(e)) == rows(counts.month_counts_zero_filled(e, active))
    assert rows(crosstabs.level_crosstab(e)) == rows(crosstabs.level_crosstab(e, active))
    for full in (False, True):
        assert rows(crosstabs.specialty_crosstab(e, full_only=full)) == rows(
            crosstabs.specialty_crosstab(e, active, full_only=full)
        )


def test_headcount_tables(report):
    e, grid, heads = report.e, report.grid, report.headcount()
    assert rows(counts.month_cohort_avg(e, grid=grid)) == rows(counts.month_cohort_avg(e, heads))
    assert rows(counts.cohort_benchmark(e, grid=grid)) == rows(counts.cohort_benchmark(e, heads))
    assert rows(trends.cumulative_cohort_avg(e, grid=grid)) == rows(trends.cumulative_cohort_avg(e, heads))


def test_headcount_is_zero_outside_the_grid(report):
    e = report.e
    some = report.grid.orderBy("program_id").limit(3)
    one_pass = counts.month_cohort_avg(e, grid=some)
    joined = counts.month_cohort_avg(e, counts.cohort_headcount(e, some))
    assert rows(one_pass) == rows(joined)
    assert one_pass.where("headcount > 0").select("program_id").distinct().count() <= 3


def test_roster_summary_equals_its_parts(report):
    from pyspark.sql import functions as F

    from caseledger.operators.quality import cohort_roster_summary, idle_roster_residents
    from caseledger.operators.roster import banded_roster, resolve_roster

    e, grid = report.e, report.grid
    resolved = resolve_roster(banded_roster(report.residents, report.months)).cache()
    got = cohort_roster_summary(resolved, e, grid)
    keys = ["report_month", "program_id", "cohort"]
    names = resolved.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("roster_names"), F.count_if(F.col("dropped_out")).alias("dropouts")
    )
    idle = idle_roster_residents(resolved, e).groupBy(*keys).agg(F.count(F.lit(1)).alias("idle"))
    want = (
        counts.cohort_headcount(e, grid)
        .join(names, keys, "left").join(idle, keys, "left")
        .select(*keys, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("roster_names", "dropouts", "idle")], "headcount")
    )
    cols = [*keys, "roster_names", "dropouts", "idle", "headcount"]
    assert rows(got.select(*cols)) == rows(want.select(*cols))
    assert got.where("idle > 0").count() > 0 and got.where("headcount > 0").count() > 0
