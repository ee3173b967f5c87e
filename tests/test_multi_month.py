"""Reports computed for many months in one pass equal the same reports computed one month at a time."""

import datetime as dt

from pyspark.sql import functions as F

from caseledger import jobs
from caseledger.operators import counts, trends
from caseledger.operators.periods import ReportMonths

MONTHS = [dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1), dt.date(2023, 9, 1), dt.date(2024, 2, 1)]


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_many_months_equal_single_months(spark, sf001):
    multi = jobs.Report(spark, sf001, ReportMonths(MONTHS))
    e = multi.e.cache()
    ytd = counts.ytd_counts(e).cache()
    cum = trends.cumulative_cohort_avg(e, multi.headcount()).cache()
    mix = counts.month_counts(e).cache()
    for m in MONTHS:
        text = m.strftime("%m/%Y")
        one = F.col("report_month") == F.lit(m)
        assert rows(ytd.where(one), "program_id", "resident", "cohort", "n", "position") == rows(
            jobs.ytd_counts(spark, sf001, month=text), "program_id", "resident", "cohort", "n", "position"
        ), text
        assert rows(cum.where(one), "program_id", "month_idx", "r1", "r2", "r3", "pooled") == rows(
            jobs.cumulative_cohort_avg(spark, sf001, month=text), "program_id", "month_idx", "r1", "r2", "r3", "pooled"
        ), text
        assert rows(mix.where(one), "program_id", "resident", "n") == rows(
            jobs.month_counts(spark, sf001, month=text), "program_id", "resident", "n"
        ), text


def test_level_progression_uses_each_february(spark, sf001):
    prog = jobs.level_progression(spark, sf001).where("year_label = '2022/2023'").cache()
    e = jobs.Report.for_month(spark, sf001, "02/2023").e
    active = e.where(F.col("active") & F.col("cohort").isNotNull())
    want = active.groupBy("program_id", "cohort").agg(F.count(F.lit(1)).alias("n"))
    assert rows(prog, "program_id", "cohort", "n") == rows(want, "program_id", "cohort", "n")
    assert prog.where("observed + assisted + under_half + over_half + fully_performed > 1.0000001").count() == 0
