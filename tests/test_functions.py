"""Column expressions: date parsing, academic periods, cohorts, labels and rounding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caseledger.functions import dates, text


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_day_first_dates(spark):
    values = ["05/06/2021", "5/6/2021", "5/6/21", "31/02/2022", "2021-06-05", " 05/06/2021", "05/06/2021 ",
              "ontem", "12/05/2O21", "", None, "29/02/2024", "29/02/2023", "01/01/99", "1/13/2021"]
    got = one_col(spark, values, dates.parse_day_first)
    d = dt.date
    assert got == [d(2021, 6, 5), d(2021, 6, 5), d(2021, 6, 5), None, None, None, None,
                   None, None, None, None, d(2024, 2, 29), None, d(2099, 1, 1), None]


def test_report_month_text(spark):
    values = ["8/2021", "08/2021", "13/2021", "00/2021", "08/21", "2021-08", "08/2021 ", "", None, "12/2020", "1/2024"]
    got = one_col(spark, values, dates.parse_report_month)
    d = dt.date
    assert got == [d(2021, 8, 1), d(2021, 8, 1), None, None, None, None, None, None, None, d(2020, 12, 1), d(2024, 1, 1)]


@pytest.mark.parametrize(
    "month,start,end,label,n",
    [
        (dt.date(2023, 9, 1), dt.date(2023, 3, 1), dt.date(2023, 9, 30), "2023/2024", 7),
        (dt.date(2024, 2, 1), dt.date(2023, 3, 1), dt.date(2024, 2, 29), "2023/2024", 12),
        (dt.date(2024, 1, 1), dt.date(2023, 3, 1), dt.date(2024, 1, 31), "2023/2024", 11),
        (dt.date(2023, 3, 1), dt.date(2023, 3, 1), dt.date(2023, 3, 31), "2023/2024", 1),
        (dt.date(2023, 12, 1), dt.date(2023, 3, 1), dt.date(2023, 12, 31), "2023/2024", 10),
    ],
)
def test_academic_period(spark, month, start, end, label, n):
    from caseledger.operators.periods import period_columns

    r = spark.createDataFrame([(month,)], "m date").select(*period_columns(F.col("m"))).first()
    assert (r.period_start, r.period_end, r.year_label, r.n_months) == (start, end, label, n)


def test_in_month_bound_leaks_month_ends(spark):
    months = [dt.date(2023, m, 1) for m in (3, 4, 6, 9)] + [dt.date(2024, 2, 1), dt.date(2023, 2, 1)]
    got = one_col(spark, months, dates.in_month_floor, "date")
    d = dt.date
    assert got == [d(2023, 2, 28), d(2023, 3, 30), d(2023, 5, 30), d(2023, 8, 30), d(2024, 1, 29), d(2023, 1, 28)]


def test_cohort_bands(spark):
    r = dt.date(2021, 6, 1)
    entries = [dt.date(2021, 3, 1), dt.date(2021, 6, 30), dt.date(2021, 7, 1), dt.date(2021, 2, 28),
               dt.date(2020, 3, 1), dt.date(2020, 2, 29), dt.date(2019, 3, 1), dt.date(2019, 2, 28), None]
    got = one_col(spark, entries, lambda c: dates.cohort_of(c, F.lit(r)), "date")
    assert got == ["r1", "r1", None, "r2", "r2", "r3", "r3", None, None]


def test_month_names(spark):
    got = one_col(spark, [dt.date(2023, m, 1) for m in (1, 3, 12)], dates.month_name, "date")
    assert got == ["Janeiro", "Março", "Dezembro"]


def test_name_label(spark):
    names = ["Ana de Sa", "Ana de Sa dell Orto", "Joao Dea", "Maria da Silva", "Bia", " de", "Rui  de  Paz"]
    got = one_col(spark, names, text.name_label)
    assert got == ["Ana\nSa", "Ana\nSall\nOrto", "Joao\nDea", "Maria\nda\nSilva", "Bia", "", "Rui\n\n\nPaz"]


def test_rounding_rules(spark):
    xs = [0.05, 0.15, 0.25, 0.35, 2.25, 43.15, 1234.56]
    exact = one_col(spark, xs, text.round_tenth, "double")
    assert exact == [round(x, 1) for x in xs]
    scaled = one_col(spark, xs, text.round_tenth_scaled, "double")
    assert scaled[:3] == [0.0, 0.2, 0.2]


def test_round_tenth_matches_python_on_quotients(spark):
    pairs = [(a, b) for a in range(0, 60) for b in range(1, 40)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", text.round_tenth(F.col("a") / F.col("b")).alias("r"),
                    text.round_tenth(F.col("a") / F.col("b") * 100).alias("p")).collect()
    for r in got:
        assert r.r == round(r.a / r.b, 1)
        assert r.p == round(r.a / r.b * 100, 1)


def test_percent_label(spark):
    df = spark.createDataFrame([(0.0, 0), (0.0, 3), (33.3, 3), (100.0, 1), (66.7, 3)], "s double, n long")
    got = [r[0] for r in df.select(text.percent_label("s", "n")).collect()]
    assert got == ["0%", "0.0%", "33.3%", "100.0%", "66.7%"]


def test_driver_side_month_helpers():
    assert dates.parse_month_text("09/2023") == dt.date(2023, 9, 1)
    with pytest.raises(ValueError):
        dates.parse_month_text("13/2023")
    assert dates.month_range((2019, 3), (2025, 2))[0] == dt.date(2019, 3, 1)
    assert len(dates.month_range((2019, 3), (2025, 2))) == 72


def test_texts_with_a_final_line_break_are_not_dates_months_or_records(spark):
    from caseledger.functions.dates import parse_day_first, parse_report_month
    from caseledger.operators.quality import RECORD_PATTERN

    ends = ["", "\n", "\r\n", "\u0085", "\u2028"]
    rows = spark.createDataFrame([(i, "12/05/2021" + e, "08/2021" + e, "1234567" + e) for i, e in enumerate(ends)], "i int, d string, m string, r string")
    got = rows.select("i", parse_day_first("d").isNotNull(), parse_report_month("m").isNotNull(), rows.r.rlike(RECORD_PATTERN)).collect()
    assert {tuple(r) for r in got} == {(i, i == 0, i == 0, i == 0) for i in range(len(ends))}
