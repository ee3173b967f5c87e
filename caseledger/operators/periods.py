"""Report months and the academic-year periods they cover.

A report for month R covers its academic year to date: from 1 March (of R's
year, or the year before for January and February) to R's last day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.functions.dates import (
    academic_start,
    academic_start_of,
    elapsed_months,
    last_day,
    parse_report_month,
    shift_months,
    year_label,
)


class ReportMonths:
    """A set of report months, known on the driver (they are job parameters).

    Operators use it to send each log and roster row only to the report months
    whose period can hold it, without any join against a month table.
    """

    def __init__(self, months: list[dt.date] | tuple[dt.date, ...]):
        ms = sorted({dt.date(m.year, m.month, 1) for m in months})
        if not ms:
            raise ValueError("at least one report month is needed")
        self.months = ms

    @classmethod
    def single(cls, month: dt.date) -> "ReportMonths":
        return cls([month])

    @property
    def period(self) -> tuple[dt.date, dt.date]:
        """First and last day on which a surgery can count in any of the reports."""
        return academic_start_of(self.months[0]), last_day(self.months[-1])

    @property
    def contiguous(self) -> bool:
        return shift_months(self.months[0], len(self.months) - 1) == self.months[-1]

    def literal(self) -> Column:
        return F.array(*[F.lit(m) for m in self.months])

    def within(self, lo: Column, hi: Column) -> Column:
        """Array of the report months m with lo <= m <= hi (both first days of months)."""
        a = F.greatest(lo, F.lit(self.months[0]))
        b = F.least(hi, F.lit(self.months[-1]))
        span = F.when(a <= b, F.sequence(a, b, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
        return span if self.contiguous else F.filter(span, lambda m: m.isin(self.months))

    def months_of_event(self, event_date: Column) -> Column:
        """Report months whose period holds ``event_date``: its own month to the end of its academic year."""
        first = F.trunc(event_date, "month")
        last = F.add_months(academic_start(event_date), 11)
        return self.within(first, last)

    def months_of_entry(self, entry_date: Column) -> Column:
        """Report months in which a roster line entered on ``entry_date`` can be r1, r2 or r3."""
        first = F.trunc(entry_date, "month")
        last = F.add_months(academic_start(entry_date), 35)
        return self.within(first, last)

    def explode_to(self, df: DataFrame, name: str = "report_month") -> DataFrame:
        """Repeat every row of a small frame once per report month (no join)."""
        return df.withColumn(name, F.explode(self.literal()))


def period_columns(report_month: Column) -> list[Column]:
    """Academic period of a report month column: bounds, year label and elapsed months."""
    return [
        academic_start(report_month).alias("period_start"),
        F.last_day(report_month).alias("period_end"),
        year_label(report_month).alias("year_label"),
        elapsed_months(report_month).alias("n_months"),
    ]


def validate_report_requests(requests: DataFrame) -> DataFrame:
    """Check each typed report month; valid ones become the month's first day."""
    rm = parse_report_month("month_text")
    return requests.select(
        "request_id", "program_id", "month_text", rm.alias("report_month"), rm.isNotNull().alias("valid"),
    )


def academic_period(valid_requests: DataFrame) -> DataFrame:
    """Period each valid report request covers: bounds, year label and elapsed months."""
    v = valid_requests.where(F.col("valid"))
    return v.select("request_id", "report_month", *period_columns(F.col("report_month")))


def report_request_demand(valid_requests_with_times: DataFrame) -> DataFrame:
    """How often and how late each program asks for each monthly report.

    Input: validated requests carrying requested_at and requested_by.
    """
    v = valid_requests_with_times.where(F.col("valid"))
    g = v.groupBy("program_id", "report_month").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.count_distinct("requested_by").alias("requesters"),
    )
    return g.withColumn(
        "days_after_month",
        F.datediff(F.to_date("first_at"), F.last_day("report_month")).cast("int"),
    )
