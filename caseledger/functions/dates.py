"""Date parsing and academic-calendar expressions.

All functions return Spark ``Column`` expressions, so they run inside the JVM
(whole-stage codegen) and work on a whole table at once.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseledger.config import FIRST_MONTH, MONTH_NAMES

# Patterns for Spark end in \z, as $ would also match before a final line break.
# Day-first dates: d/M/yy or d/M/yyyy, day and month of one or two digits.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})\z"
# Report months: M/yyyy or MM/yyyy, month 1 to 12.
_REPORT_MONTH = r"(0?[1-9]|1[0-2])/([0-9]{4})"
REPORT_MONTH_PATTERN = rf"^{_REPORT_MONTH}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: Column | str) -> Column:
    """Read a day-first date written d/M/yy or d/M/yyyy.

    A two-digit year means 2000 to 2099.  Surrounding spaces, other layouts,
    impossible calendar dates and null all give null.
    """
    c = _col(c)
    day = F.regexp_extract(c, DAY_FIRST_PATTERN, 1)
    month = F.regexp_extract(c, DAY_FIRST_PATTERN, 2)
    year = F.regexp_extract(c, DAY_FIRST_PATTERN, 3)
    year4 = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    iso = F.concat_ws("-", year4, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(c.rlike(DAY_FIRST_PATTERN) & (year4 != "0000"), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_report_month(c: Column | str) -> Column:
    """First day of the month typed as M/yyyy or MM/yyyy, else null."""
    c = _col(c)
    month = F.regexp_extract(c, REPORT_MONTH_PATTERN, 1)
    year = F.regexp_extract(c, REPORT_MONTH_PATTERN, 2)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lit("01"))
    return F.when(c.rlike(REPORT_MONTH_PATTERN) & (year != "0000"), F.try_to_date(iso, "yyyy-MM-dd"))


def academic_year(d: Column | str) -> Column:
    """Calendar year in which the academic year holding date ``d`` starts."""
    return F.year(F.add_months(_col(d), 1 - FIRST_MONTH))


def academic_start(d: Column | str) -> Column:
    """First day of the academic year holding date ``d``."""
    return F.make_date(academic_year(d), F.lit(FIRST_MONTH), F.lit(1))


def year_label(d: Column | str) -> Column:
    """Label 'Y/Y+1' of the academic year holding date ``d``."""
    y = academic_year(d)
    return F.concat_ws("/", y.cast("string"), (y + 1).cast("string"))


def elapsed_months(report_month: Column | str) -> Column:
    """Months from the start of the academic year to the report month, inclusive (1 to 12)."""
    return (F.pmod(F.month(_col(report_month)) - FIRST_MONTH, F.lit(12)) + 1).cast("int")


def month_index(d: Column | str) -> Column:
    """Position of date ``d``'s month within its academic year, 0 for the first month."""
    return F.pmod(F.month(_col(d)) - FIRST_MONTH, F.lit(12)).cast("int")


def in_month_floor(report_month: Column | str) -> Column:
    """The report's 'this month' bound: the period end moved back one month.

    Rows dated strictly after it count as 'this month'.  The day is clamped to
    the end of a shorter month, so a September report starts after 30 August
    and a 31 August surgery counts in both the August and September reports.
    """
    return F.add_months(F.last_day(_col(report_month)), -1)


def month_name(d: Column | str) -> Column:
    """Portuguese name of the calendar month of ``d``."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(_col(d)))


def month_title(d: Column | str) -> Column:
    """Month and year as report titles write them, such as 'Setembro/2023'."""
    return F.concat_ws("/", month_name(d), F.year(_col(d)).cast("string"))


def cohort_title(cohort: Column | str) -> Column:
    """A training year as printed: 'R1' for r1."""
    return F.upper(_col(cohort))


def cohort_of(entry_date: Column | str, report_month: Column | str) -> Column:
    """Training year of a roster line entered on ``entry_date`` for a report month.

    'r1' when it entered between the start of the report's academic year and the
    report month's last day, 'r2' when it entered in the academic year before,
    'r3' two years before, else null.
    """
    e, r = _col(entry_date), _col(report_month)
    gap = academic_year(r) - academic_year(e)
    return (
        F.when((gap == 0) & (e <= F.last_day(r)), F.lit("r1"))
        .when(gap == 1, F.lit("r2"))
        .when(gap == 2, F.lit("r3"))
    )


def parse_month_text(text: str) -> dt.date:
    """Driver-side reading of a report month parameter such as '09/2023'."""
    m = re.fullmatch(_REPORT_MONTH, text)
    if m is None or m.group(2) == "0000":
        raise ValueError(f"report month must be MM/yyyy, got {text!r}")
    return dt.date(int(m.group(2)), int(m.group(1)), 1)


def shift_months(d: dt.date, n: int) -> dt.date:
    """First day of the month ``n`` months after ``d``'s month."""
    k = d.year * 12 + d.month - 1 + n
    return dt.date(k // 12, k % 12 + 1, 1)


def month_range(first: tuple[int, int], last: tuple[int, int]) -> list[dt.date]:
    """First days of every month from ``first`` to ``last`` inclusive, as (year, month) pairs."""
    start = dt.date(first[0], first[1], 1)
    n = (last[0] - first[0]) * 12 + last[1] - first[1]
    return [shift_months(start, i) for i in range(n + 1)]


def academic_start_of(d: dt.date) -> dt.date:
    """First day of the academic year that holds ``d``."""
    return dt.date(d.year - (d.month < FIRST_MONTH), FIRST_MONTH, 1)


def last_day(d: dt.date) -> dt.date:
    """Last day of ``d``'s month."""
    return dt.date(d.year, d.month, calendar.monthrange(d.year, d.month)[1])
