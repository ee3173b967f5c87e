"""The report's text pages as the lines that coordinators read.

Each page is a title followed by the rows of its tables; a line is the list of
its cells' texts.  Every table gets its place on a page, a block number and an
order within the block, so one window over a program's few lines numbers them
all, whatever shape the tables have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger.config import LEVEL_COLUMNS, SPECIALTY_COLUMNS
from caseledger.functions.dates import cohort_title, month_name, month_title, year_label
from caseledger.functions.text import percent_label
from caseledger.operators import counts, crosstabs, trends
from caseledger.operators.counts import KEYS

#: Titles of the pages from the second on, before the year or the month.
YEAR_PAGES = {2: "Cirurgias Acumuladas", 5: "Proporção de Participação"}
MONTH_PAGES = {
    3: "Cirurgias Mensais", 4: "Grau de Participação", 6: "Cirurgias por Especialidade", 7: "Cirurgias Realizadas Total",
}


def _text(name: str) -> Column:
    """A count as printed."""
    return F.col(name).cast("string")


def _average(name: str) -> Column:
    """An average with one decimal; nothing where there is none."""
    return F.when(F.col(name).isNull(), F.lit("")).otherwise(F.format_string("%.1f", F.col(name)))


def _lines(table: DataFrame, page: int, block: int, order: list[Column], *cells: Column) -> DataFrame:
    """A table's rows as lines of one page; ``order`` sorts them within their block."""
    keys = [*order, F.lit(0), F.lit(0)][:2]
    return table.select(
        *KEYS, F.lit(page).alias("page"), F.lit(block).alias("block"),
        *[k.cast("int").alias(f"order_{i}") for i, k in enumerate(keys)], F.array(*cells).alias("cells"),
    )


def printed_report(e: DataFrame, grid: DataFrame) -> DataFrame:
    """Lines of all seven text pages for the (report month, program) pairs of ``grid``.

    Returns report_month, program_id, page, line (both from 1) and cells.
    ``e`` is the enriched log.  Column headings and blank lines are left out.
    """
    month = F.col("report_month")
    year = F.concat(F.lit("Ano Letivo "), year_label(month))
    titles = [_lines(grid, 1, 0, [], year), _lines(grid, 1, 1, [], F.concat(F.lit("Mês de "), month_name(month)))]
    titles += [_lines(grid, page, 0, [], F.concat(F.lit(f"{title} - "), year)) for page, title in YEAR_PAGES.items()]
    titles += [_lines(grid, page, 0, [], F.concat(F.lit(f"{title} - "), month_title(month))) for page, title in MONTH_PAGES.items()]

    headcount, active = counts.cohort_headcount(e, grid), counts.active_residents(e)
    position, newest, total = [F.col("position")], -F.col("month_idx"), F.lit("Total de cirurgias")
    cohort = F.substring("cohort", 2, 1)
    tables = [
        _lines(counts.ytd_counts(e), 2, 1, position, F.col("resident"), _text("n")),
        _lines(counts.ytd_total(e, grid), 2, 2, [], total, _text("n")),
        _lines(trends.cumulative_cohort_avg(e, headcount), 2, 3, [newest], F.col("month_name"), *map(_average, ("r1", "r2", "r3", "pooled"))),
        _lines(counts.month_counts(e), 3, 1, position, F.col("resident"), _text("n")),
        _lines(counts.month_total(e, grid), 3, 2, [], total, _text("n")),
        _lines(counts.month_cohort_avg(e, headcount), 3, 3, [cohort], cohort_title("cohort"), _average("average")),
        _lines(crosstabs.level_crosstab(e, active), 4, 1, position, F.col("resident"), *map(_text, LEVEL_COLUMNS)),
        _lines(crosstabs.level_totals(e, grid), 4, 2, [], F.lit("Total Geral"), *map(_text, LEVEL_COLUMNS)),
        _lines(trends.level_share_by_cohort(e, grid), 5, 1, [cohort, newest], cohort_title("cohort"), F.col("month_name"), *(percent_label(c, "n") for c in LEVEL_COLUMNS)),
        _lines(crosstabs.specialty_crosstab(e, active), 6, 1, position, F.col("resident"), *map(_text, SPECIALTY_COLUMNS)),
        _lines(crosstabs.specialty_crosstab(e, active, full_only=True), 7, 1, position, F.col("resident"), *map(_text, SPECIALTY_COLUMNS)),
    ]
    lines = titles[0]
    for table in [*titles[1:], *tables]:
        lines = lines.unionByName(table)
    down = Window.partitionBy(*KEYS, "page").orderBy("block", "order_0", "order_1")
    return lines.select(*KEYS, "page", F.row_number().over(down).alias("line"), "cells")
