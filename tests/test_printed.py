"""Printed pages, titles and series with values worked out by hand from the edge fixture (June 2021)."""

import datetime as dt

import pytest

from caseledger import jobs
from caseledger.functions.dates import cohort_title, month_title
from caseledger.operators import enrich, trends
from caseledger.operators.curate import current_responses
from caseledger.operators.periods import ReportMonths
from tests.fixtures import FULL, edge_frames, write_tables

JUNE = dt.date(2021, 6, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    log, residents, programs = edge_frames(spark)
    return write_tables({"surgery_log": log, "residents": residents, "programs": programs}, str(tmp_path_factory.mktemp("edge")))


@pytest.fixture(scope="module")
def e(spark):
    log, residents, _ = edge_frames(spark)
    return enrich.enrich_log(current_responses(log), residents, ReportMonths.single(JUNE)).cache()


def test_pages_hold_titles_tables_totals_and_averages(spark, folder):
    rows = jobs.printed_report(spark, folder, month="06/2021").collect()
    pages = {}
    for r in sorted(rows, key=lambda r: (r.program_id, r.page, r.line)):
        pages.setdefault((r.program_id, r.page), []).append((r.line, r.cells))
    assert all([n for n, _ in lines] == list(range(1, len(lines) + 1)) for lines in pages.values())
    text = {k: [c for _, c in lines] for k, lines in pages.items()}
    assert text[1, 1] == text[2, 1] == [["Ano Letivo 2021/2022"], ["Mês de Junho"]]
    assert text[1, 2] == [
        ["Cirurgias Acumuladas - Ano Letivo 2021/2022"],
        ["Ana de Sa", "4"], ["Eva", "3"], ["Davi", "1"], ["Fabi", "1"], ["Gil", "1"], ["Hugo", "1"], ["Total de cirurgias", "12"],
        ["Junho", "4.0", "1.0", "3.0", "2.2"], ["Maio", "2.0", "0.5", "0.0", "0.8"],
        ["Abril", "2.0", "0.5", "0.0", "0.8"], ["Março", "1.0", "0.0", "0.0", "0.2"],
    ]
    assert text[1, 3] == [
        ["Cirurgias Mensais - Junho/2021"],
        ["Eva", "3"], ["Ana de Sa", "2"], ["Caio", "1"], ["Fabi", "1"], ["Gil", "1"], ["Hugo", "1"], ["Total de cirurgias", "9"],
        ["R1", "3.0"], ["R2", "0.5"], ["R3", "3.0"],
    ]
    assert text[1, 4][:2] + text[1, 4][-1:] == [
        ["Grau de Participação - Junho/2021"], ["Ana de Sa", "0", "0", "1", "0", "1"], ["Total Geral", "1", "3", "1", "0", "3"],
    ]
    assert text[1, 5][:2] == [["Proporção de Participação - Ano Letivo 2021/2022"], ["R1", "Junho", "0.0%", "0.0%", "100.0%", "0.0%", "0.0%"]]
    assert [c[:2] for c in text[1, 5][1:]] == [[r, m] for r in ("R1", "R2", "R3") for m in ("Junho", "Maio", "Abril", "Março")]
    assert text[1, 6][0] == ["Cirurgias por Especialidade - Junho/2021"] and text[1, 7][0] == ["Cirurgias Realizadas Total - Junho/2021"]
    assert text[1, 6][1] == ["Ana de Sa", "0", "0", "0", "1", "0", "1", "0", "0", "0", "0", "0"]
    assert text[1, 7][1] == ["Ana de Sa", "0", "0", "0", "1", "0", "0", "0", "0", "0", "0", "0"]
    assert text[2, 3] == [["Cirurgias Mensais - Junho/2021"], ["Total de cirurgias", "0"]]


def test_titles_of_whole_columns(spark):
    months = spark.createDataFrame([(dt.date(2023, 9, 1), "r1"), (dt.date(2024, 1, 1), "r3")], "m date, c string")
    assert [tuple(r) for r in months.select(month_title("m"), cohort_title("c")).collect()] == [("Setembro/2023", "R1"), ("Janeiro/2024", "R3")]


def test_month_spine_clamps_to_shorter_months(spark):
    spine = trends.month_spine(spark.createDataFrame([(dt.date(2021, 5, 1),)], "report_month date")).orderBy("month_idx")
    assert [tuple(r)[2:] for r in spine.collect()] == [
        (dt.date(2021, 3, 31), dt.date(2021, 3, 1), dt.date(2021, 4, 30)),
        (dt.date(2021, 4, 30), dt.date(2021, 4, 1), dt.date(2021, 5, 31)),
        (dt.date(2021, 5, 31), dt.date(2021, 5, 1), dt.date(2021, 6, 30)),
    ]


def test_series_have_months_as_rows(e):
    cumulative = trends.cumulative_by_resident(e)
    wide = {(r.cohort, r.month_idx): r.series for r in trends.cumulative_series_wide(cumulative).collect()}
    assert [wide["r1", k] for k in range(4)] == [{"Ana de Sa": n} for n in (1, 2, 2, 4)]
    assert [wide["r2", k] for k in range(4)] == [{"Davi": a, "Gil": b} for a, b in ((0, 0), (1, 0), (1, 0), (1, 1))]
    columns = trends.cumulative_series_columns(cumulative.where("cohort = 'r2'"), ["Gil", "Davi"]).orderBy("month_idx")
    assert columns.columns[-2:] == ["Gil", "Davi"] and [(r.Gil, r.Davi) for r in columns.collect()] == [(0, 0), (0, 1), (0, 1), (1, 1)]


def test_slices_match_every_given_value(e):
    def ids(**where):
        return {r.response_id for r in enrich.log_slice(e, **where).collect()}

    assert ids(cohort="r3", level=FULL) == {9, 10}
    assert ids(resident="Ana de Sa", specialty="MÃO") == {3, 4}
    assert ids(cohort="r1", level="AUXILIEI") == {3, 7}
    assert ids() == {2, 3, 4, 5, *range(7, 15)}


def test_shareable_log_has_no_personal_data(spark, folder):
    first, again = ({r.response_id: r for r in jobs.pseudonymized_log(spark, folder).collect()} for _ in range(2))
    assert first == again and len(first) == 14  # pseudonyms stay the same in every run
    assert not {"email", "patient_name", "record_no"} & set(first[2].asDict())
    assert "1000002" not in " ".join(str(v) for r in first.values() for v in r)
