"""Reports straight from exported sheets; all names and rows are made up for the test."""

import datetime as dt

from caseledger.plans.report import read_section
from caseledger.plans.sheets import report_from_sheets
from caseledger.sources.exports import LOG_HEADER, ROSTER_HEADER

FULL = "Realizou o procedimento"


def line(resident: str, date: str) -> str:
    return f"01/09/2023 10:00:00,a@b.c,{resident},P,1234567,{date},Joelho,x,y,{FULL},,"


def sheet(header: tuple[str, ...], *lines: str) -> str:
    return "\r\n".join([",".join(header), *lines]) + "\r\n"


def test_each_log_file_gets_a_report_with_the_roster_of_its_time(spark, tmp_path):
    sep, octo = dt.datetime(2023, 9, 20), dt.datetime(2023, 10, 5)
    log = sheet(
        LOG_HEADER, line("Ana", "10/09/2023"), line("Ana", "10/09/2023"), line("Ana", "02/04/2023"), line("Rui", "05/03/2023"),
        line("NA", "10/09/2023"), line("Eva", "10/02/2023"), "too,short", line("Lia", "31/08/2023"),
    )
    rows = [
        (1, 7, "roster", dt.datetime(2023, 1, 1), sheet(ROSTER_HEADER, "Ana,01/03/2021,,")),
        (2, 7, "roster", sep, sheet(ROSTER_HEADER, "Ana,01/03/2022,,", "Rui,01/03/2023,SIM,", "NA,01/03/2023,,")),
        (3, 7, "log", sep, log),
        (4, 7, "roster", octo, sheet(ROSTER_HEADER, "Ana,01/03/2023,,")),
        (5, 8, "log", octo, sheet(LOG_HEADER, line("Ana", "10/09/2023"))),
        (6, 9, "log", octo, ""),
    ]
    exports = spark.createDataFrame(rows, "export_id long, program_id long, kind string, exported_at timestamp_ntz, body string")
    out = str(tmp_path / "report")
    september, october = dt.date(2023, 9, 1), dt.date(2023, 10, 1)
    expected = [
        (3, 7, september, "Ana", "r2", False, 3, 2),
        (3, 7, september, "Lia", None, None, 1, 1),  # 31 August still counts in September's report
        (3, 7, september, "Rui", "r1", True, 1, 0),
        (5, 8, october, "Ana", None, None, 1, 0),
    ]
    for _ in range(2):  # a rerun replaces its months
        found = report_from_sheets(exports, out)
        assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[3])) == expected
    rejected = read_section(spark, out, "rejected_lines").select("export_id", "line_no").collect()
    assert [tuple(r) for r in rejected] == [(3, 7)]
    assert read_section(spark, out, "cover").count() == 3
    assert report_from_sheets(exports.limit(0), out).count() == 0
