"""Roster and log sheets read from CSV files feed the report operators."""

import datetime as dt
import os
import tempfile

from caseledger.functions.dates import parse_day_first
from caseledger.operators import counts, enrich
from caseledger.operators.curate import current_responses
from caseledger.operators.periods import ReportMonths
from caseledger.session import setting
from caseledger.sources.csv_files import LOG_FIELDS, read_log_csv, read_roster_csv
from caseledger.sources.exports import LOG_HEADER

# Names, patients and procedures are made up for the test.
ROSTER = "﻿NOME,ENTRADA,DESISTIU,TÉRMINO\r\nAna de Sa,01/03/21,,28/02/2024\r\nCaio,1/3/2021,SIM,\r\nDavi,NA,,"
LOG_ROWS = [
    ["05/06/2021 10:00:00", "a@example.org", "Ana de Sa", "P1", "1234567", "04/06/2021", "TRAUMA",
     "Osteossíntese, placa \"DCP\"\r\nsegunda linha", "S72", "AUXILIEI", "", ""],
    ["06/06/2021 11:00:00", "c@example.org", "Caio", "P2", "7654321", "5/6/2021", "MÃO", "Tenorrafia", "S66",
     "OBSERVEI", "", "Sim"],
    ["07/06/2021 12:00:00", "a@example.org", "Ana de Sa", "P3", "1111111", "31/02/2021", "JOELHO", "Artroscopia",
     "M23", "OBSERVEI", "", ""],
]


def csv_line(fields):
    out = []
    for f in fields:
        if any(ch in f for ch in ',"\r\n'):
            f = '"' + f.replace('"', '""') + '"'
        out.append(f)
    return ",".join(out)


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_csv_sheets_round_trip_into_the_report(spark):
    folder = tempfile.mkdtemp(prefix="sheets-")
    roster_path = write(folder, "residentes.csv", ROSTER)
    log_path = write(folder, "caderneta.csv", "\r\n".join([csv_line(LOG_HEADER)] + [csv_line(r) for r in LOG_ROWS]))
    roster = read_roster_csv(spark, roster_path, program_id=7)
    log = read_log_csv(spark, log_path, program_id=7)
    r = roster.select("name", parse_day_first("entry_raw").alias("d"), "dropout_raw").collect()
    assert [(x.name, x.d, x.dropout_raw) for x in r] == [
        ("Ana de Sa", dt.date(2021, 3, 1), None), ("Caio", dt.date(2021, 3, 1), "SIM"), ("Davi", None, None),
    ]
    rows = log.orderBy("submitted_at").collect()
    assert len(rows) == 3
    assert rows[0].procedure == 'Osteossíntese, placa "DCP"\nsegunda linha'
    assert rows[0].submitted_at == dt.datetime(2021, 6, 5, 10, 0, 0)
    assert rows[0].resident == "Ana de Sa" and rows[0].notes is None
    months = ReportMonths.single(dt.date(2021, 6, 1))
    e = enrich.enrich_log(current_responses(log), roster, months)
    got = {(x.resident, x.n) for x in counts.ytd_counts(e).collect()}
    assert got == {("Ana de Sa", 1)}
    dropped = {(x.resident, x.n) for x in counts.ytd_dropout_counts(e).collect()}
    assert dropped == {("Caio", 1)}


def test_sheets_of_two_programs_keep_every_response(spark):
    folder = tempfile.mkdtemp(prefix="sheets-")
    text = "\r\n".join([csv_line(LOG_HEADER)] + [csv_line(r) for r in LOG_ROWS] + [csv_line([*LOG_ROWS[0][:2], "NA", *LOG_ROWS[0][3:]])])
    logs = [read_log_csv(spark, write(folder, f"log{p}.csv", text), program_id=p) for p in (1, 2)]
    current = current_responses(logs[0].unionByName(logs[1]))
    assert current.count() == 8
    assert current.where("resident IS NULL").count() == 2


def test_large_file_is_read_in_parts_with_the_same_rows(spark):
    """Parts of 500 bytes cut records and quoted fields anywhere; texts are made up for the test."""
    texts = ["", "plain", 'says "hi"', "a,b", "two\r\nlines", '"\r\n"', "\r\n\r\nfar\r\n" + "x" * 200 + "\r\nend", 'ends with "']
    rows = [
        [f"05/06/2021 10:00:{i // 4:02d}", "", f"R{i}", texts[i % 8], str(i), "04/06/2021", "TRAUMA", texts[i * 5 % 8], texts[i // 8 % 8], "AUXILIEI", "", texts[i * 3 % 8]]
        for i in range(120)
    ]
    folder = tempfile.mkdtemp(prefix="sheets-")
    for name, part in (("a.csv", rows[:100]), ("b.csv", rows[100:]), ("c.csv", [])):
        write(folder, name, "﻿" + "\r\n".join(map(csv_line, [LOG_HEADER, *part])))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"), setting(spark, "spark.sql.files.openCostInBytes", "1"):
        assert spark.read.text(folder).rdd.getNumPartitions() > 30
        log = read_log_csv(spark, folder, program_id=3)
        got = log.orderBy("response_id").collect()
    want = {r[2]: [f.replace("\r\n", "\n") or None for f in r[1:]] for r in rows}
    assert {r.resident: [r[c] for c in LOG_FIELDS[1:]] for r in got} == want and len(got) == len({r.response_id for r in got}) == len(rows)
    order = [int(r.resident[1:]) for r in got]
    for part in (range(100), range(100, 120)):  # lines of one second keep their order in the file
        assert [i for i in order if i in part] == list(part)


def test_residents_of_one_second_are_listed_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="sheets-")
    names = ["Zoe", "Ana", "Mia", "Bia"]  # made up for the test
    lines = [[*LOG_ROWS[0][:2], name, *LOG_ROWS[0][3:]] for name in names]
    log = read_log_csv(spark, write(folder, "log.csv", "\r\n".join(map(csv_line, [LOG_HEADER, *lines]))), program_id=1)
    roster = read_roster_csv(spark, write(folder, "roster.csv", ROSTER), program_id=1)
    e = enrich.enrich_log(current_responses(log), roster, ReportMonths.single(dt.date(2021, 6, 1)))
    assert [r.resident for r in counts.active_residents(e).orderBy("position").collect()] == names
