"""CSV sheet exports: quoting, byte-order marks, malformed lines and day-first dates."""

import datetime as dt

from caseledger.sources.exports import LOG_HEADER, load_log_exports, load_roster_exports, split_records

EXPORT_SCHEMA = "export_id bigint, program_id bigint, kind string, exported_at timestamp_ntz, file_name string, body string"


def csv_line(fields):
    out = []
    for f in fields:
        if any(ch in f for ch in ',"\r\n'):
            f = '"' + f.replace('"', '""') + '"'
        out.append(f)
    return ",".join(out)


def test_split_records_respects_quotes():
    body = "﻿A,B\r\n1,\"x, \"\"y\"\"\r\nz\"\r\n2,"
    header, recs = split_records(body)
    assert header == ["A", "B"]
    assert recs == [["1", 'x, "y"\r\nz'], ["2", ""]]


def test_roster_exports(spark):
    # Names and dates are made up for the test.
    body = "﻿" + "\r\n".join([
        "NOME,ENTRADA,DESISTIU,TÉRMINO",
        "Ana de Sa,01/03/21,,28/02/2024",
        "\"Souza, Bia\",1/3/2021,SIM,",
        "Caio,NA,,",
        "Ana de Sa,2021-03-01,SIM ,",
    ])
    exports = spark.createDataFrame([(10, 7, "roster", dt.datetime(2024, 1, 1), "r.csv", body)], EXPORT_SCHEMA)
    rows = load_roster_exports(exports).orderBy("line_no").collect()
    assert [(r.line_no, r.name, r.entry_date, r.dropout_raw, r.end_raw) for r in rows] == [
        (1, "Ana de Sa", dt.date(2021, 3, 1), None, "28/02/2024"),
        (2, "Souza, Bia", dt.date(2021, 3, 1), "SIM", None),
        (3, "Caio", None, None, None),
        (4, "Ana de Sa", None, "SIM ", None),
    ]


def test_log_exports(spark):
    # Submissions, patients and notes are made up for the test.
    good = ["05/06/2021 10:11:12", "a@example.org", "Ana de Sa", "Paciente X", "1234567", "04/06/2021",
            "TRAUMA", "Osteossíntese, placa\r\n2 parafusos", "S72 \"fratura\"", "AUXILIEI", "", "Sim"]
    short = ["05/06/2021 10:11:12", "a@example.org", "Bia", "P", "1", "04/06/2021", "TRAUMA"]
    bad_date = list(good)
    bad_date[5] = "31/02/2021"
    body = "\r\n".join([csv_line(LOG_HEADER), csv_line(good), csv_line(short), csv_line(bad_date)])
    exports = spark.createDataFrame([(11, 7, "log", dt.datetime(2024, 1, 1), "l.csv", body)], EXPORT_SCHEMA)
    df = load_log_exports(exports)
    assert "patient_name" not in df.columns and "email" not in df.columns
    rows = df.orderBy("line_no").collect()
    assert [(r.line_no, r.valid) for r in rows] == [(1, True), (2, False), (3, True)]
    first = rows[0]
    assert first.submitted_at == dt.datetime(2021, 6, 5, 10, 11, 12)
    assert (first.resident, first.event_date, first.specialty, first.level) == (
        "Ana de Sa", dt.date(2021, 6, 4), "TRAUMA", "AUXILIEI",
    )
    assert rows[1].resident is None and rows[1].event_date is None
    assert rows[2].event_date is None


def test_a_very_long_field_is_one_field():
    from caseledger.sources.exports import split_records

    assert split_records('a,b\r\n"' + "x" * 200_000 + '",1') == (["a", "b"], [["x" * 200_000, "1"]])
