"""Small handmade logbook tables for golden tests.

All names, dates and rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

LOG_SCHEMA = (
    "response_id bigint, submitted_at timestamp_ntz, email string, resident string, patient_name string, "
    "record_no string, surgery_date string, specialty string, procedure string, diagnosis string, level string, "
    "notes string, studied string, program_id bigint"
)
RESIDENTS_SCHEMA = (
    "roster_id bigint, program_id bigint, name string, entry_raw string, dropout_raw string, end_raw string, email string"
)

FULL = "REALIZADO TOTAL SOB SUPERVISÃO"

# Report month 06/2021: period 2021-03-01 to 2021-06-30; 'this month' is after
# 30 May and the running-total cutoffs fall on the 30th of each month.
EDGE_ROSTER = [
    (1, 1, "Ana de Sa", "01/03/2021", None),   # r1 lower bound, label cleanup
    (2, 1, "Bia", "30/06/21", None),           # r1 upper bound, no log rows
    (3, 1, "Caio", "1/3/2021", "SIM"),         # r1 dropout
    (4, 1, "Davi", "28/02/2021", None),        # r2 upper bound, idle in June
    (5, 1, "Eva", "01/03/2019", None),         # r3 lower bound
    (6, 1, "Fabi", "28/02/2019", "SIM"),       # in no cohort, so the mark is ignored
    (7, 1, "Gil", "01/03/2021", "SIM"),        # duplicate name in r1, loses
    (8, 1, "Gil", "01/03/2020", None),         # duplicate name in r2, wins
]

EDGE_LOG = [
    (1, "Ana de Sa", "28/02/2021", "TRAUMA", "OBSERVEI"),
    (2, "Ana de Sa", "01/03/2021", "TRAUMA", "OBSERVEI"),
    (3, "Ana de Sa", "31/03/2021", "MÃO", "AUXILIEI"),
    (4, "Ana de Sa", "31/05/2021", "MÃO", FULL),
    (5, "Ana de Sa", "30/06/2021", "JOELHO", "REALIZEI MENOS DE 50%"),
    (6, "Ana de Sa", "01/07/2021", "JOELHO", "REALIZEI MENOS DE 50%"),
    (7, "Caio", "10/06/2021", "TRAUMA", "AUXILIEI"),
    (8, "Davi", "15/04/2021", "COLUNA", "REALIZEI MAIS DE 50%"),
    (9, "Eva", "05/06/2021", "QUADRIL", FULL),
    (10, "Eva", "05/06/2021", "QUADRIL", FULL),
    (11, "Eva", "06/06/2021", "OUTRA", None),
    (12, "Fabi", "07/06/2021", "TUMOR", "OBSERVEI"),
    (13, "Gil", "08/06/2021", "PLANTÃO", "AUXILIEI"),
    (14, "Hugo", "09/06/2021", "TRAUMA", "AUXILIEI"),
]


def edge_frames(spark):
    """(log, residents, programs) frames of the edge fixture; file order is submission order."""
    base = dt.datetime(2021, 7, 2, 8, 0, 0)
    log_rows = [
        (rid, base + dt.timedelta(minutes=rid), None, name, None, f"{1000000 + rid}", date, spec, None, None, level,
         None, None, 1)
        for rid, name, date, spec, level in EDGE_LOG
    ]
    log = spark.createDataFrame(log_rows, LOG_SCHEMA)
    residents = spark.createDataFrame([(*r, None, None) for r in EDGE_ROSTER], RESIDENTS_SCHEMA)
    programs = spark.createDataFrame([(1,), (2,)], "program_id bigint")
    return log, residents, programs


REQUESTS_SCHEMA = "request_id bigint, program_id bigint, month_text string, requested_at timestamp_ntz, requested_by string"


def write_tables(frames: dict, folder: str) -> str:
    """Write frames as ``<name>.parquet`` tables into ``folder``; returns the folder."""
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
