"""Corrections of handed-out reports against counting the log twice for every request."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseledger import jobs
from caseledger.functions.dates import last_day, shift_months
from caseledger.operators.corrections import report_corrections
from caseledger.operators.periods import validate_report_requests
from caseledger.sources.tables import read_table
from tests.fixtures import LOG_SCHEMA, RESIDENTS_SCHEMA
from tests.test_bruteforce import parse_day_first

REQUESTS = "request_id bigint, program_id bigint, report_month date, requested_at timestamp_ntz"


def report_counts(log, program, month, dropouts, before):
    """Month and year-to-date counts per resident from the rows submitted before a time."""
    latest = {}
    for r in log:
        if r.submitted_at < before and (r.response_id not in latest or r.submitted_at > latest[r.response_id].submitted_at):
            latest[r.response_id] = r
    start, end = dt.date(month.year - (month.month < 3), 3, 1), last_day(month)
    previous = last_day(shift_months(month, -1))
    floor = previous.replace(day=min(previous.day, end.day))
    in_month, ytd = Counter(), Counter()
    for r in latest.values():
        day = parse_day_first(r.surgery_date)
        if r.program_id == program and r.resident is not None and day and start <= day <= end:
            in_month[r.resident] += day > floor
            ytd[r.resident] += r.resident not in dropouts
    return in_month, ytd


@pytest.mark.parametrize("folder", ["sf001", "sf0001"])
def test_every_request_against_recounting(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    log = read_table(spark, data_dir, "surgery_log", ["response_id", "submitted_at", "program_id", "resident", "surgery_date"]).collect()
    asked = {r.request_id: r.requested_at for r in read_table(spark, data_dir, "report_requests").collect()}
    rosters = {}
    want = set()
    for q in validate_report_requests(read_table(spark, data_dir, "report_requests")).where("valid").collect():
        month = q.report_month
        if month not in rosters:
            rosters[month] = jobs.resolve_roster(spark, data_dir, f"{month:%m/%Y}").where("dropped_out").collect()
        dropouts = {r.name for r in rosters[month] if r.program_id == q.program_id}
        then = report_counts(log, q.program_id, month, dropouts, asked[q.request_id])
        now = report_counts(log, q.program_id, month, dropouts, dt.datetime.max)
        for name in now[0].keys() | then[0].keys():
            n = (then[0][name], now[0][name], then[1][name], now[1][name])
            if n[0] != n[1] or n[2] != n[3]:
                want.add((q.request_id, q.program_id, month, name, *n))
    got = jobs.report_corrections(spark, data_dir).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert want or folder == "sf0001"


def test_edits_moves_and_repeated_requests(spark):
    """Made-up rows: an edit moves a surgery to another resident and back, and one arrives late."""
    at = lambda day, hour=0: dt.datetime(2021, 7, day, hour)  # noon edits lie between requests at midnight
    rows = [
        (1, at(1), "Ana", "10/06/2021"), (1, at(3), "Bia", "10/06/2021"), (1, at(5), "Ana", "10/06/2021"), (1, at(5), "Ana", "10/06/2021"),
        (2, at(4, 12), "Caio", "10/05/2021"), (3, at(1), None, "10/06/2021"), (4, at(1), "Davi", "ontem"),
    ]
    log = spark.createDataFrame([(i, t, None, n, None, None, d, *[None] * 6, 1) for i, t, n, d in rows], LOG_SCHEMA)
    roster = spark.createDataFrame([(1, 1, "Caio", "01/03/2021", "SIM", None, None)], RESIDENTS_SCHEMA)
    june = dt.date(2021, 6, 1)
    requests = [(1, 1, june, at(1)), (2, 1, june, at(2)), (3, 1, june, at(4)), (4, 1, june, at(4)), (5, 1, june, at(6)), (6, 2, june, at(1)), (7, 1, None, at(1)), (8, 1, june, None)]
    got = {tuple(r) for r in report_corrections(log, roster, spark.createDataFrame(requests, REQUESTS)).collect()}
    # Request 1 came at the very moment of the first submission, which it therefore misses.
    # Caio dropped out and has no June surgery, so nothing of the late row shows.
    assert got == {(1, 1, june, "Ana", 0, 1, 0, 1)} | {(i, 1, june, *c) for i in (3, 4) for c in (("Ana", 0, 1, 0, 1), ("Bia", 1, 0, 1, 0))}
    assert report_corrections(log, roster, spark.createDataFrame([], REQUESTS)).isEmpty()
    assert report_corrections(log.where(F.lit(False)), roster, spark.createDataFrame(requests, REQUESTS)).isEmpty()
