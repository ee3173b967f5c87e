"""Repair of the log against plain Python."""

import datetime as dt
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from caseledger import jobs
from caseledger.config import LEVEL_VALUES, SPECIALTY_VALUES
from caseledger.functions.normalize import norm_text
from caseledger.operators.repair import fold_text
from caseledger.session import OUTPUT_CONF, folder_output_dir, setting
from caseledger.sources.tables import current_log, read_table
from tests.fixtures import FULL, LOG_SCHEMA, RESIDENTS_SCHEMA, write_tables


def python_date(text):
    """Day first or ISO, as typed; None if it is no date."""
    if m := re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})", text or "", re.ASCII):
        day, month, year = int(m[1]), int(m[2]), int(m[3]) + (2000 if len(m[3]) == 2 else 0)
    elif m := re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", text or "", re.ASCII):
        year, month, day = map(int, m.groups())
    else:
        return None
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def strip(text):
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn" and not c.isspace()).lower()


def expected(current, residents):
    """Kept and dropped responses by comparing every pair of equal ones."""
    names: dict = {}
    for r in residents:
        names.setdefault(r.program_id, set()).add(r["name"])
    standard = [{strip(v): v for v in values} for values in (SPECIALTY_VALUES, LEVEL_VALUES)]
    rows, groups = {}, {}
    for r in current:
        own, resident = names.get(r.program_id, set()), r.resident
        if resident is not None and resident not in own:
            near = [n for n in own if norm_text(n) == norm_text(resident)]
            resident = near[0] if len(near) == 1 else resident
        specialty, level = (v if v is None else known.get(strip(v), v) for v, known in zip((r.specialty, r.level), standard))
        row = (r.program_id, resident, python_date(r.surgery_date), specialty, level)
        rows[r.response_id] = (r.response_id, *row, row[1:] != (r.resident, r.event_date, r.specialty, r.level))
        groups.setdefault((*row, r.record_no, r.procedure), []).append((r.first_submitted_at, r.response_id))
    dropped = {
        i for g in groups.values() for t, i in g
        if any(j != i and (dt.timedelta(0) < t - u <= dt.timedelta(minutes=15) or t == u and j < i) for u, j in g)
    }
    return {r for i, r in rows.items() if i not in dropped}, dropped


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Responses made up for the test: variants, doubles across midnight, chains and missing values."""
    start = dt.datetime(2023, 5, 4, 23, 50)
    same = ("Ana de Sá", "1", "04/05/2023", "trauma ", "p", "REALIZEI MENOS DE 50 %")
    other = (None, None, None, None, None, None)
    rows = [(0, same), (10, same), (25, same), (41, same), (41, same), (0, other), (15, other), (31, other)]
    rows += [(50, ("ana  de SÁ", "1", "2023-05-04", "TRAUMA", "p", "realizei menos de 50%")), (60, ("Bia", "2", "2023-02-30", "OUTRA", "", FULL))]
    log = [(i, start + dt.timedelta(minutes=m), None, r, None, no, d, s, p, None, lv, None, None, 1) for i, (m, (r, no, d, s, p, lv)) in enumerate(rows)]
    roster = [(1, 1, "Ana de Sá", None, None, None, None), (2, 1, "BIA", None, None, None, None), (3, 1, "bia", None, None, None, None)]
    frames = {"surgery_log": spark.createDataFrame(log, LOG_SCHEMA), "residents": spark.createDataFrame(roster, RESIDENTS_SCHEMA)}
    return write_tables(frames, str(tmp_path_factory.mktemp("repair")))


@pytest.mark.parametrize("which", ["made_up", "sf001"])
def test_repair_equals_pairwise_comparison(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    with setting(spark, OUTPUT_CONF, str(tmp_path)):
        got = [tuple(r) for r in jobs.repaired_surgery_log(spark, folder).collect()]
        listed = spark.read.parquet(folder_output_dir(spark, "repaired_surgery_log", folder) + "/dropped").collect()
    current = current_log(spark, folder).collect()
    kept, dropped = expected(current, read_table(spark, folder, "residents").collect())
    assert set(got) == kept and {r.response_id for r in listed} == dropped
    assert len(got) + len(listed) == len(current)
    assert dropped and any(r[-1] for r in got)


def test_folding_ignores_accents_space_and_case():
    assert fold_text(" pé e Tornozelo\n") == fold_text("PÉ E TORNOZELO") != fold_text("PE E TORNOZELOS")


def test_two_data_folders_keep_their_own_tables(spark, sf0001, made_up, tmp_path):
    with setting(spark, OUTPUT_CONF, str(tmp_path)):
        first = jobs.quarantine_log_rows(spark, made_up)
        n = first.count()
        jobs.quarantine_log_rows(spark, sf0001)
        assert first.count() == n == jobs.quarantine_log_rows(spark, made_up).where(F.col("n_issues") > 0).count()
