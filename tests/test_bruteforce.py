"""Queries without reference SQL checked against plain-Python computations on the sf0.01 tables."""

import datetime as dt
import math
import os
import re
import unicodedata
from collections import defaultdict

import pandas as pd
import pytest

from caseledger import jobs
from caseledger.config import FULL_LEVEL, LEVEL_VALUES, SPECIALTY_VALUES
from tests.compare import assert_same, normalize, spark_rows

DAY_FIRST = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})")


def parse_day_first(s):
    if s is None or not isinstance(s, str):
        return None
    m = DAY_FIRST.fullmatch(s)
    if not m:
        return None
    d, mo, y = (int(x) for x in m.groups())
    y = 2000 + y if len(m.group(3)) == 2 else y
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v


@pytest.fixture(scope="module")
def raw(sf001):
    log = pd.read_parquet(os.path.join(sf001, "surgery_log.parquet"))
    residents = pd.read_parquet(os.path.join(sf001, "residents.parquet"))
    return log, residents


@pytest.fixture(scope="module")
def cur(raw):
    log, _ = raw
    first = log.groupby("response_id")["submitted_at"].min().rename("first_submitted_at")
    latest = log.sort_values("submitted_at").groupby("response_id").tail(1).set_index("response_id")
    out = latest.join(first).reset_index()
    out = out.astype(object).where(out.notna(), None)
    out["event_date"] = [parse_day_first(s) for s in out["surgery_date"]]
    return out


def test_current_versions(spark, sf001, cur):
    df = jobs.upsert_surgery_log(spark, sf001).select("response_id", "submitted_at", "first_submitted_at", "event_date", "level")
    want = [tuple(none(v) for v in r) for r in cur[["response_id", "submitted_at", "first_submitted_at", "event_date", "level"]].itertuples(index=False)]
    assert_same(spark_rows(df), normalize(want), "current")


def test_duplicate_submissions(spark, sf001, cur):
    keys = ["program_id", "resident", "record_no", "surgery_date", "specialty", "level", "procedure"]
    groups = defaultdict(list)
    for r in cur.itertuples(index=False):
        groups[tuple(getattr(r, k) for k in keys)].append(r)
    want = []
    for k, rs in groups.items():
        if len(rs) >= 2:
            keep = min(rs, key=lambda r: (r.first_submitted_at, r.response_id))
            span = max(r.first_submitted_at for r in rs) - keep.first_submitted_at
            want.append((k[0], keep.response_id, k[1], k[2], k[3], len(rs), int(span.total_seconds())))
    got = spark_rows(jobs.duplicate_submissions(spark, sf001))
    assert want and got == normalize(want)


def test_inactivity_gaps(spark, sf001, cur):
    days = defaultdict(set)
    for r in cur.itertuples(index=False):
        if r.resident is not None and r.event_date is not None:
            days[(r.program_id, r.resident)].add(r.event_date)
    want = []
    for (p, name), ds in days.items():
        ds = sorted(ds)
        best = None
        for a, b in zip(ds, ds[1:]):
            if best is None or (b - a).days > best[0]:
                best = ((b - a).days, a, b)
        want.append((p, name, len(ds), *(best if best else (None, None, None))))
    assert_same(spark_rows(jobs.resident_inactivity_gaps(spark, sf001)), normalize(want), "gaps")


def is_record(x):
    return isinstance(x, str) and re.fullmatch(r"[0-9]{7}", x) is not None


def test_case_teams_and_components(spark, sf001, cur):
    cases = defaultdict(list)
    for r in cur.itertuples(index=False):
        if is_record(r.record_no) and r.event_date is not None:
            cases[(r.program_id, r.record_no, r.event_date)].append(r)
    teams = [
        (k[0], k[1], k[2], len(rs), len({r.resident for r in rs if r.resident is not None}),
         len({r.specialty for r in rs if r.specialty is not None}))
        for k, rs in cases.items()
    ]
    assert_same(spark_rows(jobs.surgery_case_teams(spark, sf001)), normalize(teams), "teams")

    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for k, rs in cases.items():
        members = sorted({(k[0], r.resident) for r in rs if r.resident is not None})
        for m in members:
            parent.setdefault(m, m)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for node in parent:
        comps[find(node)].append(node)
    want = []
    for root, nodes in comps.items():
        least = min(n[1] for n in nodes)
        want += [(n[0], n[1], least, len(nodes)) for n in nodes]
    assert_same(spark_rows(jobs.case_sharing_components(spark, sf001)), normalize(want), "components")


def norm(x):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", x).strip()).lower()


def test_unmatched_names_and_reconciliation(spark, sf001, cur, raw):
    _, residents = raw
    roster = defaultdict(set)
    for r in residents.itertuples(index=False):
        roster[r.program_id].add(r.name)
    unmatched = defaultdict(list)
    for r in cur.itertuples(index=False):
        if r.resident is not None and r.resident not in roster[r.program_id]:
            unmatched[(r.program_id, r.resident)].append(r.event_date)
    want = [(p, n, len(ds), min((d for d in ds if d), default=None), max((d for d in ds if d), default=None))
            for (p, n), ds in unmatched.items()]
    assert_same(spark_rows(jobs.unmatched_log_names(spark, sf001)), normalize(want), "unmatched")
    rec = []
    for (p, n), ds in unmatched.items():
        cands = sorted({name for name in roster[p] if norm(name) == norm(n)})
        rec += [(p, n, c, len(ds), len(cands)) for c in cands]
    assert rec
    assert_same(spark_rows(jobs.name_reconciliation(spark, sf001)), normalize(rec), "reconciliation")


def test_quarantine_flags(spark, sf001, cur, raw):
    _, residents = raw
    roster = set(zip(residents.program_id, residents.name))
    want = []
    for r in cur.itertuples(index=False):
        flags = (
            r.event_date is None,
            r.specialty not in SPECIALTY_VALUES,
            r.level not in LEVEL_VALUES,
            r.resident is None or (r.program_id, r.resident) not in roster,
            not is_record(r.record_no),
        )
        if any(flags):
            want.append((r.response_id, r.program_id, *flags, sum(flags)))
    assert_same(spark_rows(jobs.quarantine_log_rows(spark, sf001)), normalize(want), "quarantine")


def test_roster_quality(spark, sf001, raw):
    _, residents = raw
    counts = residents.groupby(["program_id", "name"]).size()
    want = []
    for r in residents.itertuples(index=False):
        raw_mark = none(r.dropout_raw)
        flags = (
            parse_day_first(none(r.entry_raw)) is None,
            bool(counts[(r.program_id, r.name)] > 1),
            raw_mark is not None and raw_mark != "SIM" and raw_mark.strip().upper() == "SIM",
        )
        if any(flags):
            want.append((r.roster_id, r.program_id, r.name, *flags, int(sum(flags))))
    assert_same(spark_rows(jobs.roster_quality_issues(spark, sf001)), normalize(want), "roster quality")


def test_edit_history(spark, sf001, raw):
    log, _ = raw
    want = []
    for rid, g in log.groupby("response_id"):
        g = g.astype(object).where(g.notna(), None)
        if g["submitted_at"].nunique() < 2:
            continue
        g = g.sort_values("submitted_at")
        a, b = g.iloc[0], g.iloc[-1]
        want.append((rid, b.program_id, g["submitted_at"].nunique(), a.level != b.level,
                     a.specialty != b.specialty, a.surgery_date != b.surgery_date))
    assert_same(spark_rows(jobs.edit_history(spark, sf001)), normalize(want), "edits")


def test_late_submissions_and_monthly_activity(spark, sf001, cur):
    groups = defaultdict(list)
    for r in cur.itertuples(index=False):
        if r.event_date is not None:
            groups[(r.program_id, r.event_date.replace(day=1))].append(r)
    late, activity = [], []
    for (p, m), rs in groups.items():
        delays = [(r.first_submitted_at.date() - r.event_date).days for r in rs]
        late.append((p, m, len(rs), sum(d > 30 for d in delays), max(delays)))
        activity.append((p, m, len(rs), len({r.resident for r in rs if r.resident is not None}),
                         len({r.record_no for r in rs if r.record_no is not None}),
                         sum(r.level == FULL_LEVEL for r in rs) / len(rs)))
    assert_same(spark_rows(jobs.late_submissions(spark, sf001)), normalize(late), "late")
    assert_same(spark_rows(jobs.program_activity_by_month(spark, sf001)), normalize(activity), "activity")


def academic_label(d):
    y = d.year if d.month >= 3 else d.year - 1
    return f"{y}/{y + 1}"


def test_approximate_summaries_within_bounds(spark, sf001, cur):
    exact = defaultdict(set)
    for r in cur.itertuples(index=False):
        if r.event_date is not None and r.record_no is not None:
            exact[(r.program_id, academic_label(r.event_date))].add(r.record_no)
    got = {(r.program_id, r.year_label): r.approx_records for r in jobs.approx_distinct_patients(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)

    months = jobs.calendar_month_activity(spark, sf001).collect()
    groups = defaultdict(list)
    for r in months:
        groups[(r.program_id, academic_label(r.month))].append(r.n)
    for r in jobs.approx_volume_quantiles(spark, sf001).collect():
        vals = sorted(groups[(r.program_id, r.year_label)])
        n = len(vals)
        assert r.n_values == n
        for q, got_v in ((0.5, r.p50), (0.9, r.p90)):
            exact_v = next(v for v in vals if sum(x <= v for x in vals) >= q * n)
            lo = sum(x < got_v for x in vals)
            hi = sum(x <= got_v for x in vals)
            rank = sum(x <= exact_v for x in vals)
            assert got_v in vals and lo - 0.01 * n <= rank <= hi + 0.01 * n


def test_frequent_procedures(spark, sf001, cur):
    per = defaultdict(lambda: defaultdict(int))
    for r in cur.itertuples(index=False):
        if r.specialty in SPECIALTY_VALUES:
            per[r.specialty][r.procedure] += 1
    got = {(r.specialty, r.procedure): r.share for r in jobs.frequent_procedures(spark, sf001).collect()}
    for spec, c in per.items():
        total = sum(c.values())
        for proc, k in c.items():
            share = k / total
            if share >= 0.01:
                assert (spec, proc) in got
            if share < 0.009:
                assert (spec, proc) not in got
            if (spec, proc) in got:
                assert abs(got[(spec, proc)] - share) <= 0.001
