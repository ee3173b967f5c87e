"""Learned analytics: held-out accuracy, coverage of the rows to fill, sane forecasts."""

import pytest
from pyspark.sql import functions as F

from caseledger import jobs
from caseledger.operators.curate import current_responses
from caseledger.operators.models import specialty_from_procedure


@pytest.fixture(scope="module")
def current(spark, sf001):
    log = spark.read.parquet(f"{sf001}/surgery_log.parquet")
    return current_responses(log, ["response_id", "program_id", "specialty", "procedure", "diagnosis"]).cache()


def held_out_accuracy(evaluated):
    ev = evaluated.cache()
    n = ev.count()
    accuracy = ev.where(F.col("specialty") == F.col("predicted_specialty")).count() / n
    majority = ev.groupBy("specialty").count().agg(F.max("count")).first()[0] / n
    return n, accuracy, majority


def test_specialty_model_learns_text_that_carries_the_specialty(spark):
    # Procedure texts are made up for the test: each specialty has its own vocabulary,
    # shared filler words and a few rows of noise.
    vocab = {
        "JOELHO": ["artroscopia joelho menisco", "ligamento cruzado joelho", "prótese total joelho"],
        "COLUNA": ["artrodese lombar coluna", "discectomia cervical", "laminectomia lombar"],
        "MÃO": ["tenorrafia flexor dedo", "túnel do carpo mão", "fratura metacarpo mão"],
        "TRAUMA": ["osteossíntese fêmur placa", "haste intramedular tíbia", "fixador externo pelve"],
    }
    rows = []
    for i in range(4000):
        spec = list(vocab)[i % 4]
        text = vocab[spec][(i // 4) % 3] + (" paciente estável" if i % 2 else " sem intercorrências")
        if i % 50 == 0:
            text = "procedimento sem descrição"
        rows.append((i, 1, spec, text, "CID"))
    rows += [(10_000 + i, 1, None, vocab["COLUNA"][i % 3], None) for i in range(20)]
    df = spark.createDataFrame(rows, "response_id long, program_id long, specialty string, procedure string, diagnosis string")
    filled, evaluated = specialty_from_procedure(df)
    n, accuracy, majority = held_out_accuracy(evaluated)
    assert n > 500 and accuracy > 0.9 > majority
    assert {r.predicted_specialty for r in filled.collect()} == {"COLUNA"}


def test_specialty_model_no_worse_than_majority_on_the_log(current):
    _, evaluated = specialty_from_procedure(current)
    n, accuracy, majority = held_out_accuracy(evaluated)
    assert n > 100
    assert accuracy >= majority - 0.05


def test_specialty_model_fills_every_unknown_row(current):
    from caseledger.config import SPECIALTY_VALUES

    filled, _ = specialty_from_procedure(current)
    unknown = current.where(~F.coalesce(F.col("specialty").isin(*SPECIALTY_VALUES), F.lit(False)))
    assert filled.count() == unknown.count() > 0
    assert filled.where(F.col("predicted_specialty").isNull()).count() == 0


def test_forecast_is_one_non_negative_row_per_program(spark, sf001):
    f = jobs.monthly_volume_forecast(spark, sf001).cache()
    assert f.count() == f.select("program_id").distinct().count() > 0
    assert f.where((F.col("forecast") < 0) | F.col("forecast").isNull()).count() == 0


def test_monthly_series_is_zero_filled_from_first_to_last_month(spark):
    import datetime as dt

    from caseledger.operators.models import monthly_series

    d = dt.date
    rows = [
        (1, 1, d(2023, 1, 5), "A"), (2, 1, d(2023, 1, 20), "A"), (3, 1, d(2023, 4, 1), "A"),
        (4, 2, d(2022, 12, 31), "A"), (5, 2, None, "A"), (6, None, d(2023, 2, 2), "A"),
    ]
    current = spark.createDataFrame(rows, "response_id long, program_id long, event_date date, level string")
    got = sorted((r.program_id is None, r.program_id, r.month, r.n) for r in monthly_series(current).collect())
    want = sorted([
        (False, 1, d(2023, 1, 1), 2.0), (False, 1, d(2023, 2, 1), 0.0), (False, 1, d(2023, 3, 1), 0.0),
        (False, 1, d(2023, 4, 1), 1.0), (False, 2, d(2022, 12, 1), 1.0), (True, None, d(2023, 2, 1), 1.0),
    ])
    assert got == want


def test_forecast_result_reads_only_the_checkpointed_series(spark, sf001):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.monthly_volume_forecast(spark, sf001).explain()
    assert out.getvalue().count("surgery_log") == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_activity_features_match_a_direct_computation(spark, folder):
    import math
    import os

    from caseledger.config import FULL_LEVEL
    from caseledger.operators.models import FEATURES, resident_activity_features
    from caseledger.sources.tables import current_log
    from tests.conftest import data_root

    d = os.path.join(data_root(), folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables")
    cur = current_log(spark, d, ["response_id", "program_id", "resident", "event_date", "level"]).toPandas()
    cur = cur[cur["resident"].notna() & cur["event_date"].notna()]
    want = {}
    for (p, r), g in cur.groupby(["program_id", "resident"], dropna=False):
        dates = sorted(set(g["event_date"]))
        gaps = [(b - a).days for a, b in zip(dates, dates[1:])]
        known = g["level"].dropna()
        months = {(x.year, x.month) for x in dates}
        share = (lambda v: float((known == v).sum()) / len(known) if len(known) else 0.0)
        want[(p, r)] = (
            float(len(g)), float(len(months)), float((dates[-1] - dates[0]).days), float(max(gaps, default=0)),
            share("OBSERVEI"), share(FULL_LEVEL), len(g) / max(len(months), 1),
        )
    got = {(x.program_id, x.resident): tuple(x[c] for c in FEATURES) for x in resident_activity_features(
        current_log(spark, d, ["response_id", "program_id", "resident", "event_date", "level"])).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(got[k], v)), k


def test_dropout_risk_scores_are_probabilities(spark, sf001):
    r = jobs.dropout_risk_scores(spark, sf001).cache()
    assert r.count() > 0
    assert r.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
