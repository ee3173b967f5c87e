"""The training record of a resident, and forecasts for one common month."""

import datetime as dt

from pyspark.sql import functions as F

from caseledger import jobs
from caseledger.config import FULL_LEVEL
from caseledger.operators.models import monthly_volume_forecast
from caseledger.operators.trends import resident_training_record

D = dt.date


def test_record_sums_years_and_keeps_null_specialties(spark):
    # Surgeries are made up for the test.
    rows = [
        (1, "Ana", "r1", "MÃO", FULL_LEVEL, D(2021, 5, 1)), (1, "Ana", "r1", "MÃO", "OBSERVEI", D(2021, 4, 1)),
        (1, "Ana", "r2", "MÃO", None, D(2022, 5, 1)), (1, "Ana", "r1", None, FULL_LEVEL, D(2021, 6, 1)),
        (1, "Bia", None, "MÃO", FULL_LEVEL, D(2021, 5, 1)), (2, "Ana", "r1", "MÃO", FULL_LEVEL, D(2021, 5, 2)),
    ]
    e = spark.createDataFrame(rows, "program_id long, resident string, cohort string, specialty string, level string, event_date date")
    assert {tuple(r) for r in resident_training_record(e).collect()} == {
        (1, "Ana", "r1", "MÃO", 2, 1, D(2021, 4, 1), D(2021, 5, 1)),
        (1, "Ana", "r2", "MÃO", 1, 0, D(2022, 5, 1), D(2022, 5, 1)),
        (1, "Ana", "r1", None, 1, 1, D(2021, 6, 1), D(2021, 6, 1)),
        (2, "Ana", "r1", "MÃO", 1, 1, D(2021, 5, 2), D(2021, 5, 2)),
    }


def test_record_covers_every_year_once(spark, sf0001):
    months = jobs.full_year_months().months
    assert (months[0], months[-1], len(months)) == (D(2020, 2, 1), D(2025, 2, 1), 6)
    total = sum(jobs.enrich_log(spark, sf0001, m.strftime("%m/%Y")).where("cohort IS NOT NULL").count() for m in months)
    assert jobs.resident_training_record(spark, sf0001).agg(F.sum("n")).first()[0] == total > 0


def test_short_histories_fall_back_to_the_last_month(spark):
    """Made-up surgeries: one program stopped in March, one date lies in the far future."""
    rows = [(1, 1, D(2023, 3, 5), "A"), (2, 2, D(2023, 5, 5), "A"), (3, 2, D(2023, 5, 6), "A"), (4, 2, D(2203, 5, 6), "A")]
    current = spark.createDataFrame(rows, "response_id long, program_id long, event_date date, level string")
    got = {tuple(r) for r in monthly_volume_forecast(current, D(2023, 5, 1)).collect()}
    assert got == {(1, D(2023, 6, 1), 0.0, 0.0), (2, D(2023, 6, 1), 2.0, 2.0)}
