"""Each report job matches its reference SQL (DuckDB) on the sf0.01 tables."""

import pytest

from caseledger import jobs
from caseledger.operators.sql import available, reference_sql
from tests.compare import assert_same, duck, duck_rows, spark_rows


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    want = duck_rows(con, reference_sql(name))
    assert_same(spark_rows(df), want, name)
