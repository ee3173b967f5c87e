"""Report jobs match their reference SQL on tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from caseledger import jobs
from caseledger.operators.sql import available, reference_sql
from tests.compare import assert_same, duck, duck_rows, spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd_dir():
    d = os.path.join(data_root(), "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd tables next to the scale folders")
    return d


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql_on_odd_tables(spark, odd_dir, con, name):
    df = getattr(jobs, name)(spark, odd_dir)
    want = duck_rows(con, reference_sql(name))
    assert_same(spark_rows(df), want, name)
