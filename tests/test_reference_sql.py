"""Each job with reference SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import pytest

from saffron.plans import jobs
from saffron.plans import reference_sql
from tests.compare import diff, duck_connection, duck_rows, spark_rows

NAMES = sorted(
    name.lower()
    for name in dir(reference_sql)
    if name.isupper() and not name.startswith("_") and hasattr(jobs, name.lower())
)


@pytest.fixture(scope="module")
def duck(small):
    return duck_connection(small)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, small, duck, name):
    df = getattr(jobs, name)(spark, small)
    cols, expected = duck_rows(duck, getattr(reference_sql, name.upper()))
    assert list(df.columns) == list(cols)
    problem = diff(spark_rows(df), expected)
    assert problem is None, problem
