"""Every job with reference SQL returns the same multiset as the SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duckdb_tables
from workpulse.jobs import reference_sql, reference_sql_jobs
from workpulse.jobs.registry import JOBS


@pytest.fixture(scope="module")
def con_medium(medium):
    return duckdb_tables(medium)


@pytest.fixture(scope="module")
def con_odd(odd):
    return duckdb_tables(odd)


@pytest.mark.parametrize("job", reference_sql_jobs())
def test_matches_reference_sql(spark, medium, con_medium, job):
    assert_same(JOBS[job](spark, medium), con_medium, reference_sql(job))


@pytest.mark.parametrize("job", reference_sql_jobs())
def test_matches_reference_sql_on_odd_rows(spark, odd, con_odd, job):
    assert_same(JOBS[job](spark, odd), con_odd, reference_sql(job))
