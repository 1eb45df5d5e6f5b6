"""Every query with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from petrolake.plans.reference_sql import all_reference_sql
from tests import compare
from tests.queries import query

SQL = all_reference_sql()
STREAMING = {n for n in SQL if n.startswith("telemetry_")}
BATCH = sorted(set(SQL) - STREAMING)


def _check(spark, data_dir, name):
    got = compare.rows_of_spark(query(name)(spark, data_dir))
    want = compare.duckdb_rows(data_dir, SQL[name])
    problems = compare.diff(got, want)
    assert not problems, f"{name}: {problems}"


@pytest.mark.parametrize("name", BATCH)
def test_batch_query_matches_sql_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", BATCH)
def test_batch_query_matches_sql_odd(spark, odd, name):
    _check(spark, odd, name)


@pytest.mark.parametrize("name", sorted(STREAMING))
def test_streaming_query_matches_sql_odd(spark, odd, name):
    _check(spark, odd, name)


@pytest.mark.parametrize("name", sorted(STREAMING))
def test_streaming_query_matches_sql_sf001(spark, sf001, name):
    _check(spark, sf001, name)
