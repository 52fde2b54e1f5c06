"""Every job with a DuckDB statement of its result returns exactly that result.

The jobs run on Spark over the stored tables; DuckDB answers the same
question from the same tables with its own regex engine and planner.
``odd`` holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from accesslens.plans import duckdb_sql, jobs
from rowcompare import difference, duckdb_rows, spark_rows

NAMES = sorted(duckdb_sql.QUERIES)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small, name):
    got = spark_rows(getattr(jobs, f"{name}_job")(spark, small))
    want = duckdb_rows(small, duckdb_sql.QUERIES[name])
    assert not difference(got, want), difference(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd, name):
    got = spark_rows(getattr(jobs, f"{name}_job")(spark, odd))
    want = duckdb_rows(odd, duckdb_sql.QUERIES[name])
    assert not difference(got, want), difference(got, want)
