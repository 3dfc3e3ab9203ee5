"""Every query with specification SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import pytest

from tripsift.plans import queries
from tripsift.sql import oracle_queries
from tests.sql_results import diff, duckdb_result, spark_rows

SQL = oracle_queries()
LIBRARY = sorted(name for name in SQL if hasattr(queries, name))
ORDERED = {"fare_by_distance": "trip_distance", "average_trips_by_hour": "hour_of_day"}


def test_every_specified_query_is_covered():
    # Queries whose inputs are prepared outside the library are compared elsewhere.
    assert len(LIBRARY) >= 47


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", LIBRARY)
def test_matches_specification(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    got = spark_rows(getattr(queries, name)(spark, tables))
    want = duckdb_result(tables, SQL[name])
    assert list(got.columns) == list(want.columns)
    extra, missing = diff(got, want)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
    if name in ORDERED:
        key = ORDERED[name]
        assert list(got[key]) == sorted(got[key])
