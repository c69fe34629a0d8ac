"""Tests comparing catalog queries with their reference SQL on sample, edge-case and empty data."""

import pytest

from lanewright.catalog import discover_queries
from lanewright.sqlfiles import has_sql, load_sql
from tests.helpers import assert_same_rows, connect_duckdb

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if has_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.mark.parametrize("data", ["sample", "awkward", "bare"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result, data_dir, name, data):
    expected = connect_duckdb(data_dir).sql(load_sql(QUERIES[name]))
    assert result.columns == expected.columns
    assert_same_rows(result.rows, expected.fetchall())
    assert result.rows or data == "bare"


@pytest.mark.parametrize("data", ["bare"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(result, name):
    expected_row_counts = {"queue_volume_forecast": 168, "qualification_forecast": 1}
    assert len(result.rows) == expected_row_counts.get(name, 0)
    assert all(value is not None for row in result.rows for value in row)
