"""Helpers for collecting and comparing query results."""

from collections.abc import Iterable
from typing import NamedTuple

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from lanewright.sources.schemas import TABLE_SCHEMAS
from lanewright.sqlfiles import prepend_ctes


class QueryResult(NamedTuple):
    """The columns and sorted rows of a query."""

    columns: list[str]
    rows: list[tuple]

    @property
    def table(self) -> pd.DataFrame:
        return pd.DataFrame(self.rows, columns=self.columns)


def parametrize_result(query_name: str, *datasets: str) -> pytest.MarkDecorator:
    """Parametrize a test with the ``result`` of a catalog query on each named dataset."""
    return pytest.mark.parametrize(
        ("name", "data"), [(query_name, dataset) for dataset in datasets]
    )


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as tuples, sorted with nulls last and ignoring floating-point rounding errors."""

    def sort_key(value):
        return value is None, round(value, 6) if isinstance(value, float) else value

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted rows, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def collect_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = collect_rows(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs), f"{key_col} is not unique in {pairs}"
    return dict(pairs)


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        approx_row = [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert (
            actual_row == expected_row or list(actual_row) == approx_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def fetch_sql_rows(data_dir: str, cte_names: str, statement: str) -> list[tuple]:
    """Run a statement in DuckDB with the named CTEs prepended and return its rows."""
    return (
        connect_duckdb(data_dir)
        .sql(prepend_ctes(f"-- uses: {cte_names}\n{statement}"))
        .fetchall()
    )
