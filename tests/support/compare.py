"""Helpers for comparing query results, ignoring row order but preserving duplicates."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    assert collect_sorted_rows(df) == [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in sorted(expected, key=_row_sort_key)
    ]


def query_landing(landing_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in a landing directory."""
    connection = duckdb.connect()
    for path in Path(landing_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, landing_dir: str | Path, sql: str) -> None:
    """Assert that columns and rows match a DuckDB query, which must return rows to avoid a vacuous pass."""
    expected = query_landing(landing_dir, sql)
    assert df.columns == list(expected.columns)
    expected_rows = expected.fetchall()
    assert expected_rows
    assert_rows(df, expected_rows)
