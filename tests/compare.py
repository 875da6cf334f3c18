"""Compare Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from closebook.sources.books import table_path
from closebook.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(table_path(data_dir, table))
        files = path / "**/*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).to_view(table)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that columns and rows match the DuckDB query result, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        assert df.columns == result.columns
        expected = result.fetchall()
    assert_rows_equal(df, expected)
    return len(expected)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a small float tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _values_equal(a, b)
    ]
    assert not mismatches, f"got {mismatches[0][0]}\nwanted {mismatches[0][1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sort_key(row: Sequence) -> tuple:
    strings_and_dates = [
        repr(value) for value in row if isinstance(value, str) or hasattr(value, "year")
    ]
    numbers = [value for value in row if hasattr(value, "real")]
    exact_numbers = [value for value in numbers if not isinstance(value, float)]
    rounded_floats = [
        float(f"{value:.8g}") for value in numbers if isinstance(value, float)
    ]
    return (
        strings_and_dates,
        [value is None for value in row],
        exact_numbers,
        rounded_floats,
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b
