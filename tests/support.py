"""Helpers for reading test tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps in UTC, regardless of the session or system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _to_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all columns by default) as a sorted list of tuples."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet test table as a list of dicts without using Spark."""
    return collect_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"create view {path.stem} as from '{path}'")
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-11
) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point error due to summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, column order and rows as the SQL query result."""
    expected = run_sql(data_dir, query)
    assert (
        df.columns == expected.column_names
    ), f"found {df.columns}, wanted {expected.column_names}"
    assert_same_rows(
        collect_sorted_tuples(df),
        (tuple(row.values()) for row in collect_rows(expected)),
    )


def _to_utc(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-13
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    def value_sort_key(value):
        if value is None or value != value:
            return (value is None) + 1, 0
        return 0, repr(value) if isinstance(value, (list, dict)) else value

    return tuple(map(value_sort_key, row))
