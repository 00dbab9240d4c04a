"""Helpers for comparing Spark output with DuckDB reference queries or hand-written rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from podiumflow.catalog import with_shared_views
from podiumflow.sources.dataset import TABLE_TYPES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in TABLE_TYPES:
        path = Path(data_dir, f"{name}.parquet")
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return conn


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql` against the dataset's tables and the shared views, and return its rows."""
    return collect_tuples(
        connect(data_dir).sql(with_shared_views(sql)).to_arrow_table()
    )


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a table's rows as tuples, with timestamps as timezone-aware datetimes."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows(actual, expected: Iterable[tuple], tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, including duplicates, with floats within `tolerance`."""
    actual_rows = sorted(
        actual if isinstance(actual, list) else collect_tuples(actual), key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert (
            is_match
        ), f"got {row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    extra = actual_rows[len(expected_rows) :]
    missing = expected_rows[len(actual_rows) :]
    assert (
        not extra and not missing
    ), f"surplus rows {extra[:3]}, missing rows {missing[:3]}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the query's, allowing an extra trailing `timestamp`."""
    expected = connect(data_dir).sql(sql).to_arrow_table()
    actual = actual_df.toArrow()
    assert actual.column_names in (
        expected.column_names,
        [*expected.column_names, "timestamp"],
    )
    actual = actual.select(expected.column_names)
    assert [_normalize_type_name(t) for t in actual.schema.types] == [
        _normalize_type_name(t) for t in expected.schema.types
    ]
    assert_rows(actual, collect_tuples(expected))


def _normalize_type_name(arrow_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
