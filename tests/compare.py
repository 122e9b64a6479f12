"""Order-insensitive assertions for comparing Spark results with expected rows, with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str):
    """Return a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns, column order and rows as the result of ``sql`` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert actual.columns == list(expected.columns)
    assert_rows_equal(actual, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    for left_row, right_row in zip(left, right):
        assert len(left_row) == len(right_row) and all(
            map(_values_equal, left_row, right_row)
        ), f"{left_row} != {right_row}"
    extra_rows = left[len(right) :] or right[len(left) :]
    assert not extra_rows, f"{len(left)} rows, not {len(right)}: {extra_rows[:3]}"


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{round(value, 6) + 0.0:.9g}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other
