"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLE_NAMES = (
    "study_registry",
    "phenotypes",
    "matrix_sheets",
    "matrix_rows",
    "series_files",
    "workbook_files",
    "stored_cohort",
)

Rows = DataFrame | pa.Table | Iterable[tuple]


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and load the tables in `tables_dir` by name."""
    conn = duckdb.connect()
    for name in TABLE_NAMES:
        path = Path(tables_dir, f"{name}.parquet")
        if path.exists():
            conn.execute(f"CREATE TABLE {name} AS FROM read_parquet(?)", [str(path)])
    return conn


def as_tuples(rows: Rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert rows match in any order, including duplicates, with floats within `tolerance`."""
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: tuple) -> tuple:
    """Sort by exact-match values first, so that tiny float differences cannot reorder rows."""
    exact_key = repr(
        [0 if _is_inexact(value) else _normalize_value(value) for value in row]
    )
    return exact_key, [value for value in row if _is_inexact(value)]


def _is_inexact(value: object) -> bool:
    return isinstance(value, float) and not math.isnan(value)


def _normalize_value(value: object) -> object:
    return value.timestamp() if hasattr(value, "timestamp") else value


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-12, abs_tol=tolerance
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    return False
