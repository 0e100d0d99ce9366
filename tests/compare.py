"""Helpers for comparing a query's result with that of its reference DuckDB SQL."""

from __future__ import annotations

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from bondmill.catalog import QUERIES

_SPARK_TYPES = {"integer": "int", "varchar": "string"}


def get_expected_sql(name: str) -> str | None:
    """Return the reference SQL for a catalog query, or ``None`` if it has none."""
    module = QUERIES[name].__module__.replace(".queries", ".sql")
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), f"{name.upper()}_SQL", None)


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the SQL result, ignoring row order, and return the row count.

    Doubles are compared with a small tolerance.
    """
    with open_tables(data_dir) as connection:
        relation = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in relation.types]
        expected_schema = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(relation.columns, dtypes)
        ]
        expected_rows = relation.fetchall()
    assert df.dtypes == expected_schema, f"{df.dtypes} != {expected_schema}"
    assert_same_rows(collect_rows(df), expected_rows)
    return len(expected_rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        matches = row == expected_row or (
            len(row) == len(expected_row) and all(map(_is_close, row, expected_row))
        )
        assert matches, f"{row} != {expected_row}"


def _is_finite_float(value: object) -> bool:
    return isinstance(value, float) and math.isfinite(value)


def _row_sort_key(row: tuple) -> tuple:
    return [repr(value) for value in row if not _is_finite_float(value)], list(
        filter(_is_finite_float, row)
    )


def _is_close(actual: object, wanted: object) -> bool:
    if _is_finite_float(actual) and _is_finite_float(wanted):
        return math.isclose(actual, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return actual == wanted or repr(actual) == repr(wanted) == "nan"
