"""Helpers for comparing query results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert rows match in any order, tolerating floating-point error from summation order."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert the DataFrame has the same columns, types and rows as a DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(
        _normalize_rows(df.toArrow()), _normalize_rows(expected.to_arrow_table())
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def _normalize_rows(table: pa.Table) -> list[tuple]:
    """Return rows with dates as epoch days, since a week can start before Python's ``date.min``."""
    columns = (
        c.cast(pa.int32()) if c.type == pa.date32() else c for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _values_match(mine: object, theirs: object) -> bool:
    if isinstance(mine, float) and isinstance(theirs, int | float):
        both_nan = math.isnan(mine) and math.isnan(theirs)
        return both_nan or math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return mine == theirs


def _sort_key(row: Sequence) -> tuple:
    def value_sort_key(value: object) -> tuple:
        if value is None:
            return (0,)
        return (2,) if value != value else (1, value)

    return tuple(map(value_sort_key, row))
