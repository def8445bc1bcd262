"""Helpers for comparing a DataFrame with the result of a DuckDB SQL query."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(statement))


def assert_same_result(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, counting duplicates and ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    message = f"{len(extra)} surplus, as {extra[:3]}; {len(missing)} missing, as {missing[:3]}"
    assert not extra and not missing, message


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _rows(table: pa.Table) -> Counter:
    return Counter(zip(*map(_values, table.columns)))


def _values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if pa.types.is_floating(column.type):
        return [
            value if value is None else "NaN" if math.isnan(value) else f"{value:.12g}"
            for value in column.to_pylist()
        ]
    return column.to_pylist()
