"""Helpers for comparing a DataFrame with a SQL query result or another DataFrame."""

import math
from collections.abc import Callable
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


@cache
def result_of(
    job: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> pa.Table:
    """Run a job once and cache its result for reuse across tests."""
    return job(spark, data_dir).toArrow()


def to_pandas(data: DataFrame | pa.Table, *sort_columns: str) -> pd.DataFrame:
    return (
        _to_arrow(data).to_pandas().sort_values(list(sort_columns), ignore_index=True)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order; floats may differ by ``tolerance``."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name for field in actual.schema if "double" not in str(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [repr(row[name]) for name in sort_columns],
        )

    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        assert _close(list(left.values()), list(right.values()), tolerance), (
            left,
            right,
        )


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return left == right
