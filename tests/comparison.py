"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}{'/*.parquet' * path.is_dir()}')"
        )
    return connection


def fetch(data_dir: str, sql: str) -> list[dict]:
    """Run a query against the tables in `data_dir` and return the rows as dicts."""
    result = connect(data_dir).sql(sql)
    columns = result.columns
    return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the query result, ignoring row order. Return the row count."""
    expected = connect(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    return assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> int:
    """Assert that two row lists are equal within floating-point tolerance, ignoring order. Return the row count."""
    actual = _sorted(actual)
    expected = _sorted(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert all(map(_close, got, wanted)), f"{got} instead of {wanted}"
    return len(actual)


def _sorted(rows) -> list[tuple]:
    normalized = [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]
    return sorted(
        normalized,
        key=lambda row: (repr([v for v in row if not isinstance(v, float)]), repr(row)),
    )


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
