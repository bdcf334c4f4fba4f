"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from chaintally.sources.ledger import SCHEMAS

_DUCKDB_TYPES = {"string": "varchar", "int": "integer", "array<string>": "varchar[]"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order as plain tuples, converting timestamps to naive UTC."""
    return [tuple(map(_to_naive_utc, row)) for row in df.collect()]


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order. Doubles use a relative tolerance; other values must be equal."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected), (actual[:20], expected[:20])
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(x, rel=1e-9, abs=0) if isinstance(x, float) else x
                for x in expected_row
            )


def create_ledger_database(
    ledger_dir: str | Path, tables: Iterable[str] = SCHEMAS
) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each table in the ledger directory."""
    connection = duckdb.connect()
    for name in tables:
        connection.read_parquet(f"{ledger_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, ledger_dir: str | Path, tables: Iterable[str] = SCHEMAS
) -> int:
    """Assert that the schema and rows match the result of running ``sql`` on the ledger. Return the row count."""
    with create_ledger_database(ledger_dir, tables) as connection:
        expected = connection.sql(sql)
        columns = [(name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in df.dtypes]
        assert columns == [
            (name, str(dtype).lower())
            for name, dtype in zip(expected.columns, expected.types)
        ]
        expected_rows = expected.fetchall()
    assert_rows(df, expected_rows)
    return len(expected_rows)


def _to_naive_utc(value):
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]
