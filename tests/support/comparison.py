"""Helpers for comparing Spark results with DuckDB queries over the same files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from ringback.sources.schemas import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that columns and rows match the query, ignoring row order. Return the row count."""
    cursor = connection.execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    expected = _to_multiset(cursor.fetchall())
    actual = _to_multiset(df.collect())
    missing = list(expected - actual)
    unexpected = list(actual - expected)
    assert not missing and not unexpected, (
        f"{len(missing)} rows missing, such as {sorted(missing, key=repr)[:2]}; "
        f"{len(unexpected)} rows too many, such as {sorted(unexpected, key=repr)[:2]}"
    )
    return actual.total()


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(
        tuple(round(cell, 9) if isinstance(cell, float) else cell for cell in row)
        for row in rows
    )
