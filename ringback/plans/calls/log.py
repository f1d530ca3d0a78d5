"""Deduplication and upserts for the call log, which has one row per call per export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringback.functions.phones import digits_only, has_min_digits
from ringback.operators.ranking import latest_per_key
from ringback.sources.tables import KeyedTable


def get_latest_calls(calls: DataFrame) -> DataFrame:
    """Return the latest version of each call."""
    return latest_per_key(calls, ["id"], ["updated_at"])


def select_dials(calls: DataFrame) -> DataFrame:
    """Select ``id``, normalized ``phone`` and ``created_at`` for calls with a phone and timestamp."""
    valid_calls = calls.filter(
        has_min_digits(col("phone")) & col("created_at").isNotNull()
    )
    return valid_calls.select(
        "id", digits_only(col("phone")).alias("phone"), "created_at"
    )


def open_call_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that stores the latest version of each call."""
    return KeyedTable(spark, path, ["id"])


def merge_export(table: KeyedTable, export: DataFrame) -> None:
    """Upsert an export into the call table. Safe for late or duplicate exports."""
    table.merge_latest(export, ["updated_at"])
