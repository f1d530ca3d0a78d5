"""Ingest the call sheet archive and append completed verifications to it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ringback.functions.dates import parse_date
from ringback.functions.phones import has_min_digits
from ringback.plans.warehouse.detail import build_detail
from ringback.plans.warehouse.master import SHEET_COLUMNS, as_call_sheet
from ringback.sources.catalog import Sources
from ringback.sources.scratch import (
    materialize,
    materialize_with_count,
    scratch_path,
    scratch_scope,
)
from ringback.sources.tables import Table

log = logging.getLogger(__name__)


def describe_sheets(archive: DataFrame) -> DataFrame:
    """Profile each call sheet: total and distinct rows, missing phones or dates, and date range."""
    deduplicated = archive.groupBy(*SHEET_COLUMNS).agg(F.count("*").alias("copies"))
    with_call_date = deduplicated.withColumn(
        "call_date", parse_date(col("call_max_date"))
    )
    copies = col("copies")
    return with_call_date.groupBy("source_callsheet").agg(
        F.sum(copies).alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum(when(has_min_digits(col("phone")), 0).otherwise(copies)).alias(
            "no_phone_rows"
        ),
        F.sum(when(col("call_date").isNull(), copies).otherwise(0)).alias(
            "undated_rows"
        ),
        F.min("call_date").alias("first_call_date"),
        F.max("call_date").alias("last_call_date"),
    )


def finished_verifications(detail: DataFrame) -> DataFrame:
    """Return the detail table's closed cases in the archive schema."""
    return as_call_sheet(detail.filter(col("status") == "closed"))


def append_new_rows(archive: Table, incoming: DataFrame) -> int:
    """Append rows not already in the archive in a single commit and return their count.

    Rows are compared on all 15 columns with null-safe equality, so the append is idempotent.
    """
    row_struct = struct(*SHEET_COLUMNS).alias("row")
    existing = archive.read().select(row_struct).distinct()
    new_rows = (
        incoming.select(row_struct).join(existing, "row", "left_anti").select("row.*")
    )
    with scratch_scope(archive.spark):
        new_rows, count = materialize_with_count(new_rows, "new-rows")
        if count:
            archive.append(new_rows)
    log.info("Added %d rows to the archive", count)
    return count


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive file into a table and return data quality metrics for each sheet."""
    table = Table(spark, scratch_path(spark, "archive"))
    return describe_sheets(table.replace(Sources.from_folder(spark, data_dir).archive))


def archive_roll_forward(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Return a copy of the archive after merging in the completed verifications ``runs`` times."""
    sources = Sources.from_folder(spark, data_dir)
    table = Table(spark, scratch_path(spark, "archive"))
    table.replace(sources.archive)
    closed_cases = materialize(
        finished_verifications(build_detail(sources)), "finished"
    )
    for _ in range(runs):
        append_new_rows(table, closed_cases)
    return table.read()
