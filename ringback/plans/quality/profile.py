"""Profile string columns for missing values, cardinality and length."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, length, lit, posexplode, when

from ringback.functions.expressions import named
from ringback.functions.numbers import MISSING_NUMBERS
from ringback.functions.text import SKIPPED_MARKER
from ringback.operators.columns import union_by_name
from ringback.sources import schemas
from ringback.sources.catalog import Sources
from ringback.sources.tsv import NULL_TOKEN

_MISSING_MARKERS = (SKIPPED_MARKER, *MISSING_NUMBERS, NULL_TOKEN)

_LARGE_TABLES = (
    schemas.CALLS,
    schemas.CASES,
    schemas.CONTACTS,
    schemas.RESPONSES,
    schemas.REGISTRATIONS,
    schemas.ARCHIVE,
)


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of exact counts per table and string column, scanning each table once.

    Values are counted first, so each distinct value is shuffled and inspected only once.
    """
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    is_list = value.startswith("['") & value.endswith("']") & (length(value) >= 4)
    return (
        union_by_name(_count_values(name, df) for name, df in tables.items())
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value.rlike(r"(?U)\A\s*+\z")).alias("empty_count"),
            count_rows_where(value.isin(*_MISSING_MARKERS)).alias("marker_count"),
            count_rows_where(is_list).alias("list_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, missing-value markers, lists, cardinality and lengths in the large sources."""
    sources = Sources.from_folder(spark, data_dir)
    return profile_text_columns(
        {name: sources.with_extras(name) for name in _LARGE_TABLES}
    )


def _count_values(table_name: str, df: DataFrame) -> DataFrame:
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    cells = posexplode(array(*map(named, string_columns)).cast("array<string>"))
    counts = df.select(cells.alias("place", "value")).groupBy("place", "value").count()
    # Add a zero count for every column so that empty tables still appear in the profile.
    zero_counts = df.sparkSession.range(len(string_columns), numPartitions=1).select(
        col("id").cast("int").alias("place"), lit(0).alias("count")
    )
    return union_by_name([counts, zero_counts]).select(
        lit(table_name).alias("table_name"),
        get(lit(string_columns), "place").alias("column_name"),
        "value",
        col("count").alias("rows"),
    )
