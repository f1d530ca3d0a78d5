"""Approximate percentiles and frequent items for large datasets."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
)

from ringback.functions.dates import month_start, seconds_between
from ringback.functions.phones import digits_only
from ringback.operators.partitioning import with_fan_in
from ringback.sources.catalog import Sources

# The relative rank error is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 1_000


def estimate_delays(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the submission-to-verification delay in seconds, per product."""
    submitted_at = col("submission_time")
    called_at = col("last_call_time")
    delays = percentile_approx(
        seconds_between(submitted_at, called_at),
        [pct / 100 for pct in percentiles],
        _PERCENTILE_ACCURACY,
    )
    return (
        sales.filter(col("is_verified") & (called_at >= submitted_at))
        .groupBy("product_name")
        .agg(count("*").alias("sale_count"), delays.alias("delays"))
        .select("*", posexplode("delays").alias("place", "delay_seconds"))
        .select(
            "product_name",
            get(lit(list(percentiles)), "place").alias("pct"),
            "sale_count",
            "delay_seconds",
        )
    )


def estimate_hot_phones(calls: DataFrame, share: float = 0.001) -> DataFrame:
    """Find all phones with at least ``share`` of a month's call rows, and none below half that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
    Sizing it for an error below ``share / 4`` and filtering at ``0.75 * share`` satisfies both
    guarantees.
    """
    max_tracked = lit(math.ceil(14 / share))
    top_k = lit(math.ceil(2 / share))
    sketch = call_function(
        "approx_top_k_accumulate", digits_only(col("phone")), max_tracked
    )
    merged = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    top_items = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        with_fan_in(
            calls.filter(col("created_at").isNotNull()).select("created_at", "phone")
        )
        .groupBy(month_start(col("created_at")).alias("call_month"), "fan_in")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("call_month")
        .agg(F.sum("rows").alias("month_rows"), merged.alias("sketch"))
        .select(
            "call_month",
            "month_rows",
            inline(top_items).alias("phone", "estimated_rows"),
        )
        .filter(col("estimated_rows") >= 0.75 * share * col("month_rows"))
        .select("call_month", "phone", "month_rows", "estimated_rows")
    )


def approx_verification_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate verification delay percentiles per product."""
    return estimate_delays(Sources.from_folder(spark, data_dir).sales())


def approx_hot_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the call log's monthly heavy hitters: placeholder and over-dialled numbers."""
    return estimate_hot_phones(Sources.from_folder(spark, data_dir).calls)
