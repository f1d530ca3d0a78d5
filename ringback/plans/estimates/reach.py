"""Approximate distinct phone counts over time and overlap between sources."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from ringback.functions.phones import digits_only, has_min_digits
from ringback.operators.columns import union_by_name
from ringback.operators.partitioning import with_fan_in
from ringback.operators.sequences import RunningAggregate, with_running_aggregates
from ringback.plans.calls.log import select_dials
from ringback.plans.customers.directory import PHONE_SOURCES
from ringback.sources.catalog import Sources
from ringback.sources.scratch import materialize

# Sketches with 2^14 entries have a standard error of about 0.8 percent.
_SKETCH_LG_K = 14
_TRAILING_DAYS = 30


def estimate_reach(calls: DataFrame) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct phones for each day with calls.

    Calls are scanned once into daily HyperLogLog sketches, which are merged for longer periods.
    """
    daily_sketches = (
        with_fan_in(select_dials(calls))
        .groupBy(col("created_at").cast("date").alias("call_date"), "fan_in")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("phone", _SKETCH_LG_K).alias("phones"),
        )
        .groupBy("call_date")
        .agg(F.sum("rows").alias("row_count"), hll_union_agg("phones").alias("phones"))
    )
    daily_sketches = materialize(daily_sketches, "daily-sketches")

    window_end_dates = sequence("call_date", date_add("call_date", _TRAILING_DAYS - 1))
    trailing_counts = (
        daily_sketches.select(explode(window_end_dates).alias("call_date"), "phones")
        .groupBy("call_date")
        .agg(hll_sketch_estimate(hll_union_agg("phones")).alias("phones_30d"))
    )
    cumulative_sketch = RunningAggregate(col("phones"), hll_union_agg, _union_sketches)
    return (
        with_running_aggregates(
            daily_sketches, [], ["call_date"], so_far=cumulative_sketch
        )
        .join(trailing_counts, "call_date")
        .select(
            "call_date",
            "row_count",
            hll_sketch_estimate("phones").alias("phones_day"),
            "phones_30d",
            hll_sketch_estimate("so_far").alias("phones_to_date"),
        )
    )


def estimate_overlap(sources: Sources) -> DataFrame:
    """Estimate individual, union and intersection phone counts for each pair of customer sources.

    Each source is scanned once into a theta sketch, which supports both union and intersection.
    """
    tables = sorted(PHONE_SOURCES)
    raw_phone = col("raw_phone")
    sketches = union_by_name(
        with_fan_in(sources.phones(table).filter(has_min_digits(raw_phone)))
        .groupBy("fan_in")
        .agg(theta_sketch_agg(digits_only(raw_phone), _SKETCH_LG_K).alias(table))
        for table in tables
    ).agg(*(theta_union_agg(table, _SKETCH_LG_K).alias(table) for table in tables))

    def compare(a: str, b: str) -> Column:
        return struct(
            lit(a).alias("table_a"),
            lit(b).alias("table_b"),
            theta_sketch_estimate(a).alias("phones_a"),
            theta_sketch_estimate(b).alias("phones_b"),
            theta_sketch_estimate(theta_union(a, b, _SKETCH_LG_K)).alias(
                "phones_either"
            ),
            theta_sketch_estimate(theta_intersection(a, b)).alias("phones_both"),
        )

    return sketches.select(
        inline(array(*(compare(a, b) for a, b in combinations(tables, 2))))
    )


def approx_phones_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate daily, trailing 30-day and cumulative counts of distinct phones called."""
    return estimate_reach(Sources.from_folder(spark, data_dir).calls)


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate number of customer phones shared by each pair of sources."""
    return estimate_overlap(Sources.from_folder(spark, data_dir))


def _union_sketches(earlier: Column, own: Column) -> Column:
    # A union over zero sketches returns an empty sketch with the default lgConfigK, which cannot
    # be merged with sketches of a different size.
    return when(hll_sketch_estimate(earlier) > 0, hll_union(earlier, own)).otherwise(
        own
    )
