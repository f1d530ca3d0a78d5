"""Shared report aggregations: subtotals, group totals and exact percentiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from ringback.operators.columns import union_by_name
from ringback.operators.joins import lookup_join
from ringback.operators.ranking import latest_per_key
from ringback.operators.sequences import running_sum, with_running_aggregates
from ringback.sources.scratch import materialize


def aggregate_grouping_sets(
    df: DataFrame, grains: Mapping[str, Sequence[str]], **measures: Column
) -> DataFrame:
    """Aggregate over named grouping sets, labelling each row in the ``grain`` column.

    Rolled-up columns are null. The empty grouping set is the grand total, which, unlike
    Spark's ``rollup``, returns a row even for empty input.
    """
    group_cols = list(
        dict.fromkeys(column for grain in grains.values() for column in grain)
    )
    aggregates = [measure.alias(name) for name, measure in measures.items()]

    def grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(group_cols))
            if column not in grain
        )

    grain_labels = (
        when(F.grouping_id() == grouping_id(grain), name)
        for name, grain in grains.items()
    )
    grouped = df.groupingSets(list(map(list, grains.values())), *group_cols).agg(
        coalesce(*grain_labels).alias("grain"),
        *aggregates,
        lit(True).alias("_measured"),
    )
    # Fallback totals for empty input. They need no scan, and actual totals take precedence.
    fallback_totals = [
        df.limit(0).agg(lit(name).alias("grain"), *aggregates)
        for name, grain in grains.items()
        if not grain
    ]
    if fallback_totals:
        grouped = latest_per_key(
            union_by_name([grouped, *fallback_totals]),
            ["grain", *group_cols],
            ["_measured"],
        )
    return grouped.select("grain", *group_cols, *measures)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    Null keys are grouped like any other value. ``salt_cols`` should vary within a group.
    """
    keyed = df.withColumn("_group", struct(*keys))
    group_totals = keyed.groupBy("_group").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return lookup_join(keyed, group_totals, "_group", salt_cols).drop("_group")


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build the cumulative frequency table used by :func:`exact_percentile`.

    Returns one row per group and distinct value, including null. ``frequency`` is its row count,
    ``at_or_below`` the cumulative non-null count, and ``measured`` the group's non-null total.
    """
    counts = df.groupBy(*keys, value_col).agg(
        count("*").alias("frequency"), count(value_col).alias("_known")
    )
    counts = materialize(counts, "value-counts")
    counts = with_group_totals(counts, keys, [value_col], measured=F.sum("_known"))
    return with_running_aggregates(
        counts, keys, [value_col], at_or_below=running_sum(col("_known"))
    ).drop("_known")


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile as an aggregate over :func:`cumulative_counts`."""
    reaches_rank = col("at_or_below") * 100 >= col("measured") * percent
    return F.min(when(reaches_rank, col(value_col)))
