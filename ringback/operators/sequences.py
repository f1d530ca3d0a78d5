"""Skew-resistant running aggregates over the ordered rows of each key.

A plain window sorts all rows of a key in one task. Here a fixed number of rows is sampled as
range boundaries, which splits every key into slices in proportion to its size. Each slice gets
its own window, and the result is combined with the aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from ringback.operators.columns import union_by_name
from ringback.operators.partitioning import get_shuffle_partitions
from ringback.sources.scratch import materialize_with_count

_BOUNDARIES_PER_TASK = 8
_MAX_BOUNDARIES = 50_000


@dataclass(frozen=True)
class RunningAggregate:
    """Specification of a cumulative aggregate.

    Attributes:
        value: Expression to aggregate; nulls are ignored.
        aggregate: Aggregate function, applied to both input values and partial aggregates.
        combine: Merges two non-null partial aggregates.
        ends_at: End of the window frame: 0 includes the current row, -1 excludes it.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    ends_at: int = 0

    def before(self) -> RunningAggregate:
        """Return a copy of this aggregate that excludes the current row."""
        return replace(self, ends_at=-1)


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum."""
    return RunningAggregate(value, F.sum, lambda acc, x: acc + x)


def running_max(value: Column) -> RunningAggregate:
    """Define a cumulative maximum."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Define a cumulative minimum."""
    return RunningAggregate(value, F.min, least)


def running_row_number() -> RunningAggregate:
    """Define a 1-based row number within each key."""
    return running_sum(lit(1))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one running aggregate column per keyword argument, partitioned by ``keys``.

    ``keys`` and ``order_by`` together should be unique, since tied rows fall into the same slice.
    The input is materialized because it is read three times, but it is shuffled only once.
    """
    # With no keys, use a materialized constant column. A literal would cause cross joins.
    keys = keys or ["_whole"]
    materialized, row_count = materialize_with_count(
        rows.withColumn("_whole", lit(True)), "sequence"
    )
    sliced = _slice(materialized, row_count, keys, order_by)
    sort_order = desc if descending else asc

    slice_totals = (
        sliced.filter(col("_cut_key").isNotNull())
        .groupBy("_cut_key", "_slice")
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
    )
    preceding_slices = (
        Window.partitionBy("_cut_key")
        .orderBy(sort_order("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_exprs = (
        spec.aggregate(col(name)).over(preceding_slices).alias(name)
        for name, spec in aggregates.items()
    )
    prefix_totals = slice_totals.select(
        "_cut_key", "_slice", struct(*prefix_exprs).alias("_carried")
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        *map(sort_order, order_by)
    )

    def combine_with_prefix(name: str, spec: RunningAggregate) -> Column:
        frame = slice_window.rowsBetween(Window.unboundedPreceding, spec.ends_at)
        prefix = col("_carried")[name]
        local = spec.aggregate(spec.value).over(frame)
        return coalesce(spec.combine(prefix, local), local, prefix)

    # Safe to broadcast: there are at most twice as many prefix totals as range boundaries.
    return (
        sliced.join(broadcast(prefix_totals), ["_cut_key", "_slice"], "left")
        .withColumns(
            {name: combine_with_prefix(name, spec) for name, spec in aggregates.items()}
        )
        .select(*rows.columns, *aggregates)
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    into: str,
    forward: bool = False,
    **extra_aggregates: RunningAggregate,
) -> DataFrame:
    """Join each row to its key's latest event at or before its time, as the struct ``into``.

    With ``forward``, use the earliest event at or after its time. The struct holds the event's
    time and payload columns, which also break ties in the same direction. Null keys and times
    never match. Both sides are unioned into one timeline, which avoids join fan-out.
    ``extra_aggregates`` are computed in the same pass, over both the rows and events of a key.
    """
    payload_cols = [name for name in events.columns if name not in (key, time_col)]
    valid_events = events.dropna(subset=[key, time_col])
    selected_event = (F.min if forward else F.max)(struct(time_col, *payload_cols))
    # An event must be scanned before any rows with the same timestamp.
    timeline = union_by_name(
        [
            rows.withColumn("_turn", lit(0)),
            valid_events.groupBy(key, time_col)
            .agg(selected_event.alias("_event"))
            .withColumn("_turn", lit(1 if forward else -1)),
        ]
    )
    nearest_event = (running_min if forward else running_max)(col("_event"))
    scanned = with_running_aggregates(
        timeline,
        [key],
        [time_col, "_turn", id_col],
        forward,
        **{into: nearest_event},
        **extra_aggregates,
    )
    return scanned.filter(col("_turn") == 0).select(
        *rows.columns,
        when(col(time_col).isNotNull(), col(into)).alias(into),
        *extra_aggregates,
    )


def _slice(
    rows: DataFrame, row_count: int, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``_cut_key`` and ``_slice``, the number of the key's boundaries at or below the row.

    The range boundaries are the rows with the lowest hashes, which gives a uniform,
    deterministic sample of known size.
    """
    num_boundaries = min(
        _BOUNDARIES_PER_TASK * get_shuffle_partitions(rows.sparkSession),
        _MAX_BOUNDARIES,
    )
    key = struct(*keys)
    sort_key = struct(*order_by)
    normalized_hash = xxhash64(*keys, *order_by) / 2.0**64 + 0.5
    # Without this filter, every task would send its local top-k rows to the single merge task.
    is_candidate = normalized_hash * row_count < 2 * num_boundaries
    boundaries = (
        rows.select(*keys, *order_by)
        .filter(is_candidate)
        .orderBy(normalized_hash, *keys, *order_by)
        .limit(num_boundaries)
        .groupBy(key.alias("_cut_key"))
        .agg(sort_array(collect_list(sort_key)).alias("_cuts"))
    )
    sliced = rows.join(broadcast(boundaries), key == col("_cut_key"), "left")
    sliced = sliced.withColumn("_slice", lit(0))
    # An unrolled binary search, one step per bit, stays in codegen and never copies the array.
    # Exploding each result stops the optimizer from inlining the steps, which triples them.
    for bit in reversed(range(num_boundaries.bit_length())):
        probe_index = col("_slice") + (1 << bit)
        reaches_boundary = try_element_at("_cuts", probe_index) <= sort_key
        next_slice = when(reaches_boundary, probe_index).otherwise(col("_slice"))
        sliced = sliced.withColumn("_slice", explode(array(next_slice)))
    return sliced.drop("_cuts")
