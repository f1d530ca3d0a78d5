"""Redial sessionization and follow-up call metrics for each sale."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    when,
)

from ringback.functions.dates import time_bucket
from ringback.functions.phones import phone_key
from ringback.operators.columns import union_by_name
from ringback.operators.sequences import (
    running_min,
    running_sum,
    with_running_aggregates,
)
from ringback.plans.calls.log import select_dials
from ringback.sources.catalog import Sources

SESSION_GAP = timedelta(minutes=30)
FOLLOW_UP_WINDOW = timedelta(hours=72)

_TIME_RESOLUTION = timedelta(microseconds=1)
_INTERVAL_COLUMNS = ("since", "until")


def build_partial_sessions(dials: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate distinct dials into one partial session per phone and ``gap``-sized bucket.

    All dials in a time bucket belong to the same session, so the row count per phone is
    bounded by the time range, regardless of call volume.
    """
    bucket = time_bucket(col("created_at"), gap).alias("period")
    partial_sessions = dials.groupBy("phone", bucket).agg(
        F.min("created_at").alias("first_call_at"),
        F.max("created_at").alias("last_call_at"),
        count("*").alias("dial_count"),
    )
    return partial_sessions.drop("period")


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each phone's partial sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("phone").orderBy("first_call_at", "last_call_at")
    previous_end = F.max("last_call_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("is_new", col("first_call_at") - previous_end > lit(gap))
        .withColumn("session", count_if("is_new").over(window))
        .groupBy("phone", "session")
        .agg(
            F.min("first_call_at").alias("first_call_at"),
            F.max("last_call_at").alias("last_call_at"),
            F.sum("dial_count").alias("dial_count"),
        )
        .drop("session")
    )


def select_sale_creations(sales: DataFrame) -> DataFrame:
    """Select ``sale_id``, normalized ``phone`` and ``created_at`` for sales with a creation time."""
    return sales.filter(col("created_at").isNotNull()).select(
        col("id").alias("sale_id"),
        phone_key(col("main_contact")).alias("phone"),
        "created_at",
    )


def follow_up(
    sales: DataFrame, dials: DataFrame, window_size: timedelta = FOLLOW_UP_WINDOW
) -> DataFrame:
    """Count the distinct calls to each sale's phone within ``window_size`` after its creation.

    ``sales`` is the output of :func:`select_sale_creations`. To avoid a range join, a single
    reverse-time sweep adds each call to a running count and subtracts it once out of range.

    A dial may have an interval, ``since`` to ``until``, containing the creation times of all sales
    it can follow up. This shortens the sweep, as the events on each side of the interval collapse
    into one. The interval must start no later than the dial, and must be the same for each phone
    and time bucket of length ``window_size``.
    """
    unbounded = lit(None).cast("timestamp_ntz")
    dials = dials.withColumns(
        {bound: unbounded for bound in _INTERVAL_COLUMNS if bound not in dials.columns}
    )
    raw_events = union_by_name(
        [
            dials.select(
                "phone",
                *_INTERVAL_COLUMNS,
                "created_at",
                col("created_at").alias("called_at"),
            ),
            _coverage_deltas(dials, window_size),
        ]
    )
    clamped_time = least(
        greatest("created_at", col("since") - lit(_TIME_RESOLUTION)), "until"
    )
    events = raw_events.groupBy("phone", clamped_time.alias("created_at")).agg(
        F.min("called_at").alias("called_at"),
        F.sum("step").alias("step"),
        lit(1).alias("turn"),
    )
    timeline = union_by_name([sales.withColumn("turn", lit(0)), events])
    scanned = with_running_aggregates(
        timeline,
        ["phone"],
        ["created_at", "turn", "sale_id"],
        descending=True,
        in_reach=running_sum(col("step")),
        next_call_at=running_min(col("called_at")),
    )
    call_count = coalesce("in_reach", lit(0))
    return scanned.filter(col("turn") == 0).select(
        *sales.columns,
        call_count.alias("call_count"),
        when(call_count > 0, col("next_call_at")).alias("first_call_at"),
        (call_count == 0).alias("missed"),
    )


def redial_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the calls to each phone in one batch over the full call log."""
    dials = select_dials(Sources.from_folder(spark, data_dir).calls).distinct()
    return merge_sessions(build_partial_sessions(dials))


def sale_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls within three days after each sale, in one batch over the full tables."""
    sources = Sources.from_folder(spark, data_dir)
    follow_ups = follow_up(
        select_sale_creations(sources.sales()), select_dials(sources.calls)
    )
    return follow_ups.drop("phone", "created_at")


def _coverage_deltas(dials: DataFrame, window_size: timedelta) -> DataFrame:
    """Emit sweep events for the interval of sale creation times that each call covers.

    ``step`` is +1 at the interval's end and -1 just before its start. Versions of a call may have
    different start times, so overlapping intervals are trimmed to avoid double counting.
    """
    bucket = time_bucket(col("created_at"), window_size).alias("period")
    intervals = dials.groupBy("phone", "id", bucket, *_INTERVAL_COLUMNS).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    previous_end = lag("last").over(Window.partitionBy("phone", "id").orderBy("period"))
    exclusive_start = greatest(
        previous_end, col("first") - lit(window_size + _TIME_RESOLUTION)
    )
    deltas = (
        struct(event_time.alias("created_at"), lit(delta).alias("step"))
        for event_time, delta in ((col("last"), 1), (col("out_of_reach"), -1))
    )
    bounded = intervals.withColumn("out_of_reach", exclusive_start)
    return bounded.select("phone", *_INTERVAL_COLUMNS, inline(array(*deltas)))
