"""Hourly call volume forecasts for planning agent shifts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from ringback.functions.dates import hour_start, timestamp_ntz_literal, seconds_between
from ringback.plans.calls.log import get_latest_calls
from ringback.sources.catalog import Sources
from ringback.sources.scratch import materialize

FORECAST_START = datetime(2025, 12, 1)

_HOURS_PER_WEEK = 7 * 24

# Minimum weeks of history to fit a slope; with fewer, the estimate is mostly noise.
_TREND_WEEKS = 8


def forecast_calls(
    calls: DataFrame,
    start: datetime = FORECAST_START,
    weeks: int = 4,
    half_life: float = 13,
) -> DataFrame:
    """Return hourly forecast and actual call counts for ``weeks`` weeks from ``start``.

    Weekly totals follow a linear trend fitted to all weeks before ``start`` and are distributed
    by the historical hour-of-week seasonality. Weights decay exponentially with a half-life of
    ``half_life`` weeks. ``start`` must fall on an hour boundary.
    """
    spark = calls.sparkSession
    hour = (
        seconds_between(timestamp_ntz_literal(start), hour_start(col("created_at")))
        / 3600
    ).cast("bigint")
    hourly_counts = (
        get_latest_calls(calls)
        .groupBy(hour.alias("hour"))
        .agg(count("*").alias("calls"))
    )
    hourly_counts = materialize(hourly_counts, "hourly-calls")

    calendar_columns = {
        "week": floor(col("hour") / _HOURS_PER_WEEK),
        "slot": pmod("hour", _HOURS_PER_WEEK),
    }
    weight = F.pow(2.0, col("week") / half_life)
    history = hourly_counts.withColumns(calendar_columns).filter(col("week") < 0)
    seasonality = history.groupBy("slot").agg(
        F.sum(weight * col("calls")).alias("slot_calls")
    )
    hourly_share = try_divide(
        "slot_calls", seasonality.agg(F.sum("slot_calls")).scalar()
    )
    trend = _fit_weekly_trend(history, weight).scalar()
    forecast = hourly_share * (trend["intercept"] + trend["slope"] * col("week"))

    return (
        spark.range(weeks * _HOURS_PER_WEEK, numPartitions=1)
        .toDF("hour")
        .withColumns(calendar_columns)
        .join(seasonality, "slot", "left")
        .join(hourly_counts, "hour", "left")
        .select(
            (
                timestamp_ntz_literal(start) + lit(timedelta(hours=1)) * col("hour")
            ).alias("hour_start"),
            coalesce("calls", lit(0)).alias("actual_calls"),
            greatest(forecast, lit(0.0)).alias("forecast_calls"),
        )
    )


def call_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of hourly forecasts alongside the actual call counts."""
    return forecast_calls(Sources.from_folder(spark, data_dir).calls)


def _fit_weekly_trend(history: DataFrame, weight: Column) -> DataFrame:
    """Fit weekly totals by weighted least squares and return one (intercept, slope) struct.

    Weeks with no calls count as 0. The partial first week of the call log is excluded unless it
    is the only week.
    """
    (first_week,) = history.agg(
        least(ceil(F.min("hour") / _HOURS_PER_WEEK), lit(-1))
    ).first()
    weekly_totals = (
        history.sparkSession.range(first_week, 0, numPartitions=1)
        .toDF("week")
        .join(
            history.groupBy("week").agg(F.sum("calls").alias("total")), "week", "left"
        )
        .fillna(0)
    )

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    week, total = col("week"), col("total")
    slope = (mean(week * total) - mean(week) * mean(total)) / (
        mean(week * week) - mean(week) ** 2
    )
    slope = when(count("*") >= _TREND_WEEKS, slope).otherwise(0.0)
    intercept = mean(total) - slope * mean(week)
    return weekly_totals.agg(struct(intercept.alias("intercept"), slope.alias("slope")))
