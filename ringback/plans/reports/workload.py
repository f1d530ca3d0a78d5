"""Call centre workload reports: wait times, daily backlog and the callback queue."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    greatest,
    lead,
    lit,
    lower,
    sequence,
    when,
)

from ringback.functions.dates import month_start, seconds_between
from ringback.functions.phones import phone_key
from ringback.operators.columns import union_by_name
from ringback.operators.ranking import top_n_per_key
from ringback.operators.sequences import as_of_join
from ringback.operators.summaries import cumulative_counts, exact_percentile
from ringback.plans.calls.log import select_dials
from ringback.plans.warehouse.detail import DetailLayout, build_detail
from ringback.sources.catalog import Sources

_PROMPT_SECONDS = int(timedelta(hours=48).total_seconds())


def compute_wait_percentiles(sales: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile time to first call by region and sale month."""
    dated_sales = sales.filter(col("created_at").isNotNull()).select(
        "id",
        "survey_region",
        "created_at",
        phone_key(col("main_contact")).alias("phone"),
    )
    sales_with_first_call = as_of_join(
        dated_sales,
        select_dials(calls).drop("id"),
        "phone",
        "created_at",
        "id",
        into="call",
        forward=True,
    )
    wait_times = sales_with_first_call.select(
        "survey_region",
        month_start(col("created_at")).alias("sale_month"),
        seconds_between(col("created_at"), col("call.created_at")).alias("wait"),
    )
    group_cols = ["survey_region", "sale_month"]
    on_time_count = when(col("wait") <= _PROMPT_SECONDS, col("frequency")).otherwise(0)
    return (
        cumulative_counts(wait_times, group_cols, "wait")
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("sale_count"),
            F.max("measured").alias("called_count"),
            F.sum(on_time_count).alias("within_48h"),
            exact_percentile("wait", 50).alias("median_seconds"),
            exact_percentile("wait", 90).alias("p90_seconds"),
        )
    )


def compute_daily_backlog(sales: DataFrame) -> DataFrame:
    """Count opened, closed and still-open sales by region and day, including inactive days."""
    dated_sales = sales.filter(col("created_at").isNotNull())
    open_events = dated_sales.select(
        "survey_region",
        col("created_at").cast("date").alias("day"),
        lit(1).alias("opened"),
    )
    close_events = dated_sales.filter(col("status") == "closed").select(
        "survey_region",
        greatest("created_at", "last_call_time").cast("date").alias("day"),
        lit(1).alias("closed"),
    )
    daily_counts = (
        union_by_name([open_events, close_events])
        .groupBy("survey_region", "day")
        .agg(count("opened").alias("opened"), count("closed").alias("closed"))
    )

    # Each window partition has at most one row per day. Rows are forward-filled over inactive days.
    window = Window.partitionBy("survey_region").orderBy("day")
    date_ranges = daily_counts.withColumns(
        {
            "open_at_end": F.sum(col("opened") - col("closed")).over(window),
            "until": coalesce(date_sub(lead("day").over(window), 1), "day"),
        }
    )
    has_events = col("backlog_date") == col("day")
    return date_ranges.withColumn(
        "backlog_date", explode(sequence("day", "until"))
    ).select(
        "survey_region",
        "backlog_date",
        *(
            when(has_events, col(name)).otherwise(0).alias(name)
            for name in ("opened", "closed")
        ),
        "open_at_end",
    )


def build_callback_queue(detail: DataFrame, queue_size: int = 100) -> DataFrame:
    """Return the next unverified customers to call for each country and language.

    Customers are ranked by high priority, then fewest attempts, then longest time since a call.
    """
    pending = detail.filter(
        (col("phone") != "")
        & ~col("is_verified").eqNullSafe("True")
        & ~col("status").eqNullSafe("closed")
    ).select(
        "country",
        col("preferred_language_to_be_called").alias("call_language"),
        "phone",
        coalesce(col("call_attempts").cast("bigint"), lit(0)).alias("attempts"),
        lower("priority").eqNullSafe("high").alias("is_urgent"),
        "last_call_time",
    )
    order_by = [desc("is_urgent"), asc("attempts"), asc("last_call_time"), asc("phone")]
    queues = top_n_per_key(
        pending, ["country", "call_language"], order_by, queue_size, "queue_no"
    )
    return queues.select("country", "call_language", "queue_no", "phone", "attempts")


def time_to_first_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait time to the first verification call by region and month."""
    sources = Sources.from_folder(spark, data_dir)
    return compute_wait_percentiles(sources.sales(), sources.calls)


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day count of sales awaiting verification in each region."""
    return compute_daily_backlog(Sources.from_folder(spark, data_dir).sales())


def callback_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next 100 unverified customers to call for each country and language."""
    sources = Sources.from_folder(spark, data_dir)
    return build_callback_queue(
        build_detail(sources, DetailLayout(questions=(), items=()))
    )
