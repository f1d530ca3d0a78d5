"""Reports on the typed master call sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    asc,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    lag,
    lead,
    length,
    levenshtein,
    lit,
    rank,
    replace,
    split,
    try_divide,
    upper,
    when,
)

from ringback.config import DEFAULT_RULES, Rules
from ringback.functions.dates import month_start
from ringback.functions.labels import FULLY_VERIFIED, NON_ANSWERS, standard_country
from ringback.functions.text import fold
from ringback.operators.ranking import first_per_key
from ringback.operators.summaries import aggregate_grouping_sets, with_group_totals
from ringback.plans.warehouse.master import master_from
from ringback.sources.catalog import Sources


def compute_verification_rates(
    master: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute verified and confirmed-serial rates by country and sale month, with subtotals."""
    df = master.withColumns(
        {
            "country": standard_country(col("country"), rules),
            "sale_month": month_start(col("start_date")),
        }
    )
    counts = aggregate_grouping_sets(
        df,
        {
            "country_month": ["country", "sale_month"],
            "country": ["country"],
            "total": [],
        },
        row_count=count("*"),
        phones=count_distinct(when(col("phone") != "", col("phone"))),
        verified_rows=count_if(_is_verified()),
        confirmed_rows=count_if(col("sn_match") & col("valid_sn_cc")),
    )
    return counts.withColumns(
        {
            "verified_rate": try_divide("verified_rows", "row_count"),
            "confirmed_rate": try_divide("confirmed_rows", "row_count"),
        }
    )


def score_agents(master: DataFrame) -> DataFrame:
    """Compute each agent's monthly metrics, rank and month-over-month verification rate change."""
    monthly_stats = (
        master.withColumns(
            {
                "agent": fold(col("call_agent")),
                "call_month": month_start(col("call_max_date")),
            }
        )
        .filter((col("agent") != "") & col("call_month").isNotNull())
        .groupBy("agent", "call_month")
        .agg(
            count("*").alias("row_count"),
            count_if(_is_verified()).alias("verified_rows"),
            count_if("valid_sn_cc").alias("valid_serial_rows"),
        )
        .withColumn("verified_rate", col("verified_rows") / col("row_count"))
    )
    # Window partitions stay small: one row per agent and one row per month, respectively.
    month_window = Window.partitionBy("call_month").orderBy(desc("verified_rows"))
    agent_window = Window.partitionBy("agent").orderBy("call_month")
    worked_last_month = lag("call_month").over(agent_window) == add_months(
        "call_month", -1
    )
    change = col("verified_rate") - lag("verified_rate").over(agent_window)
    return monthly_stats.withColumns(
        {
            "month_rank": rank().over(month_window),
            "rate_change": when(worked_last_month, change),
        }
    )


def compute_fuel_mix(master: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count verified households by country and primary fuel, using each phone's latest answer."""
    verified = master.filter(_is_verified() & (col("phone") != "")).select(
        "phone",
        "call_max_date",
        fold(col("primary_fuel")).alias("fuel"),
        standard_country(col("country"), rules).alias("country"),
    )
    households = first_per_key(
        verified.filter(~col("fuel").isin(*NON_ANSWERS, "NAN")),
        ["phone"],
        [desc_nulls_last("call_max_date"), asc("fuel"), asc_nulls_last("country")],
    )
    counts = households.groupBy("country", "fuel").agg(count("*").alias("households"))
    return with_group_totals(
        counts, ["country"], ["fuel"], in_country=F.sum("households")
    ).select(*counts.columns, (col("households") / col("in_country")).alias("share"))


def explain_mismatches(master: DataFrame) -> DataFrame:
    """Compare captured and recorded serials and count each outcome per call sheet."""
    captured = col("sn_cc")
    recorded = upper("sn_mode")
    reason = (
        when((captured == "") & (recorded == ""), "both_empty")
        .when(captured == "", "not_captured")
        .when(recorded == "", "not_recorded")
        .when(col("sn_match"), "equal")
        .when(captured == recorded, "case_only")
        .when(replace(captured, lit(" ")) == recorded, "spacing")
        .when(array_contains(split(captured, " "), recorded), "among_several")
        .when((length(captured) >= 4) & recorded.endswith(captured), "ending_only")
        .when(levenshtein(captured, recorded, 1) == 1, "one_edit")
        .otherwise("different")
    )
    counts = master.groupBy("source_callsheet", reason.alias("reason")).agg(
        count("*").alias("row_count"), count_if("valid_sn_cc").alias("valid_rows")
    )
    sheet_total = F.sum("row_count").over(Window.partitionBy("source_callsheet"))
    return counts.withColumn("share", col("row_count") / sheet_total)


def build_status_periods(master: DataFrame) -> DataFrame:
    """Build each phone's status history as contiguous, non-overlapping periods (SCD Type 2)."""
    status = col("call_status")
    # Aggregate to one row per phone and day to bound the size of the window partitions below.
    daily_statuses = (
        master.filter(
            (col("phone") != "") & (status != "") & col("call_max_date").isNotNull()
        )
        .groupBy("phone", col("call_max_date").alias("day"))
        .agg(
            when(bool_or(_is_verified()), FULLY_VERIFIED)
            .otherwise(F.min(status))
            .alias("call_status")
        )
    )
    day_window = Window.partitionBy("phone").orderBy("day")
    periods = (
        daily_statuses.withColumn(
            "is_change", ~status.eqNullSafe(lag(status).over(day_window))
        )
        .withColumn("period", count_if("is_change").over(day_window))
        .groupBy("phone", "period", "call_status")
        .agg(F.min("day").alias("valid_from"), count("*").alias("days_seen"))
    )
    period_window = Window.partitionBy("phone").orderBy("period")
    return periods.select(
        "phone",
        "valid_from",
        lead("valid_from").over(period_window).alias("valid_to"),
        "call_status",
        lag(status).over(period_window).alias("previous_status"),
        "days_seen",
    )


def verification_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report verification and serial confirmation rates by country and sale month."""
    return compute_verification_rates(master_from(Sources.from_folder(spark, data_dir)))


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank call agents each month by verified customers."""
    return score_agents(master_from(Sources.from_folder(spark, data_dir)))


def fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the primary cooking fuels of verified households per country."""
    return compute_fuel_mix(master_from(Sources.from_folder(spark, data_dir)))


def serial_mismatch_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why serials captured on calls differ from the recorded ones, per call sheet."""
    return explain_mismatches(master_from(Sources.from_folder(spark, data_dir)))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each phone's verification status history, with validity periods."""
    return build_status_periods(master_from(Sources.from_folder(spark, data_dir)))


def _is_verified() -> Column:
    return col("call_status") == FULLY_VERIFIED
