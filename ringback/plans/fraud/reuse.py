"""Detect duplicate serials, shared phones and resubmitted sale forms."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    upper,
    when,
)

from ringback.config import DEFAULT_RULES, Rules
from ringback.functions.dates import seconds_between
from ringback.functions.phones import digits_only, has_min_digits, phone_key
from ringback.functions.serials import base_serial, serial_key
from ringback.functions.text import empty_to_null, squeeze
from ringback.operators.ranking import first_per_key
from ringback.operators.sequences import (
    running_row_number,
    running_max,
    with_running_aggregates,
)
from ringback.sources.catalog import Sources


def customer_name() -> Column:
    """Return the uppercase customer name with normalized whitespace, or null if empty."""
    return empty_to_null(upper(squeeze(concat_ws(" ", "first_name", "last_name"))))


def find_duplicate_serials(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return base serials sold under two or more phones, each with its earliest sale."""
    sort_key = struct(col("created_at").isNull(), "created_at", "id")
    return (
        sales.withColumn("serial", serial_key(col("sn_mod"), rules))
        .filter(col("serial").isNotNull())
        .groupBy("serial")
        .agg(
            count("*").alias("sale_count"),
            count_distinct(phone_key(col("main_contact"))).alias("phone_count"),
            count_distinct("activator_id").alias("activator_count"),
            count_if("is_verified").alias("verified_count"),
            F.min(sort_key)["id"].alias("first_sale_id"),
        )
        .filter(col("phone_count") > 1)
    )


def find_shared_phones(sales: DataFrame, min_names: int = 3) -> DataFrame:
    """Return phones with at least ``min_names`` distinct customer names, and their top seller."""
    phone_sales = sales.filter(has_min_digits(col("main_contact"))).select(
        digits_only(col("main_contact")).alias("phone"),
        customer_name().alias("name"),
        "activator_id",
    )
    shared = (
        phone_sales.groupBy("phone")
        .agg(count("*").alias("sale_count"), count_distinct("name").alias("name_count"))
        .filter(col("name_count") >= min_names)
    )
    seller_counts = (
        phone_sales.dropna(subset="activator_id")
        .groupBy("phone", "activator_id")
        .count()
    )
    top_sellers = first_per_key(
        seller_counts, ["phone"], [desc("count"), asc("activator_id")]
    )
    return shared.join(top_sellers, "phone", "left").select(
        *shared.columns,
        col("activator_id").alias("top_activator_id"),
        (col("count") / col("sale_count")).alias("top_activator_share"),
    )


def find_resubmissions(
    sales: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find sales submitted within ``max_gap`` of the previous one with the same serial and phone.

    Each is linked to the first sale in its session. A session can span more than ``max_gap``.
    """
    forms = sales.filter(has_min_digits(col("main_contact"))).select(
        base_serial(col("sn_mod")).alias("serial"),
        digits_only(col("main_contact")).alias("phone"),
        col("submission_time").alias("sent_at"),
        "id",
    )
    forms = forms.filter((col("serial") != "") & col("sent_at").isNotNull())
    keys = ["serial", "phone"]
    sent_at = col("sent_at")

    prev_sent_at = running_max(sent_at).before()
    numbered = with_running_aggregates(
        forms,
        keys,
        ["sent_at", "id"],
        place=running_row_number(),
        previous=prev_sent_at,
    )
    is_resubmission = col("previous").isNotNull() & (
        sent_at - col("previous") <= lit(max_gap)
    )
    session_start = when(~is_resubmission, struct("place", "id", "sent_at"))
    sessions = with_running_aggregates(
        numbered, keys, ["place"], original=running_max(session_start)
    )
    return sessions.filter(is_resubmission).select(
        col("id").alias("sale_id"),
        col("original.id").alias("original_sale_id"),
        (col("place") - col("original.place")).alias("repeat_no"),
        seconds_between(col("original.sent_at"), sent_at).alias(
            "seconds_after_original"
        ),
    )


def duplicate_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report serials sold under multiple phones, which may indicate double counting or fraud."""
    return find_duplicate_serials(Sources.from_folder(spark, data_dir).sales())


def shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report phones shared by many customers, whose sales collapse into one detail row."""
    return find_shared_phones(Sources.from_folder(spark, data_dir).sales())


def resubmitted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sale forms resubmitted under a new id, each linked to its original sale."""
    return find_resubmissions(Sources.from_folder(spark, data_dir).sales())
