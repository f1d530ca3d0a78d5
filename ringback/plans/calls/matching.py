"""Call-to-sale attribution and diagnostics for unmatched calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ringback.config import DEFAULT_RULES, Rules
from ringback.functions.dates import seconds_between
from ringback.functions.phones import (
    digits_only,
    has_min_digits,
    phone_key,
    subscriber_number,
)
from ringback.operators.joins import lookup_join, skew_join
from ringback.operators.sequences import as_of_join, running_row_number
from ringback.plans.calls.log import get_latest_calls
from ringback.sources.catalog import Sources, filter_sales, filter_after_cutoff
from ringback.sources.scratch import materialize


def explain_unmatched(
    calls: DataFrame, cases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return deduplicated calls since the cutoff whose raw phone matches no sale, with a reason.

    The first applicable reason is used: ``no_phone``; ``formatting`` if a sale has the same
    digits; ``other_type`` if a case of another type does; ``prefix`` if a sale has the same
    subscriber number; otherwise ``no_sale``. ``sale_id`` is the highest id matching that reason.
    """
    recent_calls = filter_after_cutoff(get_latest_calls(calls), rules).select(
        "id", "phone"
    )
    sale_phones = (
        filter_sales(cases, rules).select(col("main_contact").alias("phone")).distinct()
    )
    unmatched = skew_join(
        recent_calls, sale_phones, ["phone"], "left_anti", ["id"], key_source=calls
    )
    digits = digits_only(col("phone"))
    unmatched = materialize(
        unmatched.withColumns(
            {"digits": digits, "subscriber": subscriber_number(digits)}
        ),
        "unmatched-calls",
    )

    is_sale = col("verification_type").eqNullSafe(rules.verification_type)
    digits_lookup = (
        cases.filter(has_min_digits(col("main_contact")))
        .groupBy(digits_only(col("main_contact")).alias("digits"))
        .agg(
            F.max(when(is_sale, col("id"))).alias("formatting"),
            F.max(when(~is_sale, col("id"))).alias("other_type"),
        )
    )
    subscriber_lookup = digits_lookup.groupBy(
        subscriber_number(col("digits")).alias("subscriber")
    ).agg(F.max("formatting").alias("prefix"))
    enriched = lookup_join(unmatched, digits_lookup, "digits", ["id"])
    enriched = lookup_join(
        enriched, subscriber_lookup, "subscriber", ["id"], key_source=unmatched
    )

    reason_cols = ("formatting", "other_type", "prefix")
    reason = coalesce(
        when(col("digits") == "", "no_phone"),
        *(when(col(name).isNotNull(), name) for name in reason_cols),
        lit("no_sale"),
    )
    return enriched.select(
        col("id").alias("call_id"),
        "phone",
        reason.alias("reason"),
        coalesce(*reason_cols).alias("sale_id"),
    )


def attribute_calls(calls: DataFrame, sales: DataFrame) -> DataFrame:
    """Attribute each deduplicated call to its normalized phone's latest sale as of the call time.

    ``sale_id`` and ``seconds_after_sale`` are null for a call with no preceding sale. ``turn``
    is a sequence number that increments by one between consecutive calls for the same sale.
    """
    call_events = get_latest_calls(calls).select(
        col("id").alias("call_id"), phone_key(col("phone")).alias("phone"), "created_at"
    )
    sale_events = sales.select(
        phone_key(col("main_contact")).alias("phone"), "created_at", "id"
    )
    attributed = as_of_join(
        call_events,
        sale_events,
        "phone",
        "created_at",
        "call_id",
        "sale",
        turn=running_row_number(),
    )
    return attributed.select(
        "call_id",
        "turn",
        col("sale.id").alias("sale_id"),
        seconds_between(col("sale.created_at"), col("created_at")).alias(
            "seconds_after_sale"
        ),
    )


def number_attempts(attributed: DataFrame) -> DataFrame:
    """Add ``attempt_no``, the 1-based sequence number of each attributed call within its sale."""
    attributed = materialize(attributed, "attributed-calls")
    first_attempts = attributed.groupBy("sale_id").agg(
        F.min("turn").alias("first_turn")
    )
    return (
        lookup_join(attributed, first_attempts, "sale_id", ["call_id"])
        .withColumn("attempt_no", col("turn") - col("first_turn") + 1)
        .select(*attributed.drop("turn").columns, "attempt_no")
    )


def reconcile_attempts(calls: DataFrame, sales: DataFrame) -> DataFrame:
    """Return sales whose attempt count or verification status disagrees with the call log.

    ``finding`` is ``verified_without_call`` if applicable, else ``overstated`` or ``understated``.
    A null count is treated as 0, consistent with the master call sheet.
    """
    call_counts = attribute_calls(calls, sales).groupBy("sale_id").count()
    recorded_count = coalesce("call_attempts", lit(0))
    logged_count = col("logged_calls")
    finding = (
        when(col("is_verified") & (logged_count == 0), "verified_without_call")
        .when(recorded_count > logged_count, "overstated")
        .when(recorded_count < logged_count, "understated")
    )
    return (
        sales.select(
            col("id").alias("sale_id"), "cx_agent", "is_verified", "call_attempts"
        )
        .join(call_counts, "sale_id", "left")
        .withColumn("logged_calls", coalesce("count", lit(0)))
        .select(
            "sale_id",
            "cx_agent",
            "call_attempts",
            "logged_calls",
            finding.alias("finding"),
        )
        .filter(col("finding").isNotNull())
    )


def unmatched_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls that a refresh drops as unmatched, each with its most likely sale."""
    sources = Sources.from_folder(spark, data_dir)
    return explain_unmatched(sources.calls, sources.cases)


def call_sale_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call with its attributed sale and its attempt number for that sale."""
    sources = Sources.from_folder(spark, data_dir)
    return number_attempts(attribute_calls(sources.calls, sources.sales()))


def call_attempt_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales verified without a call, or whose attempt count differs from the call log."""
    sources = Sources.from_folder(spark, data_dir)
    return reconcile_attempts(sources.calls, sources.sales())
