"""Exact and fuzzy matching of serial numbers captured on calls to registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    split,
    when,
)

from ringback.config import DEFAULT_RULES, Rules
from ringback.functions.phones import digits_only, phone_key
from ringback.functions.serials import base_serial, captured_serial
from ringback.operators.joins import lookup_join, skew_join
from ringback.operators.similarity import fuzzy_join
from ringback.plans.serials.validation import check_serials
from ringback.sources.catalog import Sources
from ringback.sources.scratch import materialize


def serial_holders(registrations: DataFrame) -> DataFrame:
    """Return the registration count and highest id per base ``serial`` and ``phone``."""
    return registrations.groupBy(
        base_serial(col("sn_mod")).alias("serial"),
        phone_key(col("main_contact")).alias("phone"),
    ).agg(count("*").alias("registrations"), F.max("id").alias("own_id"))


def find_owners(
    sheet: DataFrame, registrations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify each phone's captured serials as ``own``, ``other_customer`` or ``unregistered``."""
    tokens = split(captured_serial(col("sn_cc"), rules), " ")
    captured = (
        sheet.select(
            digits_only(col("phone")).alias("phone"), explode(tokens).alias("serial")
        )
        .filter(
            (length("serial") >= rules.min_serial_length) & col("serial").rlike("[0-9]")
        )
        .distinct()
    )
    owners = serial_holders(registrations)
    registered = owners.groupBy("serial").agg(
        F.sum("registrations").alias("registration_count"),
        F.max("own_id").alias("any_id"),
    )
    outcome = (
        when(col("own_id").isNotNull(), "own")
        .when(col("any_id").isNotNull(), "other_customer")
        .otherwise("unregistered")
    )
    return (
        lookup_join(captured, registered, "serial", ["phone"])
        .join(owners, ["serial", "phone"], "left")
        .select(
            "phone",
            "serial",
            coalesce("registration_count", lit(0)).alias("registration_count"),
            outcome.alias("outcome"),
            coalesce("own_id", "any_id").alias("survey_id"),
        )
    )


def suggest_serials(
    sheet: DataFrame, registrations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each valid but unregistered captured serial to all registered ones at edit distance 1.

    ``same_phone`` is true if a phone that reported the captured serial also registered the match.
    """
    owners = materialize(serial_holders(registrations), "serial-holders")
    registered = owners.groupBy("serial").agg(F.max("own_id").alias("survey_id"))
    registered = materialize(registered, "registered-serials")
    known_serials = registered.select(col("serial").alias("text"))

    captured = (
        check_serials(sheet, rules)
        .filter("valid_sn_cc")
        .select(col("sn_cc").alias("text"), phone_key(col("phone")).alias("phone"))
    )
    captured = materialize(captured.distinct(), "captured-serials")
    unmatched = (
        captured.select("text").distinct().join(known_serials, "text", "left_anti")
    )

    matches = fuzzy_join(unmatched, known_serials, max_edits=1).select(
        "text", col("match").alias("serial")
    )
    matches = materialize(matches.join(registered, "serial"), "near-serials")
    matches_by_phone = skew_join(captured, matches, ["text"], spread_by=["phone"])
    return (
        matches_by_phone.join(owners, ["serial", "phone"], "left")
        .groupBy(
            col("text").alias("captured_serial"),
            col("serial").alias("registered_serial"),
            "survey_id",
        )
        .agg((count("own_id") > 0).alias("same_phone"))
    )


def captured_serial_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serials captured on archived calls with their ownership and registration."""
    sources = Sources.from_folder(spark, data_dir)
    return find_owners(sources.archive, sources.registrations)


def serial_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest registered serials for unmatched ones with a likely single-character error."""
    sources = Sources.from_folder(spark, data_dir)
    return suggest_serials(sources.archive, sources.registrations)
