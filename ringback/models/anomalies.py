"""Anomaly scores for field sellers, used to prioritize fraud checks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asin,
    col,
    count,
    count_if,
    element_at,
    exists,
    greatest,
    hour,
    lit,
    map_values,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from ringback.functions.dates import time_bucket
from ringback.functions.labels import is_denial
from ringback.functions.phones import SUBSCRIBER_DIGITS, phone_key
from ringback.functions.serials import serial_key
from ringback.functions.text import clean_cell
from ringback.operators.joins import lookup_join
from ringback.operators.sequences import running_row_number, with_running_aggregates
from ringback.plans.checklists.items import with_checklist
from ringback.plans.fraud.audit import reconcile_registrations
from ringback.plans.fraud.reuse import customer_name
from ringback.sources.catalog import Sources
from ringback.sources.scratch import materialize

SIGNALS = (
    "shared_phone",
    "reused_serial",
    "denied",
    "corrected",
    "misregistered",
    "sent_at_night",
    "sent_in_burst",
)

_WORKING_HOURS = (6, 21)
_BURST_WINDOW = timedelta(minutes=5)

# Smoothing pseudo-count: add this many sales at the overall rate to each seller.
_PRIOR_SALES = 5

# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


def flag_sales(sales: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return each sale's seller and one flag per signal, null where it cannot be evaluated."""
    submitted_at = col("submission_time")
    has_failed_item = exists(
        map_values("checklist"), lambda item: item["verified"] == "False"
    )
    burst_key = struct(
        "activator_id", time_bucket(submitted_at, _BURST_WINDOW).alias("period")
    )
    features = with_checklist(sales).select(
        col("id").alias("sale_id"),
        "activator_id",
        customer_name().alias("name"),
        phone_key(col("main_contact"), SUBSCRIBER_DIGITS).alias("phone"),
        serial_key(col("sn_mod")).alias("serial"),
        when(submitted_at.isNotNull(), burst_key).alias("slot"),
        is_denial(col("recent_disposition")).alias("denied"),
        has_failed_item.alias("corrected"),
        (~hour(submitted_at).between(*_WORKING_HOURS)).alias("sent_at_night"),
    )
    features = materialize(features, "sale-forms")

    flagged = features
    for signal, key, value_column in (
        ("shared_phone", "phone", "name"),
        ("reused_serial", "serial", "phone"),
        ("sent_in_burst", "slot", "name"),
    ):
        key_flags = features.groupBy(key).agg(
            (F.min(value_column) != F.max(value_column)).alias(signal)
        )
        flagged = lookup_join(flagged, key_flags, key, ["sale_id"], key_source=features)

    outcomes = reconcile_registrations(sales, registrations).select(
        "sale_id", (col("outcome") != "agrees").alias("misregistered")
    )
    return flagged.join(outcomes, "sale_id").select("sale_id", "activator_id", *SIGNALS)


def score_sellers(flags: DataFrame) -> DataFrame:
    """Compute each seller's signal rates, ``anomaly_score``, main signal and rank.

    Each rate is converted to a z-score against the overall rate, so that a few chance flags carry
    little weight. Standard errors are inflated for overdispersion between sellers (Spiegelhalter,
    "Funnel plots for comparing institutional performance", 2005). The score is the L2 norm of the
    excess z-scores; rates below the baseline do not contribute.
    """
    sellers = (
        flags.filter(clean_cell(col("activator_id")) != "")
        .groupBy("activator_id")
        .agg(
            count("*").alias("sale_count"),
            *(
                struct(count_if(name).alias("hits"), count(name).alias("judged")).alias(
                    name
                )
                for name in SIGNALS
            ),
        )
    )
    sellers = materialize(sellers, "seller-signals")

    base_rates = sellers.agg(
        *(
            try_divide(F.sum(f"{name}.hits"), F.sum(f"{name}.judged"))
            for name in SIGNALS
        )
    ).first()
    z_scores = [
        _z_score(name, base_rate or 0.0) for name, base_rate in zip(SIGNALS, base_rates)
    ]
    quartiles = sellers.agg(
        *(percentile_approx(z, [0.25, 0.5, 0.75]) for z in z_scores)
    )
    excesses = list(map(_excess_over_median, z_scores, quartiles.first()))

    main_signal_index = array_position(array(*excesses), greatest(*excesses)).cast(
        "int"
    )
    score = sqrt(sum(excess**2 for excess in excesses))
    scored = sellers.select(
        "activator_id",
        "sale_count",
        *(_rate(name).alias(f"{name}_rate") for name in SIGNALS),
        score.alias("anomaly_score"),
        when(score > 0, element_at(lit(list(SIGNALS)), main_signal_index)).alias(
            "main_signal"
        ),
    )
    order_by = ["anomaly_score", "activator_id"]
    return with_running_aggregates(
        scored, [], order_by, descending=True, check_rank=running_row_number()
    )


def activator_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all field sellers by how anomalous their sales are relative to other sellers."""
    sources = Sources.from_folder(spark, data_dir)
    return score_sellers(flag_sales(sources.sales(), sources.registrations))


def _rate(signal: str) -> Column:
    return try_divide(f"{signal}.hits", f"{signal}.judged")


def _z_score(signal: str, base_rate: float) -> Column:
    """Return the z-score on the arcsine scale, where standard error depends only on sample size."""
    sample_size = col(signal)["judged"] + _PRIOR_SALES
    smoothed_rate = (col(signal)["hits"] + _PRIOR_SALES * base_rate) / sample_size
    return (
        2
        * sqrt(sample_size)
        * (asin(sqrt(smoothed_rate)) - math.asin(math.sqrt(base_rate)))
    )


def _excess_over_median(deviation: Column, quartiles: Sequence[float] | None) -> Column:
    """Return a z-score's excess over max(median, 0), scaled for overdispersion and floored at 0."""
    q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
    dispersion = max((q3 - q1) / _NORMAL_IQR, 1.0)
    return greatest((deviation - max(median, 0.0)) / dispersion, lit(0.0))
