"""Imputation of the primary cooking fuel of unsurveyed customers from their sale records."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from ringback.config import LAST_QUARTER_START
from ringback.functions.dates import timestamp_ntz_literal
from ringback.functions.labels import choice, standard_country
from ringback.functions.phones import digits_only, has_min_digits
from ringback.functions.text import unwrap_list
from ringback.operators.joins import lookup_join, many_to_many_join, skew_join
from ringback.operators.ranking import latest_per_key
from ringback.sources.catalog import Sources
from ringback.sources.scratch import materialize, materialize_measured

log = logging.getLogger(__name__)

FUEL_QUESTIONS = (59, 70)

# Two feature hierarchies, each from coarse to fine: location, and product with channel.
_LOCATION_LEVELS = (
    ("country", "survey_region"),
    ("residence_level1",),
    ("residence_level1", "residence_level2", "residence_level3"),
)
_PRODUCT_LEVELS = (("product_name",), ("product_name", "survey_channel"))

# A sale's path lists the root group (all sales), followed by its groups in both hierarchies.
_LEVELS = ((), *_PRODUCT_LEVELS, *_LOCATION_LEVELS)

# Prior strength: a group needs this many labels to outweigh its parent group's distribution.
_PRIOR_LABELS = 30


def label_sales(
    sales: DataFrame, contacts: DataFrame, responses: DataFrame
) -> DataFrame:
    """Add ``known_fuel``, the latest fuel survey answer for the sale's phone number."""
    fuel_responses = responses.filter(col("survey_question_id").isin(*FUEL_QUESTIONS))
    phones = contacts.filter(has_min_digits(col("phone"))).select(
        col("id").alias("contact_id"), digits_only(col("phone")).alias("phone")
    )
    answers = latest_per_key(fuel_responses, ["contact_id"], ["id"]).join(
        phones, "contact_id"
    )
    fuel_by_phone = latest_per_key(answers, ["phone"], ["id"]).select(
        "phone", choice(unwrap_list(col("answer"))).alias("known_fuel")
    )
    keyed_sales = sales.withColumn("phone", digits_only(col("main_contact")))
    return lookup_join(
        keyed_sales, materialize(fuel_by_phone, "surveyed-fuels"), "phone", ["id"]
    )


def impute_fuels(
    labelled_sales: DataFrame, cutoff: datetime = LAST_QUARTER_START
) -> DataFrame:
    """Train on labelled sales before ``cutoff`` and predict the fuel for all other sales.

    The fuel distribution of a sale's village, shrunk towards those of its county and region, is
    combined with that of its product and channel as in naive Bayes. The model is a set of count
    tables applied through joins, so it scales to any number of villages and fuels.
    """
    is_training = col("known_fuel").isNotNull() & (
        col("created_at") < timestamp_ntz_literal(cutoff)
    )
    features = {
        name: choice(col(name))
        for level in (*_LOCATION_LEVELS, *_PRODUCT_LEVELS)
        for name in level
    }
    features["country"] = standard_country(col("country"))

    def hash_group_key(level: Sequence[str]) -> Column:
        fields = (features[name].alias(name) for name in level)
        return xxhash64(to_json(struct(lit(_LEVELS.index(level)), *fields)))

    sales = labelled_sales.select(
        col("id").alias("sale_id"),
        "known_fuel",
        when(is_training, col("known_fuel")).alias("label"),
        array(*(hash_group_key(level) for level in _LEVELS)).alias("path"),
    )
    sales = materialize(sales, "fuel-examples")
    training = sales.filter(col("label").isNotNull())
    to_predict = sales.filter(col("label").isNull())
    counts = training.select(explode("path").alias("group"), "label").groupBy(
        "group", "label"
    )
    counts = materialize(counts.count(), "fuel-counts")

    prefixes = array(*(F.slice("path", 1, depth + 1) for depth in range(len(_LEVELS))))
    path_prefixes = (
        to_predict.select("path").distinct().withColumn("stem", explode(prefixes))
    )
    path_prefixes = materialize(path_prefixes, "fuel-paths")
    gains = materialize(
        _compute_odds_gains(path_prefixes.select("stem").distinct(), counts),
        "fuel-gains",
    )
    best = F.max("best")
    path_predictions = (
        lookup_join(path_prefixes, gains, "stem", ["path"])
        .groupBy("path")
        .agg(
            best.label.alias("predicted_fuel"),
            (best.odds / F.sum("gain")).alias("chance"),
        )
    )
    # With a single fuel, floating-point error can push the probability slightly above 1.
    confidence = (
        when(col("chance") > 1, 1.0).otherwise(col("chance")).alias("confidence")
    )
    predictions = lookup_join(to_predict, path_predictions, "path", ["sale_id"])
    return predictions.select("sale_id", "known_fuel", "predicted_fuel", confidence)


def primary_fuel_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted fuel and its probability for every sale outside the training set."""
    sources = Sources.from_folder(spark, data_dir)
    predictions, metrics = materialize_measured(
        impute_fuels(label_sales(sources.sales(), sources.contacts, sources.responses)),
        "fuel-predictions",
        known=count("known_fuel"),
        accuracy=avg((col("predicted_fuel") == col("known_fuel")).cast("double")),
    )
    log.info(
        "Fuel predictions: accuracy %(accuracy)s on %(known)d known fuels", metrics
    )
    return predictions


def _compute_odds_gains(prefixes: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute how much the last group of each path prefix increases the odds of its fuels.

    A group only raises the odds of the fuels observed in it, so only those are scored. Returns
    the highest-scoring fuel (``best``) and the increase in total odds (``gain``).
    """
    candidates = many_to_many_join(
        prefixes.withColumn("group", element_at("stem", -1)),
        counts,
        ["group"],
        "stem",
        "label",
    )
    exploded = candidates.select(
        "stem", "label", posexplode("stem").alias("depth", "group")
    )
    exploded = materialize(exploded, "fuel-candidates")
    group_sizes = counts.groupBy("group").agg(F.sum("count").alias("labels"))
    with_sizes = lookup_join(exploded, group_sizes, "group", ["stem"])
    level_counts = struct("depth", coalesce("count", lit(0)).alias("count"), "labels")
    candidate_counts = (
        skew_join(
            with_sizes,
            counts,
            ["group", "label"],
            "left",
            ["stem"],
            key_source=exploded,
        )
        .groupBy("stem", "label")
        .agg(sort_array(collect_list(level_counts)).alias("tallies"))
    )
    odds = _unnormalized_odds(col("tallies"))
    parent_odds = _unnormalized_odds(F.slice("tallies", 1, size("tallies") - 1))
    return candidate_counts.groupBy("stem").agg(
        F.max(struct(odds.alias("odds"), "label")).alias("best"),
        F.sum(odds - coalesce(parent_odds, lit(0.0))).alias("gain"),
    )


def _unnormalized_odds(path_counts: Column) -> Column:
    """Compute a fuel's odds from its counts along a path, up to a factor common to all fuels."""
    prior = get(path_counts, 0)["count"] / get(path_counts, 0)["labels"]

    def score_hierarchy(levels: Sequence[Sequence[str]]) -> Column:
        score, weight = prior, lit(1 / _PRIOR_LABELS)
        for level_counts in (
            get(path_counts, _LEVELS.index(level)) for level in levels
        ):
            score += coalesce(weight * level_counts["count"], lit(0.0))
            weight *= 1 + level_counts["labels"] / _PRIOR_LABELS
        return score

    return score_hierarchy(_LOCATION_LEVELS) * score_hierarchy(_PRODUCT_LEVELS) / prior
