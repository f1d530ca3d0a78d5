"""Probabilistic record linkage of sales, survey contacts and archived calls to customers.

Implements the Fellegi-Sunter model ("A theory for record linkage", 1969), fitted without labels.
Each record pair has an agreement level per field. The u-probabilities (agreement by chance) are
estimated from random pairs, and the m-probabilities (agreement among true matches) are learned by
expectation maximization (EM). Spark counts the pairs per agreement pattern; only those counts, at
most 125, are collected to the driver for EM.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    md5,
    struct,
    when,
)

from ringback.models.comparison import (
    DIFFERENT,
    FIELDS,
    LEVELS,
    SAME,
    candidate_pairs,
    estimate_chance_agreement,
    customer_profiles,
    customer_records,
    profile_digest,
)
from ringback.operators.graphs import connected_components
from ringback.operators.joins import lookup_join
from ringback.operators.summaries import with_group_totals
from ringback.sources.catalog import Sources
from ringback.sources.scratch import materialize, materialize_with_count

log = logging.getLogger(__name__)

# A pair's agreement level per field, or None where either record is missing the field.
AgreementPattern = tuple[str | None, ...]
# The (field, level) entries of a pattern that are used for training.
Evidence = tuple[tuple[str, str], ...]
LevelProbabilities = Mapping[str, Mapping[str, float]]

_EM_ITERATIONS = 50


@dataclass(frozen=True)
class MatchModel:
    """Prior match odds and the likelihood ratio for each field and agreement level."""

    prior_odds: float
    factors: LevelProbabilities

    def probability(self) -> Column:
        """Return the match probability for pairs with one agreement-level column per field."""
        odds = lit(self.prior_odds)
        for field, factors in self.factors.items():
            cases = (
                when(col(field) == level, factor) for level, factor in factors.items()
            )
            odds *= coalesce(*cases, lit(1.0))
        return odds / (1 + odds)


def fit_model(
    pattern_counts: Mapping[AgreementPattern, int],
    u_probs: LevelProbabilities,
    num_profiles: int,
) -> MatchModel:
    """Fit the model to the candidate pair counts per agreement pattern.

    Blocking selects pairs that already agree on a field, which would bias a naive fit. Pairs that
    agree on one field therefore train only the other two, with a separate match rate per block.
    """
    m_probs = {field: dict.fromkeys(LEVELS, 0.05) | {SAME: 0.85} for field in FIELDS}
    blocks = [_count_agreeing_pairs(field, pattern_counts) for field in FIELDS]
    match_totals = [block.total() / 2 for block in blocks]
    for _ in range(_EM_ITERATIONS):
        factors = _compute_likelihood_ratios(m_probs, u_probs)
        expected = [
            _estimate_match_counts(*args, factors) for args in zip(blocks, match_totals)
        ]
        match_totals = [counts.total() for counts in expected]
        m_probs = _estimate_level_probabilities(sum(expected, Counter()))
    total_pairs = max(num_profiles * (num_profiles + 1) / 2, 1)
    return MatchModel(
        max(match_totals) / total_pairs, _compute_likelihood_ratios(m_probs, u_probs)
    )


def link_records(records: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Assign each record a ``customer_id``, linking pairs with probability >= ``threshold``.

    ``records`` is the output of :func:`customer_records`. In the result, ``customer_records`` is
    the cluster size and ``match_probability`` is the best candidate's score, null if there is none.
    """
    records = materialize(records, "customer-records")
    profiles, num_profiles = materialize_with_count(
        customer_profiles(records), "customer-profiles"
    )
    pairs = materialize(candidate_pairs(profiles), "candidate-pairs")

    pattern_counts = {
        tuple(row[:-1]): row[-1] for row in pairs.groupBy(*FIELDS).count().collect()
    }
    model = fit_model(
        pattern_counts, estimate_chance_agreement(profiles, num_profiles), num_profiles
    )
    log.info("Customer matching: %s", model)

    scored_pairs = pairs.select("a", "b", model.probability().alias("probability"))
    best_scores = (
        scored_pairs.select(explode(array("a", "b")).alias("node"), "probability")
        .groupBy("node")
        .agg(F.max("probability").alias("match_probability"))
    )
    best_scores = materialize(best_scores, "best-candidates")
    components = connected_components(
        best_scores.filter(col("match_probability") >= threshold).select("node"),
        scored_pairs.filter(col("probability") >= threshold),
    )

    # Wrapping the fields in a struct makes the join key null-safe.
    join_key = struct(*FIELDS).alias("fields")
    profile_matches = (
        best_scores.join(components, "node", "left")
        .join(profiles.select(col("profile").alias("node"), join_key), "node")
        .select("fields", "component", "match_probability")
    )
    keyed = records.select("source", "record_id", join_key)
    linked = lookup_join(
        keyed, materialize(profile_matches, "profile-groups"), "fields", ["record_id"]
    )
    return _assign_customer_ids(
        materialize(linked.select("*", "fields.*").drop("fields"), "customers")
    )


def customer_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale, contact and distinct archive row with its customer ID."""
    sources = Sources.from_folder(spark, data_dir)
    return link_records(
        customer_records(sources.sales(), sources.contacts, sources.archive)
    )


def _assign_customer_ids(linked: DataFrame) -> DataFrame:
    """Use the minimum profile digest of each ``component`` as its ID, and count its records."""
    # Identical records with too little evidence, such as only a first name, remain singletons.
    is_singleton = col("component").isNull()
    with_totals = with_group_totals(
        linked.withColumn(
            "alone", when(is_singleton, concat_ws(":", "source", "record_id"))
        ),
        ["component", "alone"],
        ["record_id"],
        least_digest=F.min(when(~is_singleton, profile_digest())),
        customer_records=F.count("*"),
    )
    customer_id = coalesce("least_digest", md5("alone")).alias("customer_id")
    return with_totals.select(
        "source",
        "record_id",
        *FIELDS,
        customer_id,
        "customer_records",
        "match_probability",
    )


def _count_agreeing_pairs(
    blocking_field: str, pattern_counts: Mapping[AgreementPattern, int]
) -> Counter[Evidence]:
    """Count pairs that agree exactly on ``blocking_field``, grouped by the other fields' levels."""
    pair_counts: Counter[Evidence] = Counter()
    for pattern, count in pattern_counts.items():
        levels = {field: level for field, level in zip(FIELDS, pattern) if level}
        if levels.pop(blocking_field, None) == SAME:
            pair_counts[tuple(levels.items())] += count
    return pair_counts


def _estimate_match_counts(
    pair_counts: Counter[Evidence], total_matches: float, factors: LevelProbabilities
) -> Counter[Evidence]:
    """E-step: compute the expected match count per evidence pattern, given ``total_matches``."""
    prior_odds = (total_matches + 1) / (pair_counts.total() - total_matches + 1)
    expected: Counter[Evidence] = Counter()
    for evidence, count in pair_counts.items():
        odds = prior_odds * math.prod(
            factors[field][level] for field, level in evidence
        )
        expected[evidence] = count * odds / (1 + odds)
    return expected


def _estimate_level_probabilities(
    match_counts: Counter[Evidence],
) -> LevelProbabilities:
    """M-step: estimate each level's probability among matches, smoothed to stay above zero."""
    level_counts = {field: Counter(dict.fromkeys(LEVELS, 0.01)) for field in FIELDS}
    for evidence, count in match_counts.items():
        for field, level in evidence:
            level_counts[field][level] += count
    return {
        field: {level: count / counts.total() for level, count in counts.items()}
        for field, counts in level_counts.items()
    }


def _compute_likelihood_ratios(
    m_probs: LevelProbabilities, u_probs: LevelProbabilities
) -> LevelProbabilities:
    """Compute m/u ratios, floored so that rare agreement levels never score below disagreement."""

    def ratio(field: str, level: str) -> float:
        return m_probs[field][level] / u_probs[field][level]

    return {
        field: {
            level: max(ratio(field, level), ratio(field, DIFFERENT)) for level in LEVELS
        }
        for field in FIELDS
    }
