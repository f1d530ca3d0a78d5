"""K-means segmentation of surveyed households by cooking habits."""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_position,
    array_size,
    col,
    collect_list,
    concat,
    count,
    desc,
    greatest,
    lit,
    posexplode,
    sort_array,
    to_json,
    transform,
    when,
)

from ringback.functions.labels import choice
from ringback.functions.text import unwrap_list
from ringback.operators.joins import lookup_join, skew_join
from ringback.plans.surveys.tabulation import get_latest_responses
from ringback.sources.catalog import Sources
from ringback.sources.scratch import materialize, materialize_measured

# Main fuel, stove usage, cooking location, training received and payment method.
HABIT_QUESTIONS = (59, 61, 64, 66, 67)

# Initial centroids come from the best of several seeding rounds over the top-weighted patterns.
_SEEDING_ROUNDS = 50
_SEED_CANDIDATES = 200

# Stop when an iteration fails to reduce the cost to this fraction of its previous value.
_CONVERGENCE_RATIO = 0.998


def extract_household_habits(responses: DataFrame) -> DataFrame:
    """Return each contact's sorted ``habits``, with one ``<question>:<answer>`` per valid answer."""
    habit_responses = responses.filter(col("survey_question_id").isin(*HABIT_QUESTIONS))
    habit = concat(
        col("survey_question_id").cast("string"),
        lit(":"),
        choice(unwrap_list(col("answer"))),
    )
    # Deduplication leaves one answer per question, which bounds the collected list.
    habits = sort_array(collect_list(habit)).alias("habits")
    households = get_latest_responses(habit_responses).groupBy("contact_id").agg(habits)
    return households.filter(array_size("habits") > 0)


def segment_households(responses: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each contact a ``segment`` and compute the squared distance to its centroid.

    Many households give identical answers, so k-means runs on the distinct answer patterns,
    weighted by household count. Centroids are stored in a DataFrame with one row per answer, so
    the number of distinct answers is not limited.
    """
    households = materialize(extract_household_habits(responses), "households")
    patterns = households.groupBy("habits").agg(count("*").alias("weight"))
    assignments = _init_segments(materialize(patterns, "habit-patterns"), num_segments)
    prev_cost = inf
    while True:
        assigned_dist = col("distances")[col("segment")]
        min_dist = array_min("distances")
        scored, metrics = materialize_measured(
            _with_distances(assignments, num_segments),
            "segments",
            cost=F.sum(assigned_dist * col("weight")),
        )
        if not metrics["cost"] or metrics["cost"] > _CONVERGENCE_RATIO * prev_cost:
            break
        prev_cost = metrics["cost"]
        assignments = scored.select(
            "habits", "weight", _segment_for_distance(min_dist, col("distances"))
        )
    scored = scored.select("habits", "segment", assigned_dist.alias("squared_distance"))
    return lookup_join(households, scored, "habits", ["contact_id"]).select(
        "contact_id",
        array_size("habits").alias("answer_count"),
        "segment",
        "squared_distance",
    )


def household_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the surveyed households into five segments by cooking habits."""
    return segment_households(Sources.from_folder(spark, data_dir).responses)


def _init_segments(patterns: DataFrame, num_segments: int) -> DataFrame:
    """Sample seeds with k-means++ and set each pattern's initial ``segment`` to the nearest."""
    answer_count = col("weight") * F.size("habits")
    top_patterns = patterns.orderBy(desc(answer_count), "habits").take(_SEED_CANDIDATES)
    candidates = [set(row.habits) for row in top_patterns]
    rng = random.Random(0)

    def compute_costs(seeds: list[set[str]]) -> list[int]:
        min_dists = (
            min((len(habits ^ seed) for seed in seeds), default=1)
            for habits in candidates
        )
        return [row.weight * distance for row, distance in zip(top_patterns, min_dists)]

    def sample_seeds() -> list[set[str]]:
        seeds: list[set[str]] = []
        while len(seeds) < num_segments and any(weights := compute_costs(seeds)):
            seeds += rng.choices(candidates, weights)
        return seeds or [set()]

    seeds = min(
        (sample_seeds() for _ in range(_SEEDING_ROUNDS)),
        key=lambda seeds: sum(compute_costs(seeds)),
    )
    distances = transform(
        lit([sorted(seed) for seed in seeds]).cast("array<array<string>>"),
        lambda seed: F.size(seed) - 2 * F.size(array_intersect(seed, "habits")),
    )
    return patterns.select("*", _segment_for_distance(array_min(distances), distances))


def _segment_for_distance(distance: Column, distances: Column) -> Column:
    return (array_position(distances, distance) - 1).cast("int").alias("segment")


def _with_distances(patterns: DataFrame, num_segments: int) -> DataFrame:
    """Add each pattern's squared ``distances`` to all centroids, with null for empty segments.

    The squared distance from pattern x to centroid m is |x|^2 - 2 dot(x, m) + |m|^2, so every term
    can be computed with sums.
    """

    def sum_per_segment(value_fn: Callable[[int], Column]) -> Column:
        return array(*(F.sum(value_fn(segment)) for segment in range(num_segments)))

    def segment_weight(segment: int) -> Column:
        return when(col("segment") == segment, col("weight")).otherwise(0.0)

    exploded = patterns.select("*", posexplode("habits").alias("place", "habit"))
    centroids, metrics = materialize_measured(
        exploded.groupBy("habit").agg(
            sum_per_segment(segment_weight).alias("totals"),
            sum_per_segment(lambda i: when(col("place") == 0, segment_weight(i))).alias(
                "households"
            ),
        ),
        "segment-centres",
        sizes=to_json(sum_per_segment(lambda i: col("households")[i])),
        squares=to_json(sum_per_segment(lambda i: col("totals")[i] ** 2)),
    )

    def squared_distance(
        segment: int, size: float | None, sum_squares: float | None
    ) -> Column:
        if not size:
            return lit(None).cast("double")
        dot_product = F.sum(col("totals")[segment])
        return greatest(
            F.size("habits") - 2 * dot_product / size + sum_squares / size**2, lit(0.0)
        )

    distances = map(
        squared_distance,
        range(num_segments),
        *map(json.loads, (metrics["sizes"], metrics["squares"])),
    )
    return (
        skew_join(
            exploded, centroids.drop("households"), ["habit"], spread_by=["habits"]
        )
        .groupBy("habits", "weight", "segment")
        .agg(array(*distances).alias("distances"))
    )
