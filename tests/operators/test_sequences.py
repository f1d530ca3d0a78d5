"""Tests of partitioned running aggregates against row-by-row reference implementations."""

import random
from time import monotonic

import pytest
from pyspark.sql.functions import col, count, lit

from ringback.operators.sequences import (
    as_of_join,
    running_row_number,
    running_max,
    running_sum,
    with_running_aggregates,
)
from ringback.operators.summaries import (
    cumulative_counts,
    exact_percentile,
    aggregate_grouping_sets,
)
from tests.support.frames import make_df, sort_rows, collect_sorted
from tests.support.sessions import get_max_partition_fraction, overriding


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_python_reference(spark, keys, descending):
    rng = random.Random(1)
    key_pool = ["hot"] * 200 + [None] * 50 + [f"rare{n}" for n in range(150)]
    rows = [
        (rng.choice(key_pool), n, rng.choice([None, *range(-3, 50)]))
        for n in range(600)
    ]

    expected, values_by_key = [], {}
    for key, index, value in reversed(rows) if descending else rows:
        values = values_by_key.setdefault(key if keys else None, [])
        prior_max = max((x for x in values if x is not None), default=None)
        values.append(value)
        non_null = [x for x in values if x is not None]
        expected.append(
            (
                key,
                index,
                value,
                len(values),
                sum(non_null) if non_null else None,
                prior_max,
            )
        )

    result = with_running_aggregates(
        make_df(spark, "key string, place int, value int", rows),
        keys,
        ["place"],
        descending,
        position=running_row_number(),
        total=running_sum(col("value")),
        earlier=running_max(col("value")).before(),
    )
    assert collect_sorted(result) == sort_rows(expected)


def test_hot_key_with_tied_timestamps_is_distributed_across_partitions(spark):
    df = spark.range(20_000).withColumns({"key": lit("hot"), "time": lit(0)})
    numbered = with_running_aggregates(
        df, ["key"], ["time", "id"], position=running_row_number()
    )
    assert (
        get_max_partition_fraction(numbered.filter(col("position") == col("id") + 1))
        < 0.35
    )
    assert numbered.filter(col("position") != col("id") + 1).isEmpty()


def test_running_aggregates_plan_quickly_with_1000_partitions(spark):
    with overriding(spark, "spark.sql.shuffle.partitions", "1000"):
        numbered = with_running_aggregates(
            spark.range(10), [], ["id"], position=running_row_number()
        )
        start_time = monotonic()
        numbered.explain()
    assert monotonic() - start_time < 10


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_search(spark, forward):
    rng = random.Random(2)
    rows, events = (
        [
            (rng.choice(["hot", "hot", "b", None]), rng.choice([None, *range(30)]), n)
            for n in ids
        ]
        for ids in (range(200), range(1000, 1060))
    )

    def find_nearest_event(key, time):
        candidates = [
            (t, n) for k, t, n in events if None not in (k, t, time) and k == key
        ]
        if forward:
            return min(
                (event for event in candidates if event[0] >= time), default=None
            )
        return max((event for event in candidates if event[0] <= time), default=None)

    joined = as_of_join(
        make_df(spark, "key string, time int, row_id int", rows),
        make_df(spark, "key string, time int, event_id int", events),
        "key",
        "time",
        "row_id",
        "event",
        forward,
    )
    assert collect_sorted(joined, "row_id", "event") == [
        (n, find_nearest_event(key, time)) for key, time, n in rows
    ]


def test_percentiles_are_exact_and_ignore_nulls(spark):
    rows = [("a", n) for n in range(1, 11)] + [(None, 5)] * 9
    rows += [(None, 6), ("a", None), ("b", None)]
    counts = cumulative_counts(
        make_df(spark, "key string, value int", rows), ["key"], "value"
    )
    percentiles = counts.groupBy("key").agg(
        *(exact_percentile("value", p) for p in (50, 90, 91))
    )
    assert collect_sorted(percentiles) == [
        (None, 5, 5, 6),
        ("a", 5, 9, 10),
        ("b", None, None, None),
    ]


def test_grouping_sets_distinguish_null_values_from_subtotals(spark):
    df = make_df(spark, "a string, b string", [("x", None), ("x", "y")])
    grouping_sets = {"both": ["a", "b"], "a": ["a"], "total": []}
    assert collect_sorted(aggregate_grouping_sets(df, grouping_sets, n=count("*"))) == [
        ("a", "x", None, 2),
        ("both", "x", None, 1),
        ("both", "x", "y", 1),
        ("total", None, None, 2),
    ]
    assert collect_sorted(
        aggregate_grouping_sets(df.limit(0), grouping_sets, n=count("*"))
    ) == [("total", None, None, 0)]
