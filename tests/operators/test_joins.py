"""Tests that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from ringback.operators.joins import (
    semi_join,
    lookup_join,
    many_to_many_join,
    skew_join,
)
from tests.support.frames import make_df, collect_sorted
from tests.support.sessions import get_max_partition_fraction, overriding

pytestmark = pytest.mark.usefixtures("no_broadcast")


@pytest.fixture
def left(spark):
    keys = ["hot"] * 120 + [None] * 90 + ["a", "b", "missing"] * 10
    return make_df(
        spark, "key string, left_id int", [(key, n % 200) for n, key in enumerate(keys)]
    )


@pytest.fixture
def right(spark):
    keys = ["hot"] * 3 + ["a"] * 40 + ["b", None, "unused"]
    return make_df(
        spark, "key string, right_id int", [(key, n) for n, key in enumerate(keys)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_unsalted_join(left, right, how):
    salted = skew_join(left, right, ["key"], how, ["left_id"])
    unsalted = left.join(right, "key", how)
    assert salted.columns == unsalted.columns
    assert collect_sorted(salted) == collect_sorted(unsalted)


def test_skew_join_is_correct_with_unrepresentative_key_source(left, right):
    salted = skew_join(left, right, ["key"], "left", ["left_id"], key_source=right)
    assert collect_sorted(salted) == collect_sorted(left.join(right, "key", "left"))


def test_many_to_many_join_emits_each_pair_once(left, right):
    for other in (right, left.toDF("key", "right_id")):
        salted = many_to_many_join(left, other, ["key"], "left_id", "right_id")
        assert collect_sorted(salted) == collect_sorted(left.join(other, "key"))


def test_semi_join_does_not_duplicate_rows_with_multiple_matches(left, right):
    assert semi_join(left, right, "key").count() == 140


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_distributes_hot_key_across_partitions(spark, hot_key):
    key = when(col("id") < 20_000, hot_key).otherwise(col("id"))
    skewed_df = spark.range(40_000).withColumn("key", key)
    dimension = spark.range(40_000).select(
        col("id").alias("key"), lit("x").alias("value")
    )
    with overriding(spark, "spark.sql.shuffle.partitions", "32"):
        assert (
            get_max_partition_fraction(skewed_df.join(dimension, "key", "left")) > 0.5
        )
        assert (
            get_max_partition_fraction(lookup_join(skewed_df, dimension, "key", ["id"]))
            < 0.15
        )


def test_lookup_join_salts_exact_duplicates_by_input_partition(spark):
    duplicates = spark.range(6_400, numPartitions=64).select(
        (col("id") * 0).alias("key")
    )
    dimension = spark.range(10).toDF("key")
    with overriding(spark, "spark.sql.shuffle.partitions", "32"):
        assert (
            get_max_partition_fraction(lookup_join(duplicates, dimension, "key")) < 0.25
        )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_many_to_many_join_distributes_high_fanout_key_across_partitions(
    spark, adaptive
):
    df = spark.range(40_000).select(greatest("id", lit(1_000)).alias("key"), "id")
    with overriding(spark, "spark.sql.adaptive.enabled", adaptive):
        pairs = many_to_many_join(df, df.toDF("key", "other"), ["key"], "id", "other")
        partition_sizes = [
            size for _, size in pairs.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 1_001**2 + 38_999
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)
