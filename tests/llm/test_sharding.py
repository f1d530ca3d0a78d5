"""Tests that shuffling is a deterministic permutation and shards are balanced and contiguous."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ringback.llm.numbering import sort_globally
from ringback.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpora import documents, make_edge_case_rows, to_multiset
from tests.support.sessions import get_max_partition_fraction, overriding

ROWS = [(n, f"text {n}") for n in range(200)] + make_edge_case_rows()


def collect_shard_assignments(corpus_df, n_shards, seed=0):
    assigned_df = assign_shards(corpus_df, n_shards, seed)
    return to_multiset(assigned_df.select("doc_id", "text", "shard", "slot").collect())


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(spark, size, seed=size)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.position(col("id"))
    )
    rows = permuted_df.withColumn("back", permutation.number(col("position"))).collect()
    assert sorted(row.position for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutation_decorrelates_order_for_trillions_of_rows(spark):
    size = 3 * 10**12 + 7
    position = FeistelPermutation(spark, size).position(col("id"))
    permuted_df = spark.range(size - 5000, size).withColumn("position", position)
    assert abs(permuted_df.corr("id", "position")) < 0.05
    assert 0.99 * size < permuted_df.agg(F.max("position")).first()[0] < size


def test_assigns_all_rows_to_contiguous_slots_deterministically(spark):
    with overriding(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assignments = collect_shard_assignments(documents(spark, ROWS), 16)
    assert to_multiset(row[:2] for row in assignments.elements()) == to_multiset(ROWS)
    assert sorted(16 * slot + shard for _, _, shard, slot in assignments) == list(
        range(len(ROWS))
    )
    assert (
        collect_shard_assignments(documents(spark, ROWS[::-1]).repartition(3), 16)
        == assignments
    )
    assert collect_shard_assignments(documents(spark, ROWS), 16, seed=1) != assignments


def test_global_sort_avoids_skew_on_identical_keys(spark):
    df = spark.range(0, 8000, 1, 8).select(lit(1).alias("doc_id"))
    assert get_max_partition_fraction(sort_globally(df, [col("doc_id")])) < 0.3


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(documents(spark, ROWS, extra=()), 3), f"{tmp_path}/out")
    slots = defaultdict(list)
    for file in sorted(tmp_path.glob("out/*/*.parquet")):
        slots[file.parent.name] += pq.ParquetFile(file).read()["slot"].to_pylist()
    assert list(slots.values()) == [list(range(71))] * 3


def test_handles_empty_input(spark):
    assert not collect_shard_assignments(documents(spark, []), 16)
