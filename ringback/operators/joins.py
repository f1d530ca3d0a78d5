"""Skew-tolerant equi-joins for hot keys, such as a placeholder phone number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
)

from ringback.operators.partitioning import fits_broadcast, get_shuffle_partitions

# Salted keys are hash-partitioned. Splits much smaller than a partition keep collisions harmless.
_SPLITS_PER_TASK = 4
# One key may produce nearly all the join output, so its grid cells alone must balance the tasks.
_SPLITS_PER_GRID_TASK = 16


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, distributing the left rows of each hot key across tasks.

    No shuffle is needed if the right side is within the broadcast threshold. Otherwise each hot
    key, including null, is salted in proportion to its share of the left rows, and its right rows
    are replicated once per salt. Adaptive query execution (AQE) is not enough, because its skew
    handling does not apply when a side was just aggregated on the join key.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: Left columns that vary within a key, hashed to choose the salt. Rows with
            equal values are still distributed by their source partition.
        key_source: A cheaper DataFrame with a key distribution similar to that of ``left``. It
            only affects salting and cannot change the result.
    """
    keys = list(keys)
    if fits_broadcast(right):
        return left.join(right, keys, how)

    salt_counts = _compute_salt_counts(left if key_source is None else key_source, keys)
    left, right = _salt(left, right, keys, salt_counts, spread_by, "_salt")
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner-join two DataFrames whose keys may be skewed on either or both sides.

    Each key gets a salt grid sized in proportion to its output row count. Each left row is assigned
    to one grid row and each right row to one grid column, based on their IDs.
    """
    keys = list(keys)
    if fits_broadcast(right):
        return left.join(right, keys)

    grids = _compute_salt_grids(left, right, keys)
    row_salts, col_salts = (
        grids.select("_key", dim).toDF("_key", "_salts") for dim in ("m", "n")
    )
    left, right = _salt(left, right, keys, row_salts, [left_id], "_row")
    right, left = _salt(right, left, keys, col_salts, [right_id], "_column")
    # The join can fan out heavily, so fix the partition count to stop AQE from coalescing.
    salted_keys = [*keys, "_row", "_column"]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    joined = left.repartition(num_partitions, *salted_keys).join(
        right.repartition(num_partitions, *salted_keys), salted_keys
    )
    return joined.drop("_row", "_column")


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: Sequence[str] = (),
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join a dimension table with one row per key; its columns are null for unmatched rows."""
    return skew_join(df, dimension, [key], "left", spread_by, key_source)


def semi_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows of ``left`` whose key occurs in ``right``."""
    return skew_join(left, right.select(key).distinct(), [key], "left_semi", spread_by)


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    keys: Sequence[str],
    salt_counts: DataFrame,
    spread_by: Sequence[str],
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each ``skewed_df`` row, and replicate the other side once per salt."""

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_counts = df.join(
            broadcast(salt_counts), struct(*keys) == col("_key"), "left"
        )
        return with_counts.withColumn(salt_column, salt).drop("_key", "_salts")

    num_salts = coalesce("_salts", lit(1))
    # Salts must be deterministic: a retried task has to send every row to the same partition.
    hashed_salt = pmod(xxhash64(spark_partition_id(), *spread_by), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return with_salt(skewed_df, hashed_salt), with_salt(replicated_df, all_salts)


def _compute_salt_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the salt count for each hot key, meaning a key whose rows exceed one split.

    There are fewer hot keys than splits, which bounds the broadcast size.
    """
    num_splits = _SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    total_rows = counts.agg(F.sum("_rows")).scalar()
    num_salts = ceil(col("_rows") * num_splits / total_rows)
    return counts.filter(num_salts > 1).select(
        struct(*keys).alias("_key"), num_salts.alias("_salts")
    )


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return an ``m`` by ``n`` salt grid for each key whose join output exceeds one split.

    There are fewer such keys than splits, which bounds the broadcast size.
    """
    num_splits = _SPLITS_PER_GRID_TASK * get_shuffle_partitions(left.sparkSession)
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    counts = tagged_keys.groupBy(*keys).agg(
        count_if("_left").alias("_lefts"), count_if(~col("_left")).alias("_rights")
    )
    left_count = greatest("_lefts", lit(1))
    right_count = greatest("_rights", lit(1))
    # Decimal sums are order-independent, which guarantees that both sides get the same grids.
    pair_count = left_count.cast("decimal(18)") * right_count.cast("decimal(18)")
    total_pairs = counts.agg(F.sum(pair_count)).scalar()
    num_cells = ceil(pair_count.cast("double") * num_splits / total_pairs)
    hot_keys = counts.withColumn("_cells", num_cells).filter(col("_cells") > 1)
    m = least(ceil(sqrt(col("_cells") * (left_count / right_count))), "_cells")
    return hot_keys.select(
        struct(*keys).alias("_key"), m.alias("m"), ceil(col("_cells") / m).alias("n")
    )
