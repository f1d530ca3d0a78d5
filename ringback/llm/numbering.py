"""Global row numbers and cumulative offsets, without shuffling to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from ringback.llm.steps import store

# monotonically_increasing_id stores the row index in this many low bits, the partition id above.
_ROW_BITS = 33


def sort_globally(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort globally, nulls last. Ties are broken by source partition to split skewed keys."""
    sort_keys = [f"key_{i}" for i in range(len(order_by))]
    with_keys = df.select(
        struct("*").alias("row"),
        spark_partition_id().alias("origin"),
        *(column.alias(key) for column, key in zip(order_by, sort_keys)),
    )
    return with_keys.orderBy(*map(asc_nulls_last, sort_keys), "origin").select("row.*")


def add_row_numbers(df: DataFrame, order_by: Sequence[Column]) -> tuple[DataFrame, int]:
    """Return each ``row`` struct with its zero-based ``number`` in sort order, and the row count."""
    sorted_rows = sort_globally(df, order_by).select(
        struct("*").alias("row"), monotonically_increasing_id().alias("place")
    )
    sorted_rows = store(sorted_rows, "sorted-rows")
    offset, row_count = compute_partition_offsets(
        sorted_rows, shiftright("place", _ROW_BITS), lit(1)
    )
    row_number = offset + col("place") % (1 << _ROW_BITS)
    return sorted_rows.select("row", row_number.alias("number")), row_count


def compute_partition_offsets(
    df: DataFrame, partition_id: Column, weight: Column
) -> tuple[Column, int]:
    """Return a column with the summed weight of all preceding partitions, and the total weight.

    ``partition_id`` must be materialized. One sum per partition is collected to the driver.
    """
    weights = dict(df.groupBy(partition_id).agg(F.sum(weight)).collect())
    ordered_weights = (weights.get(i, 0) for i in range(max(weights, default=0) + 1))
    *offsets, total = accumulate(ordered_weights, initial=0)
    offset_array = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return offset_array[partition_id.cast("int")], total
