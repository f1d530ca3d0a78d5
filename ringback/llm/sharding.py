"""Deterministic shuffling into evenly sized shards using a Feistel permutation.

A row's shard and slot are computed directly from its global row number, and the mapping is
invertible, so a data loader can resume at any slot without an index.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ringback.llm.corpus import document_id, text_hash
from ringback.llm.numbering import add_row_numbers

_FEISTEL_ROUNDS = 6


class FeistelPermutation:
    """A pseudo-random bijection on the integers 0 to ``size`` - 1, built from column expressions.

    A Feistel network permutes a domain whose size is rounded up to a perfect square. Out-of-range
    values are handled by cycle walking: they are permuted again until they are in range (Black and
    Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """

    def __init__(self, spark: SparkSession, size: int, seed: int = 0):
        self.size = size
        self.seed = seed
        self._side = isqrt(max(size, 1) - 1) + 1
        self._steps = self._enough_steps(spark)

    def position(self, row_number: Column) -> Column:
        """Map a row number to its shuffled position."""
        return self._walk(self._forward(row_number), self._forward, self._steps)

    def number(self, position: Column) -> Column:
        """Map a shuffled position back to its row number."""
        return self._walk(self._backward(position), self._backward, self._steps)

    def _enough_steps(self, spark: SparkSession) -> int:
        """Return an upper bound on the number of cycle-walking steps.

        Only out-of-range values start a walk, and there are at most 2 * sqrt(size) of them.
        """
        out_of_range = spark.range(self.size, self._side**2)
        walk_starts = out_of_range.filter(self._backward(col("id")) < self.size)
        max_steps = 2
        while walk_starts.filter(
            self._walk(col("id"), self._forward, max_steps) >= self.size
        ).count():
            max_steps *= 2
        return max_steps

    def _walk(
        self, start: Column, permute: Callable[[Column], Column], max_steps: int
    ) -> Column:
        return aggregate(
            array_repeat(lit(0), max_steps),
            start,
            lambda value, _: when(value < self.size, value).otherwise(permute(value)),
        )

    def _forward(self, value: Column) -> Column:
        def apply_round(state: Column, round_key: Column) -> Column:
            left, right = self._halves(state)
            return right * self._side + pmod(
                left + self._mask(right, round_key), self._side
            )

        return aggregate(
            sequence(lit(1), lit(_FEISTEL_ROUNDS)), value.cast("bigint"), apply_round
        )

    def _backward(self, value: Column) -> Column:
        def invert_round(state: Column, round_key: Column) -> Column:
            left, right = self._halves(state)
            return (
                pmod(right - self._mask(left, round_key), self._side) * self._side
                + left
            )

        return aggregate(
            sequence(lit(_FEISTEL_ROUNDS), lit(1)), value.cast("bigint"), invert_round
        )

    def _halves(self, value: Column) -> tuple[Column, Column]:
        return _integer_divide(value, self._side), value % self._side

    def _mask(self, half: Column, round_key: Column) -> Column:
        return pmod(xxhash64(lit(self.seed), round_key, half), self._side)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, order: Sequence[Column] | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot`` (index within the shard) columns, replacing any existing ones.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends only
    on the seed and the row ``order``, which defaults to id (nulls last), then text hash. Tied rows,
    such as duplicates, get distinct positions in arbitrary order.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered, row_count = add_row_numbers(df, order or [document_id(), text_hash()])
    position = FeistelPermutation(df.sparkSession, row_count, seed).position(
        col("number")
    )
    row_with_shard = (
        col("row")
        .withField("shard", (col("position") % num_shards).cast("int"))
        .withField("slot", _integer_divide(col("position"), num_shards))
    )
    return (
        numbered.withColumn("position", position)
        .select(row_with_shard.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Rows are in slot order when files are read in name order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
