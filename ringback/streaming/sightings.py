"""Streaming deduplication and occurrence counts that tolerate late data and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, first


def count_occurrences(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key in each batch, with a running count (``sightings``) and ``is_new`` flag.

    Requires update output mode. Unlike ``dropDuplicates``, this partially aggregates rows before
    the shuffle, so a heavily duplicated row does not overload a single task.
    """
    non_key_aggs = (
        first(name).alias(name) for name in stream.columns if name not in keys
    )
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across replays.
    timestamped_df = stream.withColumn("_batch", current_timestamp())
    is_new = F.min("_batch") == F.max("_batch")
    return timestamped_df.groupBy(*keys).agg(
        *non_key_aggs, count("*").alias("sightings"), is_new.alias("is_new")
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the batch where it first appears. Requires update output mode."""
    return count_occurrences(stream, keys).filter("is_new").select(*stream.columns)
