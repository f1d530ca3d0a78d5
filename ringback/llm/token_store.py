"""Sharded storage for a corpus's token ids that can be read, counted and searched in place.

Each shard is a zstd-compressed Parquet file with a single row: the ids and lengths of its complete
documents, and the bit planes of a wavelet matrix over their tokens. Spark writes the files, so any
file system is supported and task retries leave no orphaned files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ringback.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    add_package_to_worker_path,
    slice_batch,
)
from ringback.llm.corpus import document_id, text_hash, text_or_empty
from ringback.llm.numbering import compute_partition_offsets, sort_globally
from ringback.llm.steps import low_disk_usage
from ringback.llm.tokens import Encoder
from ringback.llm.wavelet import WaveletMatrix

SHARD_BYTES = 1 << 22

# Shards are ordered by ``part``, the writing task's partition id, then by offset in that partition.
_SHARD_SCHEMA = (
    "part bigint, part_start bigint, n_tokens bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, planes array<binary>"
)


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix


class TokenStore:
    """A directory of token shards. A ``position`` is a token offset from the start of the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        partition_offset, self.n_tokens = compute_partition_offsets(
            shards, col("part"), col("n_tokens")
        )
        self._shards = shards.withColumn("start", partition_offset + col("part_start"))
        add_package_to_worker_path(spark)

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        encoder: Encoder,
        shard_bytes: int = SHARD_BYTES,
    ) -> TokenStore:
        """Tokenize and write all rows in ascending ``doc_id`` order. ``path`` must not exist yet.

        Null ids sort last, and ties are broken by text hash. Null or empty text is encoded as just
        the EOS token. A shard holds up to about ``shard_bytes`` of text, unless a single document
        is larger.
        """
        spark = documents.sparkSession
        add_package_to_worker_path(spark)
        texts = documents.select(document_id(), text_or_empty())
        shards = sort_globally(texts, [col("doc_id"), text_hash()]).mapInArrow(
            partial(_build_shards, encoder, shard_bytes), _SHARD_SCHEMA
        )
        with low_disk_usage(spark):
            shards.write.options(maxRecordsPerFile=1, compression="zstd").parquet(path)
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and 32-bit little-endian ``ids`` per document."""

        def decode_shard(shard: _Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": to_binary_array(shard.tokens.decode(), shard.offsets),
            }

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return _map_shards(self._shards, decode_shard, schema)

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in the half-open range ``[start, end)``."""

        def read_range(shard: _Shard) -> dict:
            local_positions = np.arange(
                max(start - shard.start, 0), min(end - shard.start, shard.offsets[-1])
            )
            return {
                "position": shard.start + local_positions,
                "token": shard.tokens.access(local_positions),
            }

        overlaps = (col("start") < end) & (col("start") + col("n_tokens") > start)
        # Filtering on ``part`` lets the scan skip all other files using Parquet statistics.
        min_part, max_part = (
            self._shards.filter(overlaps).agg(F.min("part"), F.max("part")).first()
        )
        shards = self._shards.filter(col("part").between(min_part, max_part) & overlaps)
        return _map_shards(shards, read_range, "position bigint, token bigint")

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token``."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_in_shard(shard: _Shard) -> dict:
            counts = np.fromiter(
                map(shard.tokens.count, unique_tokens.tolist()), np.int64
            )
            return {"token": unique_tokens, "occurrences": counts}

        counts = _map_shards(
            self._shards, count_in_shard, "token bigint, occurrences bigint"
        )
        return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and ``offset`` in that document."""

        def locate_in_shard(shard: _Shard) -> dict:
            positions = shard.tokens.locate(token)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.offsets[doc_indices],
            }

        return _map_shards(
            self._shards,
            locate_in_shard,
            "position bigint, doc_id bigint, offset bigint",
        )


def _build_shards(
    encoder: Encoder, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for rows in (rows for batch in batches for rows in slice_batch(batch, shard_bytes)):
        encoded = (encoder.encode(chunk["text"]) for chunk in slice_batch(rows))
        ids, lengths = map(np.concatenate, zip(*encoded))
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()],
                "part_start": [tokens_written],
                "n_tokens": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                "lengths": [lengths],
                "planes": [[plane.packed for plane in WaveletMatrix.build(ids).planes]],
            }
        )
        tokens_written += len(ids)


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], dict], schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            tokens = WaveletMatrix(row["planes"].as_py(), row["n_tokens"].as_py())
            offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
            shard = _Shard(row["start"].as_py(), row["doc_ids"].values, offsets, tokens)
            yield pa.record_batch(func(shard))

    return shards.mapInArrow(map_partition, schema)
