"""Shingle sets of texts, with the corpus-wide document frequency of each shingle.

There are about as many shingles as words, too many to shuffle as rows. Instead, texts are
partitioned into blocks, and shingles into the same number of buckets. Each block sends each bucket
one packed array of its distinct shingles, and receives the total counts of those that occur in
multiple texts. Even a shingle that occurs in every text costs only one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64

from ringback.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    map_groups,
    lengths_to_offsets,
    parent_indices,
    run_bounds,
    slice_batch,
)
from ringback.llm.prefixes import PrefixScheme
from ringback.llm.words import hash_windows, hash_words, split_words
from ringback.operators.partitioning import get_shuffle_partitions

_BLOCK_BYTES = 1 << 23
_SIEVE_MASK = (1 << 22) - 1

_COUNTS_SCHEMA = "block int, bucket int, keys binary, uses binary"
_SETS_SCHEMA = (
    "node bigint, size bigint, centrality double, shingles array<bigint>, "
    "signatures array<struct<signature: bigint, short: boolean>>"
)
_SIGNATURES_TYPE = pa.list_(
    pa.struct([("signature", pa.int64()), ("short", pa.bool_())])
)


def build_shingle_sets(
    texts: DataFrame, text_bytes: int, width: int, scheme: PrefixScheme
) -> DataFrame:
    """Build the shingle set of each distinct ``text``, keyed by ``node``.

    Returns the set's ``size`` and ``signatures``. Signatures are empty if the text shares too few
    shingles to match any other. Otherwise ``shingles`` holds the sorted 64-bit hashes of the shared
    shingles, and ``centrality`` increases with their document frequencies.
    """
    spark = texts.sparkSession
    num_blocks = max(text_bytes // _BLOCK_BYTES, spark.sparkContext.defaultParallelism)
    pipeline = _ShinglePipeline(width, num_blocks, scheme)

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        # Groups are few and equally sized, so round-robin assignment balances better than hashing.
        return df.repartitionById(get_shuffle_partitions(spark), id_col).groupBy(id_col)

    def group_by_block() -> GroupedData:
        block = pmod(xxhash64("node"), num_blocks).cast("int").alias("block")
        return repartition_and_group(texts.select(block, "node", "text"), "block")

    counts = map_groups(group_by_block(), pipeline.count_block, _COUNTS_SCHEMA)
    totals = map_groups(
        repartition_and_group(counts, "bucket"), _sum_bucket_counts, _COUNTS_SCHEMA
    )
    cogrouped = group_by_block().cogroup(repartition_and_group(totals, "block"))
    return cogrouped.applyInArrow(
        lambda block, block_totals: pipeline.sign_block(block, block_totals),
        _SETS_SCHEMA,
    )


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text after ASCII lowercasing.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    words, word_counts = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(words)
    offsets = lengths_to_offsets(word_counts).tolist()
    shingles = hash_windows(word_hashes, width).view(np.int64)
    for start, end in zip(offsets, offsets[1:]):
        if end - start >= width:
            text_shingles = np.sort(shingles[start : end - width + 1])
            yield text_shingles[run_bounds(text_shingles)[:-1]]
        else:
            yield hash_windows(word_hashes[start:end], max(end - start, 1)).view(
                np.int64
            )


@dataclass(frozen=True)
class _ShinglePipeline:
    width: int
    buckets: int
    scheme: PrefixScheme

    def count_block(self, block: pa.Table) -> pa.Table:
        keys = self._keys(np.concatenate(list(self._sets(block))))
        keys.sort()
        key_bounds = run_bounds(keys)
        keys = keys[key_bounds[:-1]]
        bucket_bounds = run_bounds(keys >> 32)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(bucket_bounds) - 1),
                "bucket": (keys[bucket_bounds[:-1]] >> 32).astype(np.int32),
                "keys": to_binary_array(keys.astype(np.uint32), bucket_bounds),
                "uses": to_binary_array(
                    np.diff(key_bounds).astype(np.uint32), bucket_bounds
                ),
            }
        )

    def sign_block(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("bucket")
        row_indices, short_keys, all_doc_freqs = _unpack_counts(totals)
        buckets = totals["bucket"].to_numpy().astype(np.int64)
        # Append a sentinel larger than every key so that binary searches stay in bounds.
        shared_keys = np.append(
            (buckets[row_indices] << 32) + short_keys, self.buckets << 32
        )
        # Most shingles are unique. A bitmap of the low bits usually rejects them without a search.
        bitmap = np.zeros(_SIEVE_MASK + 1, bool)
        bitmap[short_keys & _SIEVE_MASK] = True

        sizes = []
        centralities = []
        shingles = []
        signatures = []
        for text_shingles in self._sets(block):
            candidates = text_shingles[bitmap.take(text_shingles & _SIEVE_MASK)]
            keys = self._keys(candidates)
            key_indices = np.searchsorted(shared_keys, keys)
            is_shared = shared_keys[key_indices] == keys
            shared = candidates[is_shared]
            doc_freqs = all_doc_freqs[key_indices[is_shared]]
            can_match = len(shared) >= max(
                self.scheme.least_overlap(len(text_shingles)), 1
            )
            text_signatures = (
                self.scheme.signatures(len(text_shingles), shared, doc_freqs)
                if can_match
                else {}
            )
            sizes.append(len(text_shingles))
            centralities.append(
                np.log(doc_freqs).sum() / len(text_shingles) if can_match else 0.0
            )
            shingles.append(shared if can_match else None)
            signatures.append(list(text_signatures.items()))
        return pa.table(
            {
                "node": block["node"],
                "size": sizes,
                "centrality": centralities,
                "shingles": pa.array(shingles, pa.list_(pa.int64())),
                "signatures": pa.array(signatures, _SIGNATURES_TYPE),
            }
        )

    def _sets(self, block: pa.Table) -> Iterator[np.ndarray]:
        for batch in block.to_batches():
            for chunk in slice_batch(batch):
                yield from shingle_sets(chunk["text"], self.width)

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        """Build keys with the bucket in the high 32 bits and the shingle's low 32 bits below it.

        Shingles with colliding keys are counted together. That only moves them later in the global
        token order, which is the same for all texts, so no matches are lost.
        """
        buckets = (shingles.view(np.uint64) >> np.uint64(32)) * np.uint64(self.buckets)
        return (buckets.view(np.int64) >> 32 << 32) + (shingles & 0xFFFFFFFF)


def _sum_bucket_counts(counts: pa.Table) -> pa.Table:
    row_indices, keys, doc_freqs = _unpack_counts(counts)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = (
        np.bincount(key_indices, doc_freqs)
        .clip(max=0xFFFFFFFF)
        .astype(np.uint32)[key_indices]
    )
    is_shared = totals > 1
    offsets = lengths_to_offsets(
        np.bincount(row_indices[is_shared], minlength=len(counts))
    )
    columns = {
        "block": counts["block"],
        "bucket": counts["bucket"],
        "keys": to_binary_array(keys[is_shared], offsets),
        "uses": to_binary_array(totals[is_shared], offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _unpack_counts(counts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, 32-bit key and document frequency of every packed entry."""
    keys, offsets = get_bytes_and_offsets(counts["keys"].combine_chunks())
    doc_freqs, _ = get_bytes_and_offsets(counts["uses"].combine_chunks())
    return (
        parent_indices(np.diff(offsets) // 4),
        keys.view(np.uint32),
        doc_freqs.view(np.uint32),
    )
