"""Vectorized tokenization and 64-bit hashing of words and n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringback.llm.batches import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    parent_indices,
)

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CHUNK_BYTES = 8

# The mask at index n keeps the first n bytes of a chunk.
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.not_equal(words, "")
    text_indices = pc.list_parent_indices(parts).filter(is_word).to_numpy()
    return words.filter(is_word), np.bincount(text_indices, minlength=len(texts))


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word by summing its chunks, each mixed with its distance from the word's end."""
    data, offsets = get_bytes_and_offsets(words)
    padded = np.concatenate((data, np.zeros(_CHUNK_BYTES, np.uint8)))
    sliding_chunks = np.ndarray(len(data), "<u8", padded, strides=1)

    chunk_counts = (np.diff(offsets) + _CHUNK_BYTES - 1) // _CHUNK_BYTES
    word_indices = parent_indices(chunk_counts)
    bounds = lengths_to_offsets(chunk_counts)
    starts = (
        offsets[word_indices]
        + (np.arange(len(word_indices)) - bounds[word_indices]) * _CHUNK_BYTES
    )
    bytes_left = offsets[1:][word_indices] - starts
    chunks = sliding_chunks[starts] & _CHUNK_MASKS.take(bytes_left, mode="clip")

    prefix_sums = np.zeros(len(chunks) + 1, np.uint64)
    np.cumsum(
        mix_hashes(mix_hashes(chunks) ^ bytes_left.view(np.uint64) * HASH_MULTIPLIER),
        out=prefix_sums[1:],
    )
    return mix_hashes(np.diff(prefix_sums[bounds]))


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` values, indexed by start position."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.ones(num_windows, np.uint64)
    for offset in range(width):
        hashes *= HASH_MULTIPLIER
        hashes += values[offset : offset + num_windows]
    return mix_hashes(hashes)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that every output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(29))
