"""Executor-side suffix sampling and matching for a sparse suffix array.

A *window* is a sequence of ``window_words`` consecutive words. Its *minimiser* is the n-gram of
``key_words`` words with the lowest hash, taking the leftmost on ties. Identical windows have their
minimisers at the same offset, so suffixes starting at minimisers are enough to find all duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from ringback.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from ringback.llm.corpus import IDENTITY_COLUMNS
from ringback.llm.words import (
    HASH_MULTIPLIER,
    hash_windows,
    hash_words,
    mix_hashes,
    split_words,
)

_IDENTITY_SCHEMA = "doc_id bigint, text_hash bigint"
KEYS_SCHEMA = f"{_IDENTITY_SCHEMA}, position bigint, key bigint"
SUFFIXES_SCHEMA = f"{_IDENTITY_SCHEMA}, position bigint, nearest bigint, farthest bigint, left binary, right binary"
MATCHES_SCHEMA = (
    f"{_IDENTITY_SCHEMA}, start bigint, end bigint, later boolean, window binary"
)

# Number of sorted suffixes compared per block.
_BLOCK_SIZE = 10_000


class _Minimisers(NamedTuple):
    """Columnar minimisers. Each one's windows start ``nearest`` to ``farthest`` words before it."""

    owner: np.ndarray
    index: np.ndarray
    position: np.ndarray
    key: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray


@dataclass(frozen=True)
class SuffixSampler:
    """Samples suffixes at minimisers. Longer keys are more selective; shorter ones keep fewer suffixes."""

    window_words: int
    key_words: int

    def __post_init__(self):
        if not 1 <= self.key_words <= self.window_words:
            raise ValueError("A key must have at least one word, and fit into a window")

    @property
    def _reach(self) -> int:
        """The maximum offset, in words, of a minimiser from the start of its window."""
        return self.window_words - self.key_words

    def keys(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the word position and hash of every minimiser in a batch of documents."""
        _, minimisers = self._minimisers(batch["text"])
        return _build_batch_with_identity(
            batch, minimisers.owner, position=minimisers.position, key=minimisers.key
        )

    def suffixes(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Extract the suffixes at each document's ``positions``, truncated to their windows.

        ``right`` holds the words from the minimiser onward, and ``left`` the preceding words in
        reverse order. Each word is a 32-bit hash, with zero padding beyond the windows.
        """
        word_hashes, minimisers = self._minimisers(batch["text"])
        positions = batch["positions"]
        requested = (
            pc.list_parent_indices(positions).to_numpy() << 32
        ) + positions.flatten().to_numpy()
        is_requested = np.isin(
            (minimisers.owner << 32) + minimisers.position, requested
        )
        minimisers = _Minimisers(*(column[is_requested] for column in minimisers))
        short_hashes = np.maximum(word_hashes.astype(np.uint32), 1)

        def gather_context(
            offset: int, direction: int, max_words: int, lengths: np.ndarray
        ) -> pa.Array:
            indices = (
                minimisers.index[:, None] + offset + direction * np.arange(max_words)
            )
            in_bounds = np.arange(max_words) < lengths[:, None]
            return _matrix_to_binary_array(
                short_hashes.take(indices, mode="clip") * in_bounds
            )

        return _build_batch_with_identity(
            batch,
            minimisers.owner,
            position=minimisers.position,
            nearest=minimisers.nearest,
            farthest=minimisers.farthest,
            left=gather_context(-1, -1, self._reach, minimisers.farthest),
            right=gather_context(
                0, 1, self.window_words, self.window_words - minimisers.nearest
            ),
        )

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the repeated word spans among suffixes sorted by ``right``.

        ``later`` is true if the span's windows have an earlier occurrence. A block's first and last
        keys may cross block boundaries. For those keys, the first occurrence of each window is also
        emitted, with its words in ``window``, for matching across blocks.
        """
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_SIZE):
                yield from self._match_block(batch.slice(start, _BLOCK_SIZE))

    def _minimisers(self, texts: pa.Array) -> tuple[np.ndarray, _Minimisers]:
        words, word_counts = split_words(texts)
        word_hashes = hash_words(words)
        offsets = lengths_to_offsets(word_counts)
        keys = hash_windows(word_hashes, self.key_words).view(np.int64)
        min_indices = starts = concat_ranges(
            offsets[:-1], np.maximum(word_counts - self.window_words + 1, 0)
        )
        if len(starts):
            min_indices = starts + _sliding_argmin(keys, self._reach + 1)[starts]
        bounds = run_bounds(min_indices)
        indices = min_indices[bounds[:-1]]
        doc_indices = np.searchsorted(offsets, indices, side="right") - 1
        nearest = indices - starts[bounds[1:] - 1]
        farthest = indices - starts[bounds[:-1]]
        positions = indices - offsets[doc_indices]
        return word_hashes, _Minimisers(
            doc_indices, indices, positions, keys[indices], nearest, farthest
        )

    def _match_block(self, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        left = _binary_array_to_matrix(block["left"])
        right = _binary_array_to_matrix(block["right"])
        lcp = np.zeros(len(block), np.int64)
        lcp[1:] = np.logical_and.accumulate(right[1:] == right[:-1], axis=1).sum(axis=1)
        left_offsets = np.arange(self._reach + 1)
        nearest = block["nearest"].to_numpy()
        farthest = block["farthest"].to_numpy()
        is_window = (nearest[:, None] <= left_offsets) & (
            left_offsets <= farthest[:, None]
        )
        is_later, has_later = self._extend_left(block, left, lcp, is_window)
        yield self._spans(block, is_later, later=True)
        yield self._spans(block, has_later & ~is_later, later=False)

        key_group = np.cumsum(lcp < self.key_words)
        is_boundary_key = (key_group == key_group[0]) | (key_group == key_group[-1])
        rows, window_offsets = np.nonzero(
            is_window & ~is_later & is_boundary_key[:, None]
        )
        windows = sliding_window_view(
            np.hstack((left[:, ::-1], right)), self.window_words, axis=1
        )
        start = block["position"].to_numpy()[rows] - window_offsets
        yield _build_batch_with_identity(
            block,
            rows,
            start=start,
            end=start + self.window_words,
            later=np.zeros(len(rows), bool),
            window=_matrix_to_binary_array(windows[rows, self._reach - window_offsets]),
        )

    def _extend_left(
        self,
        block: pa.RecordBatch,
        left: np.ndarray,
        lcp: np.ndarray,
        is_window: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of windows with an earlier and with a later duplicate, by suffix and left offset.

        ``lcp`` is the length in words of each suffix's longest common prefix with the previous one.
        Extending a match one word to the left means it needs one fewer matching word on the right.
        """
        sort_keys = [(name, "ascending") for name in (*IDENTITY_COLUMNS, "position")]
        corpus_order = pc.sort_indices(block, sort_keys).to_numpy().astype(np.int64)
        is_later = np.zeros_like(is_window)
        has_later = np.zeros_like(is_window)
        left_hashes = np.zeros(len(block), np.uint64)
        for offset in range(self._reach + 1):
            if offset:
                left_hashes = mix_hashes(
                    left_hashes * HASH_MULTIPLIER + left[:, offset - 1]
                )
            prefix_group = np.cumsum(lcp < self.window_words - offset, dtype=np.uint64)
            rows = corpus_order[is_window[corpus_order, offset]]
            window_hashes = left_hashes[rows] + prefix_group[rows] * HASH_MULTIPLIER
            order = np.argsort(window_hashes, kind="stable")
            duplicates = np.flatnonzero(
                window_hashes[order[1:]] == window_hashes[order[:-1]]
            )
            has_later[rows[order[duplicates]], offset] = True
            is_later[rows[order[duplicates + 1]], offset] = True
        return is_later, has_later

    def _spans(
        self, block: pa.RecordBatch, window_mask: np.ndarray, later: bool
    ) -> pa.RecordBatch:
        """Merge each suffix's selected windows into one span, as they all overlap at its minimiser."""
        rows = np.flatnonzero(window_mask.any(axis=1))
        positions = block["position"].to_numpy()[rows]
        return _build_batch_with_identity(
            block,
            rows,
            start=positions - self._reach + window_mask[rows, ::-1].argmax(axis=1),
            end=positions + self.window_words - window_mask[rows].argmax(axis=1),
            later=np.full(len(rows), later),
            window=pa.nulls(len(rows), pa.binary()),
        )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the leftmost minimum in each sliding window of ``width`` values."""
    windows = sliding_window_view(values, width)
    chunk_starts = range(0, len(windows), _BLOCK_SIZE)
    return np.concatenate(
        [windows[start : start + _BLOCK_SIZE].argmin(axis=1) for start in chunk_starts]
    )


def _build_batch_with_identity(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in IDENTITY_COLUMNS} | columns
    )


def _matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _binary_array_to_matrix(array: pa.Array) -> np.ndarray:
    values = get_bytes_and_offsets(array)[0].view(np.uint32)
    return values.reshape(len(array), len(values) // len(array))
