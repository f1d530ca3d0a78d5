"""A wavelet matrix: an integer sequence stored as bit planes and queried without decoding.

See Claude, Navarro and Ordóñez, 2015. Each plane holds one bit of every value, most significant
first. Between planes, values are stably partitioned by that bit, with zeros before ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from ringback.llm.batches import lengths_to_offsets

_WORD_BITS = 64

# Partition values in blocks of this size so that their indices fit in the CPU cache.
_BLOCK_SIZE = 1 << 16


class BitPlane:
    """A packed bit vector with a lazily built index of cumulative popcounts per word."""

    def __init__(self, packed: bytes, length: int):
        self.packed = packed
        self.length = length

    def unpack(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        data = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(data, count=self.length, bitorder="little").view(bool)

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        word_index, shift = np.divmod(positions, _WORD_BITS)
        return (
            self._words[word_index] >> shift.astype(np.uint64) & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index, shift = np.divmod(positions, _WORD_BITS)
        low_mask = (np.uint64(1) << shift.astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & low_mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        words = self._words
        prefix_counts = self._ones_before
        if not bit:
            words = ~words
            prefix_counts = np.arange(len(prefix_counts)) * _WORD_BITS - prefix_counts
        word_index = np.searchsorted(prefix_counts, ranks, side="right") - 1
        remaining = words[word_index]
        ranks = ranks - prefix_counts[word_index]
        positions = word_index * _WORD_BITS
        for width in (32, 16, 8, 4, 2, 1):
            low_count = np.bitwise_count(remaining & np.uint64((1 << width) - 1))
            in_upper_half = ranks >= low_count
            ranks = ranks - low_count * in_upper_half
            positions = positions + width * in_upper_half
            remaining = np.where(
                in_upper_half, remaining >> np.uint64(width), remaining
            )
        return positions

    def down(self, positions: np.ndarray, bits: np.ndarray | bool) -> np.ndarray:
        """Map positions in this plane to the next plane, given their bits."""
        ones = self.rank(positions)
        return np.where(bits, self._zeros + ones, positions - ones)

    def up(self, positions: np.ndarray, bit: bool) -> np.ndarray:
        """Map positions in the next plane back to this plane, for values with the given bit."""
        return self.select(bit, positions - self._zeros if bit else positions)

    @cached_property
    def _words(self) -> np.ndarray:
        return np.frombuffer(
            self.packed.ljust(8 * (self.length // _WORD_BITS + 1), b"\0"), "<u8"
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._words))

    @property
    def _zeros(self) -> int:
        return self.length - self._ones_before[-1]


class WaveletMatrix:
    """An integer sequence supporting access, count and locate queries in one step per plane."""

    def __init__(self, planes: Sequence[bytes], length: int):
        self.planes = [BitPlane(packed, length) for packed in planes]
        self.length = length

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        """Build a matrix from unsigned integers, with one plane per bit of the maximum value."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        buffer = np.empty_like(values)
        for shift in reversed(range(max_value.bit_length())):
            bits = (values & (1 << shift)) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            for _, block, indices, target in _iter_partition_moves(bits):
                values[block].take(indices, out=buffer[target], mode="wrap")
            values, buffer = buffer, values
        return cls(planes, len(values))

    def decode(self) -> np.ndarray:
        """Reconstruct the original sequence by inverting each partition, last plane first."""
        values = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        buffer = np.empty_like(values)
        for shift, plane in enumerate(reversed(self.planes)):
            for bit, block, indices, source in _iter_partition_moves(plane.unpack()):
                buffer[block][indices] = values[source] | (bit << shift)
            values, buffer = buffer, values
        return values.astype("<u4")

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits(positions)
            values = 2 * values + bits
            positions = plane.down(positions, bits)
        return values

    def count(self, value: int) -> int:
        """Count the occurrences of a value."""
        return len(self._block(value))

    def locate(self, value: int) -> np.ndarray:
        """Return the positions of a value in ascending order."""
        block = self._block(value)
        positions = np.arange(block.start, block.stop)
        for shift, plane in enumerate(reversed(self.planes)):
            positions = plane.up(positions, bool(value >> shift & 1))
        return positions

    def _block(self, value: int) -> range:
        """Return the contiguous range holding all occurrences of a value after the last plane."""
        if not 0 <= value < 1 << len(self.planes):
            return range(0)
        bounds = np.array([0, self.length])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.down(bounds, bool(value >> shift & 1))
        return range(*bounds)


def _iter_partition_moves(
    bits: np.ndarray,
) -> Iterator[tuple[int, slice, np.ndarray, slice]]:
    """Yield (bit, block, indices within the block, output slice) for a stable partition by bit."""
    end = 0
    for bit in (0, 1):
        for start in range(0, len(bits), _BLOCK_SIZE):
            block = slice(start, start + _BLOCK_SIZE)
            (indices,) = (bits[block] if bit else ~bits[block]).nonzero()
            end += len(indices)
            yield bit, block, indices, slice(end - len(indices), end)
