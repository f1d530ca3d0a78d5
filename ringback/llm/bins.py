"""Bin packing on a histogram of item sizes, with runtime independent of the item count.

Uses the reduction procedure of Martello and Toth, "Lower bounds and reduction procedures for the
bin packing problem", 1990, which fixes bins that are guaranteed to appear in some optimal packing.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

# A dominance test considers at most three other items, so more copies of a size have no effect.
_MAX_ITEMS_PER_SIZE = 4


class Placement(NamedTuple):
    """An assignment of equal-sized items to consecutive bins.

    Each bin holds ``per_bin`` items, packed contiguously from ``offset``. Items are assigned by
    their rank within that size, starting at ``first_rank``.
    """

    size: int
    first_rank: int
    first_bin: int
    bins: int
    per_bin: int
    offset: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack all items by fixing dominating bins, then applying best-fit decreasing to the rest."""
    if any(size is None or not 0 < size <= capacity for size in histogram):
        raise ValueError(f"Sizes must be from 1 to {capacity}")
    plan = _PackingPlan(capacity)
    fixed_bins, remaining = fix_dominating_bins(histogram, capacity)
    for sizes, num_bins in fixed_bins:
        plan.add_closed_bins(sizes, num_bins)
    for size in sorted(remaining, reverse=True):
        plan.best_fit(size, remaining[size])
    return plan.placements


def fix_dominating_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[tuple[tuple[int, ...], int]], Counter[int]]:
    """Return the fixed bin patterns with their counts, and a histogram of the remaining items.

    Removing items never invalidates dominance, so each pattern is repeated until its items run out.
    Removal can create new dominating bins, so passes continue until no more bins are fixed.
    """
    remaining, fixed_bins = +Counter(histogram), []
    items = _sorted_item_sizes(remaining)
    prev_num_fixed = None
    while prev_num_fixed != len(fixed_bins):
        prev_num_fixed = len(fixed_bins)
        for size in sorted(remaining, reverse=True):
            while remaining[size] and (
                sizes := _find_dominating_bin(size, items, capacity)
            ):
                required = Counter(sizes)
                num_bins = min(
                    remaining[item] // count for item, count in required.items()
                )
                fixed_bins.append((sizes, num_bins))
                remaining -= Counter(
                    {item: count * num_bins for item, count in required.items()}
                )
                items = _sorted_item_sizes(remaining)
    return fixed_bins, remaining


def _sorted_item_sizes(counts: Counter[int]) -> list[int]:
    return [
        size
        for size in sorted(counts)
        for _ in range(min(counts[size], _MAX_ITEMS_PER_SIZE))
    ]


def _find_dominating_bin(
    size: int, items: list[int], capacity: int
) -> tuple[int, ...] | None:
    """Return a dominating bin for an item of this size, or ``None`` if the checks find none."""
    residual = capacity - size
    candidates = items[: bisect_right(items, residual)]
    if size <= residual:
        candidates.remove(size)
    if not candidates:
        return (size,)
    largest = candidates[-1]
    if largest == residual:
        return size, largest
    if len(candidates) >= 3 and sum(candidates[:3]) <= residual:
        return None

    # At most two more items fit. Take the largest, then the largest that still fits with it.
    num_fitting = bisect_right(candidates, residual - largest, hi=len(candidates) - 1)
    # Any alternative pair whose smaller item exceeds that second item must sum to <= largest.
    if _max_pair_sum(candidates[num_fitting:], residual) > largest:
        return None
    return (
        (size, largest, candidates[num_fitting - 1]) if num_fitting else (size, largest)
    )


def _max_pair_sum(items: Sequence[int], limit: int) -> int:
    """Return the largest pair sum within ``limit``, or 0. ``items`` must be sorted ascending."""
    low, high, best = 0, len(items) - 1, 0
    while low < high:
        if items[low] + items[high] > limit:
            high -= 1
        else:
            best = max(best, items[low] + items[high])
            low += 1
    return best


class _PackingPlan:
    """Accumulates placements, tracking open bins as index ranges keyed by residual capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.placements: list[Placement] = []
        self._bins = 0
        self._placed: Counter[int] = Counter()
        self._open: dict[int, list[range]] = defaultdict(list)

    def add_closed_bins(self, sizes: Sequence[int], count: int) -> None:
        bins = self._new_bins(count)
        residual = self.capacity
        for size in sizes:
            residual = self._place(size, bins, 1, residual)

    def best_fit(self, size: int, count: int) -> None:
        """Place equal-sized items in bulk, since a bin remains the best fit until no more fit."""
        residual = size
        while count:
            while residual < self.capacity and not self._open[residual]:
                residual += 1
            per_bin = min(residual // size, count)
            num_bins = count // per_bin
            bins = (
                self._open[residual].pop()
                if self._open[residual]
                else self._new_bins(num_bins)
            )
            if len(bins) > num_bins:
                self._open[residual].append(bins[num_bins:])
                bins = bins[:num_bins]
            self._open[self._place(size, bins, per_bin, residual)].append(bins)
            count -= per_bin * len(bins)

    def _new_bins(self, count: int) -> range:
        self._bins += count
        return range(self._bins - count, self._bins)

    def _place(self, size: int, bins: range, per_bin: int, residual: int) -> int:
        """Record a placement and return the new residual capacity of each bin."""
        rank = self._placed[size]
        offset = self.capacity - residual
        self.placements.append(
            Placement(size, rank, bins.start, len(bins), per_bin, offset)
        )
        self._placed[size] += per_bin * len(bins)
        return residual - per_bin * size
