"""Tests for bin packing plan validity, fixed-bin optimality and sequence packing round trips."""

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringback.llm.bins import fix_dominating_bins, plan_bins
from ringback.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tests.llm.corpora import documents, make_edge_case_rows, make_passage, to_multiset

CAPACITY = 30


@cache
def fewest_bins(sizes, rooms=()):
    """Find the minimum bin count by exhaustive search; `rooms` holds each bin's free capacity."""
    if not sizes:
        return len(rooms)
    candidates = [(*rooms, CAPACITY - sizes[-1])] + [
        (*rooms[:n], remaining - sizes[-1], *rooms[n + 1 :])
        for n, remaining in enumerate(rooms)
        if remaining >= sizes[-1]
    ]
    return min(
        fewest_bins(sizes[:-1], tuple(sorted(candidate))) for candidate in candidates
    )


def best_fit_remaining_capacities(sizes, capacity=CAPACITY):
    remaining_capacities = []
    for size in sorted(sizes, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= size),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - size)
    return remaining_capacities


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(4, 24), max_size=10))
def test_fixed_bins_preserve_optimality(sizes):
    fixed, unassigned = fix_dominating_bins(Counter(sizes), CAPACITY)
    total_bins = sum(n_bins for _, n_bins in fixed) + fewest_bins(
        tuple(sorted(unassigned.elements()))
    )
    assert total_bins == fewest_bins(tuple(sorted(sizes)))


def test_fixes_bins_of_one_two_and_three_items():
    fixed, unassigned = fix_dominating_bins(
        {99: 1, 80: 2, 20: 2, 50: 1, 28: 1, 21: 1}, 100
    )
    assert fixed == [((99,), 1), ((80, 20), 2), ((50, 28, 21), 1)] and not unassigned


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, CAPACITY), st.integers(1, 25)))
def test_plan_places_all_items_and_matches_best_fit_decreasing(histogram):
    ranks, bin_loads = defaultdict(list), Counter()
    for size, first_rank, first_bin, n_bins, per_bin, offset in plan_bins(
        histogram, CAPACITY
    ):
        ranks[size] += range(first_rank, first_rank + n_bins * per_bin)
        for bin_id in range(first_bin, first_bin + n_bins):
            assert bin_loads[bin_id] == offset
            bin_loads[bin_id] += per_bin * size
    assert ranks == {size: list(range(count)) for size, count in histogram.items()}
    fixed, unassigned = fix_dominating_bins(histogram, CAPACITY)
    remaining_capacities = [
        CAPACITY - sum(sizes) for sizes, n_bins in fixed for _ in range(n_bins)
    ]
    remaining_capacities += best_fit_remaining_capacities(unassigned.elements())
    assert sorted(
        CAPACITY - bin_loads[bin_id] for bin_id in range(len(bin_loads))
    ) == sorted(remaining_capacities)


def test_plan_for_billions_of_items_is_compact_and_near_optimal():
    histogram = {size: 10**9 // (size + 200) for size in range(1, 1025)}
    plan = plan_bins(histogram, 1024)
    lower_bound = sum(size * count for size, count in histogram.items()) / 1024
    assert len(plan) < 10_000
    assert (
        max(placement.first_bin + placement.bins for placement in plan)
        < 1.001 * lower_bound
    )


def test_rejects_item_larger_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 30"):
        plan_bins({31: 1}, CAPACITY)


def test_packed_sequences_round_trip_documents(spark, encoder, plain_ids):
    rows = [(n, make_passage(n, 3 * n)) for n in range(60)] + make_edge_case_rows()
    rows += [(70 + extra, " a" * (126 + extra)) for extra in range(3)]
    expected = []
    for doc_id, ids in ((doc_id, plain_ids(text)) for doc_id, text in rows):
        for piece, end in enumerate(range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)):
            start = max(end - 128, 0)
            expected.append((doc_id, piece, start, tuple(ids[start:end])))

    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), encoder, 128), 128
    )
    sequences = {
        row.sequence_id: tuple(np.frombuffer(row.ids, "<u4"))
        for row in assemble_sequences(packed_df).collect()
    }
    actual = (
        (*row[:3], sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in packed_df.collect()
    )
    assert to_multiset(actual) == to_multiset(expected)
    lengths = list(map(len, sequences.values()))
    assert max(lengths) == 128 and sum(lengths) == sum(
        len(piece[3]) for piece in expected
    )
    assert len(lengths) <= len(
        best_fit_remaining_capacities([len(piece[3]) for piece in expected], 128)
    )


def test_handles_empty_input(spark, encoder):
    assert (
        pack_pieces(tokenize_into_pieces(documents(spark, []), encoder)).collect() == []
    )
