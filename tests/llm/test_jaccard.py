"""Tests that prefix filtering misses no similar pair and connected components match brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ringback.llm import links
from ringback.llm.jaccard import drop_near_duplicates, find_near_duplicates
from ringback.llm.prefixes import PrefixScheme
from tests.llm.corpora import (
    documents,
    id_order,
    collect_retained_rows,
    make_edge_case_rows,
    make_passage,
    to_multiset,
    make_words,
)


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_jaccard(rows, shingle_size, threshold_pct):
    sets = [shingles(text, shingle_size) for _, text in rows]
    components, degrees = list(range(len(rows))), Counter()
    for a, b in combinations(components, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            components = [
                components[a] if component == components[b] else component
                for component in components
            ]
            degrees.update((a, b))
    for i, ((doc_id, _), component) in enumerate(zip(rows, components)):
        member_ids = (
            row[0] for row, other in zip(rows, components) if other == component
        )
        yield doc_id, len(sets[i]), min(member_ids, key=id_order), degrees[i]


def found(spark, rows, shingle_size, threshold_pct, **options):
    result_df = find_near_duplicates(
        documents(spark, rows), shingle_size, threshold_pct / 100, True, **options
    )
    return to_multiset(
        result_df.select("doc_id", "n_shingles", "component_id", "n_links").collect()
    )


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice("xyz")
    return " ".join(words)


@pytest.mark.parametrize("threshold", ["1/10", "3/5", "4/5", "17/20", "1"])
def test_sets_at_threshold_share_signature_in_short_prefix_of_smaller_set(threshold):
    scheme = PrefixScheme(Fraction(threshold))
    rng = np.random.default_rng(3)
    for _ in range(1500):
        union_size = int(rng.integers(1, rng.choice([12, 300])))
        overlap = scheme.least_overlap(union_size)
        n_small_only = int(rng.integers(0, (union_size - overlap) // 2 + 1))
        tokens = rng.integers(-(2**63), 2**63, union_size)
        # Worst case: the shared tokens are the most frequent ones.
        frequencies = np.sort(rng.choice(rng.choice([2, 100, 5000], 2), union_size))
        small, large = (
            np.r_[:n_small_only, union_size - overlap : union_size],
            np.r_[n_small_only:union_size],
        )
        small_sigs, large_sigs = (
            scheme.signatures(len(s), tokens[s], frequencies[s]) for s in (small, large)
        )
        assert any(
            is_short and signature in large_sigs
            for signature, is_short in small_sigs.items()
        )


def test_frequent_tokens_are_indexed_only_in_combination():
    tokens = np.random.default_rng(1).integers(0, 2**62, 20_000)
    scheme = PrefixScheme(Fraction(4, 5))
    assert set(scheme.signatures(20_000, tokens, np.full(20_000, 2))) == set(
        np.sort(tokens)[:4001]
    )
    combined = scheme.signatures(20_000, tokens, np.full(20_000, 10**6))
    assert combined.keys().isdisjoint(tokens.tolist()) and len(combined) < 2 * 20_000


def test_handles_edge_cases_transitive_matches_and_exact_threshold(spark):
    words = [f"w{n}" for n in range(200)]
    rows = [(100 - n, " ".join(words[3 * n : 3 * n + 60])) for n in range(12)]
    rows += [
        (n, " ".join(words[150 : 150 + size])) for n, size in enumerate((23, 20, 17))
    ]
    rows += [(10, "One  Two"), (11, "one\ntwo"), (12, "one two É"), (13, "one two é")]
    rows += [(14, make_passage(909, 29_000)), *make_edge_case_rows()]
    actual = found(spark, rows, 4, 85)
    assert actual == to_multiset(brute_force_jaccard(rows, 4, 85))
    expected_subset = {
        (100, 57, 89, 1),
        (1, 17, 0, 1),
        (2, 14, 2, 0),
        (11, 1, 10, 1),
        (13, 1, 13, 0),
    }
    assert expected_subset <= set(actual)


def test_large_clusters_near_threshold_match_brute_force_with_small_chunks(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(links, "_FEW_PARTNERS", 1)
    rng = random.Random(2)
    texts = [
        apply_random_edits(make_words(n % 2, 60), rng, rng.randint(1, 3))
        for n in range(240)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)]
    rows = list(enumerate(texts))
    assert found(spark, rows, 3, 85, chunk_shingles=6000) == to_multiset(
        brute_force_jaccard(rows, 3, 85)
    )


def test_keeps_one_complete_row_per_component(spark):
    text = make_passage(1, 200)
    other_text = make_passage(2, 200)
    expected = [
        (1, text),
        (2, other_text),
        (None, make_passage(3, 200)),
        (4, None),
        (5, ""),
    ]
    duplicates = [
        (1, text),
        (2, f"{text} more"),
        (None, text.upper()),
        (3, f"first {other_text}"),
    ]
    assert collect_retained_rows(
        drop_near_duplicates(documents(spark, duplicates + expected))
    ) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert not collect_retained_rows(drop_near_duplicates(documents(spark, [])))
