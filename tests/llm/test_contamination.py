"""Tests for positional index search and contamination detection against a brute-force scan."""

import random
import re

import pytest

from ringback.llm import postings
from ringback.llm.contamination import drop_contaminated, measure_contamination
from ringback.llm.postings import PositionalIndex
from tests.llm.corpora import (
    documents,
    collect_retained_rows,
    make_edge_case_rows,
    make_passage,
    make_prose,
    to_multiset,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, ngram_size):
    ngram_index = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(matched_ids)
        ), is_contaminated


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def measured(spark, base_dir, rows, items, ngram_size):
    index = PositionalIndex.build(documents(spark, rows), f"{base_dir}/index")
    return to_multiset(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in measure_contamination(
            index, benchmark(spark, items), ngram_size
        ).collect()
    )


def test_matches_brute_force_on_edge_cases(spark, tmp_path):
    passage = make_passage(1, 20)
    items = [
        (10, passage),
        (10, passage),
        (9, passage),
        (None, make_prose(906)),
        (3, make_prose(907)),
        (4, None),
    ]
    items += [
        (5, "?!"),
        (6, "Éa bc"),
        (7, make_passage(909, 30_000)[-150:]),
        (8, "absent words"),
    ]
    rows = [
        (1, passage.upper().replace(" ", ",\n_")),
        (2, " ".join(passage.split()[:12])),
        (3, "x ÉA BC"),
        (4, "x éa bc"),
        *make_edge_case_rows(),
    ]
    assert measured(spark, tmp_path, rows, items, 13) == to_multiset(
        brute_force_contamination(rows, items, 13)
    )


def test_matches_brute_force_on_frequent_terms_without_broadcast(
    spark, tmp_path, no_broadcast, monkeypatch
):
    monkeypatch.setattr(postings, "_BROADCAST_TERMS", 0)
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 80)))) for n in range(40)]
    items = [(n, " ".join(rng.choices("abc", k=4 + n))) for n in range(6)]
    assert measured(spark, tmp_path, rows, items, 6) == to_multiset(
        brute_force_contamination(rows, items, 6)
    )


@pytest.mark.parametrize(("slop", "found"), [(0, {1}), (2, {1, 2, 3})])
def test_phrase_search_matches_within_slop(spark, tmp_path, slop, found):
    texts = [
        "a a b b",
        "x a rare b",
        "a x rare x x b",
        "b rare a",
        "a rare x x x b",
        "rare b",
    ]
    index = PositionalIndex.build(
        documents(spark, list(enumerate(texts))), f"{tmp_path}/index"
    )
    phrases_df = spark.createDataFrame(
        [(["a", "rare", "b"],), ([],), (None,)], "phrase array<string>"
    )
    assert sorted(
        row.document.doc_id for row in index.search(phrases_df, slop).collect()
    ) == [*found]


def test_drops_rows_at_five_percent_contamination(spark):
    passage = make_passage(1, 13)
    clean_rows = [(1, f"{passage} {'x ' * 248}"), *make_edge_case_rows(100)]
    rows = [(1, f"{passage} {'x ' * 247}"), (None, passage), *clean_rows]
    result_df = drop_contaminated(
        documents(spark, rows), benchmark(spark, [(1, passage)])
    )
    assert collect_retained_rows(result_df) == to_multiset(clean_rows)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_input(spark, rows, items):
    result_df = drop_contaminated(documents(spark, rows), benchmark(spark, items))
    assert collect_retained_rows(result_df) == to_multiset(rows)
