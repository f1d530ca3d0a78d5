"""Tests for sparse suffix array passage deduplication against a brute-force n-gram index."""

import random
import re
from collections import defaultdict

import pytest

from ringback.llm.corpus import select_identity_and_text
from ringback.llm.repeats import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    id_order,
    make_edge_case_rows,
    make_passage,
    to_multiset,
)
from tests.support.sessions import overriding


def brute_force_repeats(corpus_df, ngram_size):
    """Return each row's ID, its total, repeated and removed word counts, and its remaining words."""
    rows = select_identity_and_text(corpus_df).collect()
    ngram_index = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: (id_order(row.doc_id), row.text_hash)):
        words = row.text.encode().split()
        for start in range(len(words) - ngram_size + 1):
            ngram_index[tuple(words[start : start + ngram_size])].append(
                (row, range(start, start + ngram_size))
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in (
        occurrences for occurrences in ngram_index.values() if len(occurrences) > 1
    ):
        for rank, (row, span) in enumerate(occurrences):
            repeated[row].update(span)
            removed[row].update(span if rank else ())

    def summarize_row(row):
        words = row.text.encode().split()
        remaining = tuple(
            word for position, word in enumerate(words) if position not in removed[row]
        )
        return row.doc_id, len(words), len(repeated[row]), len(removed[row]), remaining

    return to_multiset(map(summarize_row, rows))


def summarize_result(result_df):
    return to_multiset(
        (*row[:4], tuple(row.text.encode().split())) for row in result_df.collect()
    )


def test_removes_repeat_from_later_document_only_if_at_least_50_words(spark):
    long = make_passage(1, 50)
    short = make_passage(2, 49)
    wrapped = re.sub(" (?=k)", "\n ", long)
    rows = [(2, f"é😀 {wrapped} end {short}"), (1, f"start {long} middle {short}")]
    first, second = (
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert first == (1, 101, 50, 0, [], rows[1][1])
    assert second == (2, 101, 50, 50, [(3, 3 + len(wrapped))], f"é😀  end {short}")


@pytest.mark.parametrize(("width", "key_words"), [(12, 3), (9, 9)])
def test_matches_brute_force_on_random_text_with_small_vocabulary(
    spark, width, key_words
):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(40)]
    corpus_df = documents(spark, rows)
    assert summarize_result(
        remove_repeated_passages(corpus_df, width, key_words)
    ) == brute_force_repeats(corpus_df, width)


def test_handles_edge_cases_and_passage_spanning_many_blocks(spark, no_broadcast):
    shared_passage = make_passage(3, 70)
    rows = [
        (n, f"{make_passage(n, n % 40)} {shared_passage} {make_passage(n % 9, 30)}")
        for n in range(100, 250)
    ]
    corpus_df = documents(spark, [*rows, *make_edge_case_rows(), (7, "la " * 300)])
    with overriding(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "40"):
        assert summarize_result(
            remove_repeated_passages(corpus_df)
        ) == brute_force_repeats(corpus_df, 50)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
