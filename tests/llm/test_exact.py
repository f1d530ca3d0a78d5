"""Tests that exact deduplication keeps the lowest ID across restarts and digest collisions."""

import re
from collections import defaultdict

from pyspark.sql.functions import length

from ringback.llm.exact import StreamDeduplicator, drop_exact_duplicates
from tests.llm.corpora import (
    documents,
    id_order,
    collect_retained_rows,
    make_edge_case_rows,
    to_multiset,
)

TEXT_VARIANTS = [
    (5, "a b"),
    (3, "a \t\n b"),
    (4, " a b"),
    (6, "A b"),
    (7, "a b"),
    (8, "a\x0bb"),
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append((doc_id, text))
    return groups.values()


def expected(rows):
    return to_multiset(
        (doc_id, group[0][0], len(group), rank == 0)
        for group in group_duplicates(rows)
        for rank, (doc_id, _) in enumerate(group)
    )


def run_stream_batch(spark, base_dir, rows, **options):
    """Append input files, start or restart the stream, and return its deduplication decisions."""
    documents(spark, rows).coalesce(2).write.mode("append").parquet(
        f"{base_dir}/in box"
    )
    stream = StreamDeduplicator(
        spark, f"{base_dir}/in box", f"{base_dir}/home", **options
    )
    stream.catch_up()
    return to_multiset(
        stream.decisions().select("doc_id", "keep_id", "group_size", "kept").collect()
    )


def test_state_survives_restart_and_updates_to_lower_id(spark, tmp_path, no_broadcast):
    first_batch = TEXT_VARIANTS + make_edge_case_rows()
    second_batch = [(1, "a  b"), (9, "A b"), (10, "new"), (5, "a b")]
    assert run_stream_batch(spark, tmp_path, first_batch) == expected(first_batch)
    assert run_stream_batch(spark, tmp_path, second_batch) == expected(
        first_batch + second_batch
    )


def test_digest_collisions_are_not_treated_as_duplicates(spark, tmp_path):
    def length_parity_digest(text):
        return (length(text) % 2).cast("string").cast("binary")

    rows = TEXT_VARIANTS + make_edge_case_rows(100)
    assert run_stream_batch(
        spark, tmp_path, rows, digest=length_parity_digest
    ) == expected(rows)


def test_keeps_one_complete_row_per_text(spark):
    rows = TEXT_VARIANTS + make_edge_case_rows()
    retained_rows = collect_retained_rows(drop_exact_duplicates(documents(spark, rows)))
    assert retained_rows == to_multiset(group[0] for group in group_duplicates(rows))


def test_handles_empty_input(spark):
    assert not collect_retained_rows(drop_exact_duplicates(documents(spark, [])))
