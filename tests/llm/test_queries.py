"""Integration tests for the corpus queries and pipeline on the sample tables."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from ringback.expected import load_expected_sql
from ringback.llm import queries
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    junk,
    make_edge_case_rows,
    make_prose,
)
from tests.support.comparison import assert_matches_sql

PYTHON_PLAN_NODES = ("Python", "Pandas", "Arrow", "ExistingRDD")


@pytest.fixture(scope="module")
def data_dir(data_root, pytestconfig):
    """Return the data path, avoiding sf0.001 (no secrets, too few labels to measure accuracy)."""
    scale = pytestconfig.getoption("tables")
    return str(data_root / ("sf0.01" if scale == "sf0.001" else scale))


@pytest.fixture(scope="module")
def tables(data_dir):
    connection = duckdb.connect()
    for table in ("documents", "labels", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


@pytest.fixture(scope="module")
def texts(tables):
    return dict(
        tables.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("query", [queries.exact_copies, queries.benchmark_overlap])
def test_query_matches_reference_sql_without_python_plan_nodes(
    spark, data_dir, tables, plans, query
):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, tables, load_expected_sql(query))
    assert not plans.steps_among(PYTHON_PLAN_NODES, result_df)


def test_near_duplicates_match_reference_sql(spark, data_dir, tables, plans):
    result_df = queries.near_copies(spark, data_dir)
    assert_matches_sql(result_df, tables, load_expected_sql(queries.near_copies))
    assert not plans.steps_among(
        ["CartesianProduct", "BroadcastNestedLoopJoin"], result_df
    )


def test_shards_are_balanced_without_python_plan_nodes(spark, data_dir, texts, plans):
    result_df = queries.shard_assignments(spark, data_dir)
    rows = result_df.collect()
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert {row[:3] for row in rows} == {
        (n, len(b) + 1, zlib.crc32(b)) for n, b in encoded.items()
    }
    assert sorted(16 * row.slot + row.shard for row in rows) == list(range(len(texts)))
    assert not plans.steps_among(PYTHON_PLAN_NODES, result_df)


def test_language_accuracy_on_held_out_documents(spark, data_dir, tables):
    true_labels = dict(
        tables.sql("SELECT doc_id, lang FROM documents WHERE text > ''").fetchall()
    )
    rows = queries.document_languages(spark, data_dir).collect()
    assert all(row.held_out == (fold(row.doc_id, 4) == 2) for row in rows)
    held_out = [row for row in rows if row.held_out and true_labels.get(row.doc_id)]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )


def test_quality_accuracy_on_held_out_documents(spark, data_dir, tables):
    labelled = tables.sql(
        "FROM labels JOIN documents USING (doc_id) WHERE text IS NOT NULL"
    )
    true_labels = dict(
        labelled.filter("quality IS NOT NULL").select("doc_id, quality").fetchall()
    )
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(row.held_out == (fold(row.doc_id, 5) == 0) for row in rows)
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) > 0.97
    )


def test_long_duplicates_are_removed_after_first_occurrence(spark, data_dir, texts):
    first_id_by_text = {text: doc_id for doc_id, text in reversed(texts.items())}
    rows = queries.repeated_passages(spark, data_dir).collect()
    duplicates = [
        row
        for row in rows
        if first_id_by_text[texts[row.doc_id]] < row.doc_id and row.n_words >= 50
    ]
    assert duplicates and not any(row.text.strip() for row in duplicates)
    assert all(
        row.text == (texts[row.doc_id] or "") for row in rows if not row.n_removed
    )


def test_stored_and_packed_tokens_match_tokenizer(spark, data_dir, texts, plain_ids):
    ids_by_doc = {doc_id: plain_ids(text) for doc_id, text in texts.items()}
    starts = list(accumulate(map(len, ids_by_doc.values()), initial=0))
    assert sorted(queries.stored_tokens(spark, data_dir).collect()) == [
        (doc_id, start, len(token_ids), checksum(token_ids))
        for (doc_id, token_ids), start in zip(ids_by_doc.items(), starts)
    ]
    pieces = queries.sequence_layout(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == starts[-1]
    assert all(
        p.ids_crc32 == checksum(ids_by_doc[p.doc_id][p.start :][: p.length])
        for p in pieces
    )
    assert len({piece.sequence_id for piece in pieces}) < 1.02 * starts[-1] / 1024


@pytest.fixture
def corpus_dir(spark, tmp_path):
    """Write 40 clean documents plus low-quality, duplicate, contaminated and edge-case rows."""
    rows = [(n, make_prose(n, 12)) for n in range(40)] + [
        (100 + n, junk(n)) for n in range(30)
    ]
    rows += [
        (200, make_prose(1, 12).replace("\n", " \n")),
        (201, f"{make_prose(2, 12)} More."),
    ]
    rows += [
        (202, f"{make_prose(50)}\n{make_prose(60, 1)}"),
        *make_edge_case_rows()[:11],
    ]
    label_rows = [(doc_id, int(doc_id < 100)) for doc_id, _ in rows[:70]]
    for name, df in {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(label_rows, "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, make_prose(60, 1))], "item_id bigint, text string"
        ),
    }.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_pipeline_stage_drops_expected_rows(spark, corpus_dir, monkeypatch):
    stage_inputs = []

    def record_inputs(stage):
        def wrapper(session, docs_df, input_dir):
            assert docs_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
            stage_inputs.append(
                Counter(doc_id for (doc_id,) in docs_df.select("doc_id").collect())
            )
            return stage(session, docs_df, input_dir)

        return wrapper

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, corpus_dir).where("piece = 0").collect()
    assert [
        before - after for before, after in zip(stage_inputs, stage_inputs[1:])
    ] == [
        Counter([*range(100, 130), 901, 902, 903, None]),
        Counter([200, 906, None]),
        Counter([201]),
        Counter([202]),
    ]
    assert Counter(piece.doc_id for piece in pieces) == stage_inputs[-1]


def test_each_pipeline_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), corpus_dir).isEmpty()
