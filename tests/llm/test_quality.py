"""Tests that the line-level CRF is exact on short chains and detects low-quality text."""

from itertools import product

import numpy as np
import pytest

from ringback.llm.crf import LinearChainCRF, fit_crf
from ringback.llm.quality import drop_low_quality, score_quality, train_line_model
from tests.llm.corpora import (
    documents,
    junk,
    collect_retained_rows,
    make_edge_case_rows,
    make_prose,
    to_multiset,
)

TRAINING_ROWS = [(n, make_prose(n) if n % 2 else junk(n)) for n in range(120)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    unusable_labels = [(None, 1), (901, 0), (902, None), (907, 0), (907, 1), (5000, 0)]
    label_rows = [(doc_id, doc_id % 2) for doc_id, _ in TRAINING_ROWS] + [
        (1, 1),
        (906, 1),
        *unusable_labels,
    ]
    return train_line_model(
        documents(spark, TRAINING_ROWS + make_edge_case_rows(100)),
        labels(spark, label_rows),
    )


def scores(spark, model, texts):
    scored_df = score_quality(documents(spark, list(enumerate(texts))), model)
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    lengths = np.array([3, 0, 1, 5, 2])
    features = rng.normal(size=(11, 3))
    marginals, log_partition = [], 0
    for emissions in np.split(features @ model.weights, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(emissions))), int)
        potentials = np.exp(
            paths @ emissions
            + model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(potentials @ paths / potentials.sum())
        log_partition += np.log(potentials.sum())
    posterior = model.infer(features, lengths)
    assert posterior.marginals == pytest.approx(marginals)
    assert posterior.log_partition == pytest.approx(log_partition)
    assert posterior.transitions.sum() == pytest.approx(7)


def test_infers_label_from_neighbours_when_features_are_zero():
    targets = np.repeat([0, 1] * 20, 5)
    model = fit_crf((2.0 * targets - 1)[:, None], targets, np.full(40, 5))
    marginals = model.infer(
        np.array([[1.0], [0], [1], [-1], [0], [-1]]), np.array([3, 3])
    ).marginals
    assert marginals[1] > 0.9 and marginals[4] < 0.1


def test_filters_unseen_documents_by_quality(spark, model):
    good_rows = [(n, make_prose(n, 1 + n % 5)) for n in range(200, 230)]
    bad_rows = [(n, junk(n, 1 + n % 5)) for n in range(200, 230)]
    assert collect_retained_rows(
        drop_low_quality(documents(spark, good_rows + bad_rows), model)
    ) == to_multiset(good_rows)


def test_score_weights_lines_by_length_regardless_of_position(spark, model):
    good_text = make_prose(300, 400)
    bad_text = junk(301, 800)
    good_fraction = len(good_text) / (len(good_text) + len(bad_text))
    actual = scores(
        spark, model, [f"{good_text}\n\n{bad_text}", f"{bad_text}\n{good_text}"]
    )
    assert actual == pytest.approx([good_fraction, good_fraction], abs=0.02)


def test_scores_every_edge_case_row(spark, model):
    scored_rows = score_quality(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in scored_rows) == to_multiset(
        make_edge_case_rows()
    )
    assert all(0 <= row.score <= bool((row.text or "").strip()) for row in scored_rows)
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id, _ in TRAINING_ROWS])
    first_model, second_model = (
        train_line_model(
            documents(spark, rows), labels_df, max_documents=30, max_lines=101
        )
        for rows in (TRAINING_ROWS, TRAINING_ROWS[::-1] * 2)
    )
    assert first_model.weights.any() and first_model.weights == pytest.approx(
        second_model.weights
    )


def test_handles_empty_input(spark, model):
    assert not collect_retained_rows(drop_low_quality(documents(spark, []), model))
    untrained = train_line_model(documents(spark, []), labels(spark, []))
    assert scores(spark, untrained, [make_prose(1), None]) == pytest.approx([0.5, 0])
