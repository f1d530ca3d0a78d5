"""Tests for language identification: training on labelled texts and predicting from text alone."""

import pyarrow as pa
import pytest

from ringback.llm.language import identify_languages, train_filters
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    make_passage,
    to_multiset,
)


def labelled(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (lang, make_passage(seed, 80, lang)) for lang in SYLLABLES for seed in range(20)
    ]
    mixed_rows = [
        ("aa", f"{make_passage(seed, 400)} {make_passage(seed, 20, 'bb')}")
        for seed in range(20)
    ]
    return labelled(
        spark, [*rows, *mixed_rows, (None, "zzz"), ("dd", None), ("ee", "12 34")]
    )


@pytest.fixture(scope="module")
def filters(training):
    return train_filters(training)


def predict_languages(filters, texts):
    return filters.predict(pa.array(texts)).field("lang_pred").to_pylist()


def test_classifies_unseen_texts_despite_mixed_language_training_data(filters):
    assert sorted(filters.languages) == list(SYLLABLES)
    for language in SYLLABLES:
        texts = [make_passage(seed, 6, language).upper() for seed in range(100, 130)]
        assert set(predict_languages(filters, texts)) == {language}


def test_prediction_uses_full_text_regardless_of_slice_size(filters, monkeypatch):
    texts = pa.array(
        [f"{make_passage(1, 5_000)} {make_passage(2, 20_000, 'cc')}", "ka"]
    )
    baseline = filters.predict(texts)
    monkeypatch.setattr("ringback.llm.language.SLICE_BYTES", 1000)
    assert filters.predict(texts) == baseline
    assert baseline.field("lang_pred").to_pylist() == ["cc", "aa"]


def test_tie_resolves_to_language_with_most_training_text(filters):
    assert filters.predict(pa.array(["漢"])).to_pylist() == [
        {"lang_pred": "aa", "score": 0.0}
    ]


def test_prediction_corrects_for_saturated_filter_false_positives(spark):
    high_cardinality_text = " ".join(
        chr(0x4E00 + n) + chr(0x5E00 + n) for n in range(500)
    )
    filters = train_filters(
        labelled(spark, [("big", high_cardinality_text), ("aa", "ka lo mi")]),
        slot_bits=12,
    )
    assert filters.false_positive_rates[0] > 0.6
    prediction = filters.predict(pa.array([make_passage(7, 2_000)]))[0].as_py()
    assert prediction["lang_pred"] == "aa" and prediction["score"] < 0.6


def test_bitmasks_support_more_than_eight_languages(spark):
    rows = [(f"l{n:02}", f"{chr(0x430 + n) * 3} " * 5) for n in range(19)]
    filters = train_filters(labelled(spark, rows), slot_bits=14)
    assert predict_languages(filters, [text for _, text in rows]) == [
        lang for lang, _ in rows
    ]


def test_returns_prediction_for_every_edge_case_row(spark, filters):
    rows = [*make_edge_case_rows(), (1, "12 ?! 😀")]
    predictions = identify_languages(documents(spark, rows), filters).collect()
    assert to_multiset((row.doc_id, row.text) for row in predictions) == to_multiset(
        rows
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES) if has_letter else (row.lang_pred == "und")
        assert 0 <= row.score <= has_letter


def test_handles_empty_input(spark, filters):
    assert identify_languages(documents(spark, []), filters).collect() == []
    untrained = train_filters(labelled(spark, []))
    assert predict_languages(untrained, ["ka lo", ""]) == ["und", "und"]
