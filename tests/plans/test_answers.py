"""Tests of pivoting and unpivoting survey answers."""

import logging

import pytest

from ringback.errors import AnswerConflictError
from ringback.plans.surveys.answers import (
    find_conflicts,
    join_answers,
    last_answers,
    unpivot_answers,
    pivot_all_answers,
)
from ringback.sources.tables import Table
from tests.support.frames import (
    contact,
    question,
    make_response,
    collect_sorted,
    make_sources,
)


def make_survey_sources(spark, source_dir, question_texts, responses):
    questions = [question(59 + n, text) for n, text in enumerate(question_texts)]
    contacts = [contact(1, "+1"), contact(2, "+1"), contact(3, "1")]
    return make_sources(
        spark, source_dir, questions=questions, responses=responses, contacts=contacts
    )


def test_any_question_text_round_trips_as_column_name(spark, tmp_path):
    texts = ["", "In use?", "No. of `stoves`", "in use?", "phone"]
    responses = [make_response(n, 59 + n, 1, f"answer {n}") for n in range(len(texts))]
    wide_df = pivot_all_answers(
        last_answers(make_survey_sources(spark, tmp_path, texts, responses))
    )
    assert wide_df.columns[2:] == [
        "_",
        "In use?",
        "No. of `stoves`",
        "in use?_",
        "phone_",
    ]
    long_df = unpivot_answers(Table(spark, tmp_path / "wide").replace(wide_df))
    assert collect_sorted(long_df) == [
        ("+1", "1", text, f"answer {n}") for n, text in enumerate(texts)
    ]


def test_keeps_latest_response_even_if_null_and_reports_conflicts(
    spark, tmp_path, caplog
):
    responses = [
        make_response(1, 59, 1, "Wood"),
        make_response(2, 59, 2, None),
        make_response(3, 59, 3, "Gas"),
    ]
    sources = make_survey_sources(spark, tmp_path, ["Fuel"], responses)
    answers = join_answers(sources)
    latest = last_answers(sources)
    with caplog.at_level(logging.WARNING):
        assert collect_sorted(pivot_all_answers(latest)) == [
            ("+1", "1", None),
            ("1", "1", "Gas"),
        ]
    assert "1 combinations of phone and question" in caplog.text
    assert collect_sorted(find_conflicts(answers)) == [
        ("+1", "Fuel", 2, 2, 2, "Wood", None)
    ]
    with pytest.raises(AnswerConflictError):
        find_conflicts(answers, strict=True)


def test_strict_mode_accepts_answers_without_conflicts(spark, tmp_path):
    answers = join_answers(
        make_survey_sources(
            spark, tmp_path, ["Fuel"], [make_response(1, 59, 1, "Wood")]
        )
    )
    assert find_conflicts(answers, strict=True).isEmpty()


def test_pivot_of_empty_responses_has_no_question_columns(spark, tmp_path):
    wide_df = pivot_all_answers(
        last_answers(make_survey_sources(spark, tmp_path, ["Fuel"], []))
    )
    assert wide_df.columns == ["raw_phone", "phone"]
    assert unpivot_answers(wide_df).isEmpty()
