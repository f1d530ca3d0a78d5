"""Answers to the reported survey questions, keyed by respondent phone."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from ringback.config import DEFAULT_RULES, Rules
from ringback.errors import AnswerConflictError
from ringback.functions.expressions import named
from ringback.functions.phones import digits_only, has_min_digits, strip_plus
from ringback.functions.text import clean_cell
from ringback.operators.columns import collect_headers
from ringback.operators.joins import semi_join, skew_join
from ringback.operators.ranking import latest_per_key
from ringback.sources.catalog import Sources, filter_after_cutoff
from ringback.sources.scratch import materialize, scratch_path
from ringback.sources.tables import Table

log = logging.getLogger(__name__)

_KEY_COLUMNS = ("raw_phone", "phone")


def select_questions(questions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select the questions to report: those with a configured id and questionnaire, and a text."""
    is_included = col("id").between(*rules.question_range) | col("id").isin(
        *rules.extra_questions
    )
    return questions.filter(
        is_included
        & col("survey_id").isin(*rules.questionnaires)
        & col("question").isNotNull()
    )


def join_answers(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per response to a reported question from a post-cutoff contact with a phone.

    The columns are ``raw_phone``, ``question``, ``response_id``, ``contact_id`` and ``answer``.
    """
    responses = _reported_responses(sources, rules)
    contacts = _respondent_phones(sources, rules)
    return skew_join(responses, contacts, ["contact_id"], spread_by=["id"]).select(
        "raw_phone", "question", col("id").alias("response_id"), "contact_id", "answer"
    )


def last_answers(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the latest :func:`join_answers` row and ``responses`` count per contact and question.

    Aggregating before the join leaves no hot keys to salt, so the responses are scanned once.
    """
    latest = (
        _reported_responses(sources, rules)
        .groupBy("contact_id", "question")
        .agg(
            F.max("id").alias("response_id"),
            max_by("answer", "id").alias("answer"),
            count("*").alias("responses"),
        )
    )
    return latest.join(_respondent_phones(sources, rules), "contact_id")


def count_duplicate_answers(answers: DataFrame) -> DataFrame:
    """Count the phones with multiple responses to each question in :func:`last_answers` output."""
    counts = answers.groupBy("raw_phone", "question").agg(
        F.sum("responses").alias("count")
    )
    return counts.groupBy("question").agg(
        count_if(col("count") > 1).alias("repeated_cells")
    )


def report_duplicate_answers(
    duplicate_count: int, rules: Rules = DEFAULT_RULES
) -> None:
    """Log the number of duplicated (phone, question) pairs, or raise if the rules forbid them."""
    message = (
        f"{duplicate_count} combinations of phone and question have several responses"
    )
    if duplicate_count and rules.repeated_answers == "error":
        raise AnswerConflictError(message)
    log.log(logging.WARNING if duplicate_count else logging.INFO, message)


def pivot_answers(answers: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per raw phone, with its latest answer to each question in ``columns``.

    The latest response is used even if its answer is null. ``phone`` is the raw phone without a
    leading ``+``.
    """
    # Question texts make unsafe column names, so pivot on their positions.
    question_texts = array(*map(lit, columns)).cast("array<string>")
    positions = range(1, len(columns) + 1)
    pivoted = (
        answers.withColumn("place", array_position(question_texts, col("question")))
        .groupBy("raw_phone")
        .pivot("place", list(positions))
        .agg(max_by("answer", "response_id"))
    )
    return pivoted.select(
        "raw_phone",
        strip_plus(col("raw_phone")).alias("phone"),
        *(
            named(str(position)).alias(name, metadata={"question": question})
            for position, (question, name) in zip(positions, columns.items())
        ),
    )


def pivot_all_answers(answers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pivot :func:`last_answers` output on all its questions, using their texts as column names."""
    answers = materialize(answers, "last-answers")
    question_stats = collect_headers(count_duplicate_answers(answers))
    report_duplicate_answers(sum(row.repeated_cells for row in question_stats), rules)
    return pivot_answers(
        answers, _build_unique_headers([row.question for row in question_stats])
    )


def unpivot_answers(pivoted: DataFrame) -> DataFrame:
    """Unpivot :func:`pivot_answers` output to one row per raw phone and question, keeping nulls."""
    answer_structs = [
        struct(lit(field.metadata["question"]), named(field.name).alias("answer"))
        for field in pivoted.schema
        if "question" in field.metadata
    ]
    answer_array = array(*answer_structs).cast(
        "array<struct<question:string,answer:string>>"
    )
    return pivoted.select(*_KEY_COLUMNS, inline(answer_array))


def find_conflicts(answers: DataFrame, strict: bool = False) -> DataFrame:
    """The combinations of phone and question with several responses, and how these differ.

    With ``strict``, raises :class:`AnswerConflictError` if there is any.
    """
    conflicts = (
        answers.groupBy("raw_phone", "question")
        .agg(
            count("*").alias("response_count"),
            count_distinct("contact_id").alias("contact_count"),
            # Wrap in a struct so that a null answer counts as a distinct value.
            count_distinct(struct("answer")).alias("distinct_answers"),
            min_by("answer", "response_id").alias("first_answer"),
            max_by("answer", "response_id").alias("last_answer"),
        )
        .filter(col("response_count") > 1)
    )
    if strict:
        report_duplicate_answers(conflicts.count(), Rules(repeated_answers="error"))
    return conflicts


def join_answers_on_phone_digits(sales: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the latest answer per sale and question, using the digits-only phone as the join key.

    ``recovered`` flags answers that the detail table misses because it only strips a leading ``+``.
    """
    normalized = answers.filter(has_min_digits(col("raw_phone"))).withColumn(
        "phone", digits_only(col("raw_phone"))
    )
    latest = latest_per_key(normalized, ["phone", "question"], ["response_id"]).select(
        "phone",
        "question",
        clean_cell(col("answer")).alias("answer"),
        (strip_plus(col("raw_phone")) != col("phone")).alias("recovered"),
    )
    sale_keys = sales.select(
        col("id").alias("sale_id"), digits_only(col("main_contact")).alias("phone")
    )
    joined = skew_join(
        sale_keys, materialize(latest, "answers"), ["phone"], spread_by=["sale_id"]
    )
    return joined.select("sale_id", "question", "phone", "answer", "recovered")


def survey_answer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reported responses with question and phone, before deduplication or pivoting."""
    return join_answers(Sources.from_folder(spark, data_dir))


def survey_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct post-cutoff contacts who responded to a reported question."""
    sources = Sources.from_folder(spark, data_dir)
    questions = select_questions(sources.questions).select(
        col("id").alias("survey_question_id")
    )
    responses = semi_join(sources.responses, questions, "survey_question_id", ["id"])
    respondent_ids = responses.select(col("contact_id").alias("id")).distinct()
    return (
        filter_after_cutoff(sources.contacts)
        .join(respondent_ids, "id", "left_semi")
        .drop("created_at")
    )


def survey_answers_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pivoted answers table and return its contents in long format."""
    pivoted = pivot_all_answers(last_answers(Sources.from_folder(spark, data_dir)))
    return unpivot_answers(
        Table(spark, scratch_path(spark, "survey-answers")).replace(pivoted)
    )


def answer_conflicts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return phones with multiple responses to a question, which a strict pivot would reject."""
    return find_conflicts(join_answers(Sources.from_folder(spark, data_dir)), strict)


def answers_by_clean_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's survey answers, including those that only match on a normalized phone."""
    sources = Sources.from_folder(spark, data_dir)
    return join_answers_on_phone_digits(sources.sales(), join_answers(sources))


def _reported_responses(sources: Sources, rules: Rules) -> DataFrame:
    questions = select_questions(sources.questions, rules).select(
        col("id").alias("survey_question_id"), "question"
    )
    # Question ids are unique and limited to those in the rules, which bounds the broadcast size.
    return sources.responses.join(broadcast(questions), "survey_question_id")


def _respondent_phones(sources: Sources, rules: Rules) -> DataFrame:
    phone = digits_only(col("phone")) if rules.normalize_all_phones else col("phone")
    return (
        filter_after_cutoff(sources.contacts, rules)
        .filter(
            has_min_digits(col("phone"))
            if rules.normalize_all_phones
            else phone.isNotNull()
        )
        .select(col("id").alias("contact_id"), phone.alias("raw_phone"))
    )


def _build_unique_headers(questions: Sequence[str]) -> dict[str, str]:
    """Map question texts to column names, appending ``_`` on collisions (Spark ignores case)."""
    used_names = {"", *_KEY_COLUMNS}
    headers = {}
    for question in questions:
        header = question
        while header.lower() in used_names:
            header += "_"
        used_names.add(header.lower())
        headers[question] = header
    return headers
