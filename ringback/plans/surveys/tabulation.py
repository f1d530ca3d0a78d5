"""Answer distributions and completion metrics across all questionnaires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    transform,
    try_divide,
)

from ringback.functions.labels import choice
from ringback.functions.text import list_options
from ringback.operators.joins import skew_join
from ringback.operators.ranking import latest_per_key
from ringback.operators.summaries import with_group_totals
from ringback.sources.catalog import Sources
from ringback.sources.scratch import materialize

# Raw answer values that indicate a skipped question.
_SKIPPED_ANSWERS = ("", "blank", "[]", "['blank']")


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response per contact and question, excluding null contact ids."""
    with_contact_id = responses.filter(col("contact_id").isNotNull())
    return latest_per_key(with_contact_id, ["contact_id", "survey_question_id"], ["id"])


def tabulate_choices(questions: DataFrame, responses: DataFrame) -> DataFrame:
    """Count contacts per question and choice, with their share of those who selected any choice.

    A multi-select answer counts toward each option, so a question's shares may sum to more than 1.
    """
    choices = array_distinct(
        array_compact(transform(list_options(col("answer")), choice))
    )
    counts = (
        get_latest_responses(responses)
        .select(
            col("survey_question_id").alias("question_id"),
            posexplode(choices).alias("place", "choice"),
        )
        .groupBy("question_id", "choice")
        # Each contact with a choice has exactly one at position 0, so these sum to the denominator.
        .agg(
            count("*").alias("contact_count"),
            count_if(col("place") == 0).alias("firsts"),
        )
    )
    counts = materialize(counts, "choice-counts")
    with_totals = with_group_totals(
        counts, ["question_id"], ["choice"], respondents=F.sum("firsts")
    )
    question_texts = questions.select(col("id").alias("question_id"), "question")
    return skew_join(
        with_totals,
        question_texts,
        ["question_id"],
        spread_by=["choice"],
        key_source=counts,
    ).select(
        "question_id",
        "choice",
        "question",
        "contact_count",
        (col("contact_count") / col("respondents")).alias("share"),
    )


def measure_completion(sources: Sources) -> DataFrame:
    """Count contacts who started each survey and reached, answered or stopped at each question."""
    survey_questions = sources.questions.select(
        col("id").alias("question_id"), "survey_id"
    ).join(sources.surveys.withColumnRenamed("id", "survey_id"), "survey_id")
    is_answered = coalesce(~col("answer").isin(*_SKIPPED_ANSWERS), lit(False))
    # Deduplicate responses to one row per contact and question.
    deduplicated = sources.responses.groupBy(
        "contact_id", col("survey_question_id").alias("question_id")
    ).agg(bool_or(is_answered).alias("is_answered"))
    matched = deduplicated.join(
        sources.contacts.select(col("id").alias("contact_id")), "contact_id"
    )
    with_survey_id = skew_join(
        matched,
        sources.questions.select(col("id").alias("question_id"), "survey_id"),
        ["question_id"],
        spread_by=["contact_id"],
    )

    last_question_id = F.max("question_id").over(
        Window.partitionBy("contact_id", "survey_id")
    )
    counts = (
        with_survey_id.withColumn("is_last", col("question_id") == last_question_id)
        .groupBy("question_id")
        .agg(
            count("*").alias("reached"),
            count_if("is_answered").alias("answered"),
            count_if("is_last").alias("stopped_here"),
        )
    )
    # Every contact who started a survey stopped at exactly one of its questions.
    started_count = F.sum("stopped_here").over(Window.partitionBy("survey_id"))
    metric_cols = ["reached", "answered", "stopped_here"]
    return (
        survey_questions.join(counts, "question_id", "left")
        .fillna(0, metric_cols)
        .select(
            "question_id",
            "survey_id",
            "title",
            started_count.alias("started"),
            *metric_cols,
        )
        .withColumn("answer_rate", try_divide("answered", "started"))
    )


def answer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's answer distribution, exploding multi-select answers into options."""
    sources = Sources.from_folder(spark, data_dir)
    return tabulate_choices(sources.questions, sources.responses)


def survey_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completion and drop-off metrics for each question in each questionnaire."""
    return measure_completion(Sources.from_folder(spark, data_dir))
