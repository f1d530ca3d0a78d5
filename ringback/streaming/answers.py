"""Streaming job that maintains each respondent's latest survey answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from ringback.functions.text import clean_cell
from ringback.plans.surveys.answers import last_answers
from ringback.sources import schemas
from ringback.sources.catalog import filter_after_cutoff
from ringback.sources.scratch import materialize
from ringback.sources.tables import KeyedTable, Table
from ringback.streaming.runner import StreamJob, run_backfill

_ANSWER_KEY_COLUMNS = ["raw_phone", "question"]


class LatestAnswers(StreamJob):
    """Maintain the latest answer and the response count per raw phone and question."""

    reads = (schemas.RESPONSES,)

    @property
    def table(self) -> KeyedTable:
        """Output table with one row per raw phone and question text."""
        return KeyedTable(
            self.spark,
            f"{self.home}/answers",
            _ANSWER_KEY_COLUMNS,
            bucket_by=["raw_phone"],
        )

    @property
    def contacts(self) -> Table:
        """Lookup table of contacts created since the cutoff."""
        return Table(self.spark, f"{self.home}/contacts", bucket_by=["id"])

    def prepare(self) -> None:
        self.contacts.replace(filter_after_cutoff(self.sources.contacts, self.rules))

    def changes(self, responses: DataFrame) -> DataFrame:
        return responses.withColumn("answer", clean_cell(col("answer")))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        contacts = self.contacts.read(
            touched_by=batch_df.select(col("contact_id").alias("id"))
        )
        sources = self.sources.replacing(
            {schemas.RESPONSES: batch_df, schemas.CONTACTS: contacts}
        )
        answers = last_answers(sources, self.rules)
        latest_aggs = {
            "response_id": F.max("response_id"),
            "answer": max_by("answer", "response_id"),
        }
        updates = answers.groupBy(*_ANSWER_KEY_COLUMNS).agg(
            *(expr.alias(name) for name, expr in latest_aggs.items()),
            F.sum("responses").alias("response_count"),
        )
        updates = materialize(updates, "new-answers")
        self.table.accumulate(
            updates, batch_id, **latest_aggs, response_count=F.sum("response_count")
        )

    def read(self) -> DataFrame:
        return self.table.read()


def stream_latest_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all responses and return each respondent's latest answers."""
    return run_backfill(LatestAnswers, spark, data_dir)
