"""Referential integrity, phone and timestamp order checks to run before a refresh."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from ringback.functions.phones import has_min_digits
from ringback.operators.columns import union_by_name
from ringback.operators.joins import skew_join
from ringback.sources import schemas
from ringback.sources.catalog import Sources
from ringback.sources.scratch import scratch_path
from ringback.sources.tables import Table


@dataclass(frozen=True)
class ForeignKeyCheck:
    """Check that a column references an id in the ``target`` table. Nulls fail."""

    table: str
    column: str
    target: str

    def failing(self, sources: Sources) -> DataFrame:
        """Return rows with a null or unmatched foreign key."""
        df = sources.table(self.table).select("id", self.column)
        target_ids = sources.table(self.target).select(col("id").alias(self.column))
        return skew_join(df, target_ids, [self.column], "left_anti", ["id"])


@dataclass(frozen=True)
class HasPhoneCheck:
    """Check that the table's phone column contains at least one digit."""

    table: str

    def failing(self, sources: Sources) -> DataFrame:
        """Return rows whose phone has no digits."""
        df = sources.table(self.table)
        return df.filter(~has_min_digits(col(schemas.phone_column(df.columns))))


@dataclass(frozen=True)
class NotBeforeCreationCheck:
    """Check that a timestamp does not precede the row's ``created_at``. Nulls pass."""

    table: str
    column: str

    def failing(self, sources: Sources) -> DataFrame:
        """Return rows whose timestamp precedes ``created_at``."""
        return sources.table(self.table).filter(col(self.column) < col("created_at"))


CHECKS = {
    "response_contact": ForeignKeyCheck(
        schemas.RESPONSES, "contact_id", schemas.CONTACTS
    ),
    "response_question": ForeignKeyCheck(
        schemas.RESPONSES, "survey_question_id", schemas.QUESTIONS
    ),
    "question_survey": ForeignKeyCheck(schemas.QUESTIONS, "survey_id", schemas.SURVEYS),
    "sale_registration": ForeignKeyCheck(
        schemas.CASES, "survey_id", schemas.REGISTRATIONS
    ),
    "call_phone": HasPhoneCheck(schemas.CALLS),
    "sale_phone": HasPhoneCheck(schemas.CASES),
    "contact_phone": HasPhoneCheck(schemas.CONTACTS),
    "call_time_order": NotBeforeCreationCheck(schemas.CALLS, "updated_at"),
    "sale_time_order": NotBeforeCreationCheck(schemas.CASES, "last_call_time"),
}


def find_violations(sources: Sources) -> DataFrame:
    """Return ``table_name``, ``id`` and ``check_name`` for each source row and failed check."""
    return union_by_name(
        check.failing(sources).select(
            lit(check.table).alias("table_name"), "id", lit(name).alias("check_name")
        )
        for name, check in CHECKS.items()
    )


def summarize_violations(sources: Sources, violations: DataFrame) -> DataFrame:
    """Return checked and failed row counts and the lowest failed id per check, even if it passed."""

    def count_checked_rows(table: str) -> DataFrame:
        check_names = [name for name, check in CHECKS.items() if check.table == table]
        count_df = sources.table(table).agg(count("*").alias("rows"))
        return count_df.withColumn("check_name", explode(lit(check_names)))

    tables = sorted({check.table for check in CHECKS.values()})
    return (
        union_by_name([violations, *map(count_checked_rows, tables)])
        .groupBy("check_name")
        .agg(
            F.max("rows").alias("checked_rows"),
            count("table_name").alias("failed_rows"),
            F.min("id").alias("lowest_failed_id"),
        )
    )


def source_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the violations to a table and return a summary of each check."""
    sources = Sources.from_folder(spark, data_dir)
    violations_table = Table(spark, scratch_path(spark, "integrity-findings"))
    return summarize_violations(
        sources, violations_table.replace(find_violations(sources))
    )
