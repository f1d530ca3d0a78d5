"""Preview the warehouse column names generated from source data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    encode,
    explode,
    format_string,
    lit,
    substring,
    try_validate_utf8,
)

from ringback.operators.columns import (
    MAX_IDENTIFIER_BYTES,
    column_name_of,
    union_by_name,
)
from ringback.operators.summaries import with_group_totals
from ringback.plans.checklists.items import COLUMN_TEMPLATES, distinct_items
from ringback.sources.catalog import Sources
from ringback.sources.scratch import materialize


def get_source_headers(questions: DataFrame, cases: DataFrame) -> DataFrame:
    """Return each ``source_text`` that can become a column name, with its ``origin``."""
    item_headers = array(
        *(format_string(template, "item") for template in COLUMN_TEMPLATES.values())
    )
    headers_by_origin = {
        "question": questions.select("question").dropna().distinct(),
        "checklist": distinct_items(cases).select(explode(item_headers)),
        "record": cases.sparkSession.tvf.explode(lit(cases.columns)),
    }
    return union_by_name(
        df.toDF("source_text").select(lit(origin).alias("origin"), "source_text")
        for origin, df in headers_by_origin.items()
    )


def find_collisions(headers: DataFrame) -> DataFrame:
    """Add each header's ``column_name`` and flag collisions before and after truncation."""
    names = headers.withColumn("column_name", column_name_of(col("source_text")))
    names = materialize(
        names.withColumn("cut", _truncate_identifier(col("column_name"))), "names"
    )
    is_duplicate = count("*") > 1
    names = with_group_totals(
        names, ["column_name"], ["source_text"], collides=is_duplicate
    )
    names = with_group_totals(
        names, ["cut"], ["source_text"], collides_when_cut=is_duplicate
    )
    return names.drop("cut")


def dynamic_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column names and collisions for questions, checklist items and sale fields."""
    sources = Sources.from_folder(spark, data_dir)
    return find_collisions(get_source_headers(sources.questions, sources.cases))


def _truncate_identifier(name: Column) -> Column:
    """Truncate to the identifier byte limit without splitting a UTF-8 character (up to 4 bytes)."""
    encoded = encode(name, "UTF-8")
    prefixes = (
        substring(encoded, 1, MAX_IDENTIFIER_BYTES - offset).cast("string")
        for offset in range(4)
    )
    return coalesce(*map(try_validate_utf8, prefixes))
