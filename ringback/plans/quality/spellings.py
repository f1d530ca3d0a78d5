"""Reports of distinct raw values with their cleaned values and row counts.

These reports show which values a cleaning rule discards, and so when its mappings need extending.
Rows are aggregated before cleaning, so a rule runs once per distinct value rather than per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from ringback.functions.dates import format_name, parse_timestamp
from ringback.functions.labels import normalize_status, standard_country
from ringback.functions.numbers import clean_id, to_integer, zero_if_missing
from ringback.functions.phones import digits_only, strip_plus, subscriber_number
from ringback.functions.text import clean_cell, full_name, split_name
from ringback.operators.columns import union_by_name
from ringback.operators.joins import lookup_join
from ringback.sources.catalog import Sources
from ringback.sources.scratch import materialize


def count_raw_values(
    df: DataFrame, column: str, value_alias: str, count_alias: str = "row_count"
) -> DataFrame:
    """Count rows per distinct value of ``column``, including null, aliased as ``value_alias``."""
    return df.groupBy(col(column).alias(value_alias)).agg(count("*").alias(count_alias))


def parse_date_columns(tables_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Return the matched format and parsed timestamp of each distinct string per date column."""
    date_strings = union_by_name(
        df.select(lit(column).alias("column_name"), col(column).alias("raw_text"))
        for column, df in tables_by_column.items()
    )
    raw = col("raw_text")
    return (
        date_strings.groupBy("column_name", "raw_text")
        .agg(count("*").alias("row_count"))
        .withColumns({"format_name": format_name(raw), "parsed": parse_timestamp(raw)})
        .withColumn("parsed_date", col("parsed").cast("date"))
    )


def sheet_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the format, if any, that matches each date string in sales and archived sheets."""
    sources = Sources.from_folder(spark, data_dir)
    return parse_date_columns(
        {
            "start": sources.cases,
            "start_date": sources.archive,
            "call_max_date": sources.archive,
        }
    )


def country_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw country values in cases with their standardized name, or null if unmapped."""
    cases = Sources.from_folder(spark, data_dir).cases
    return count_raw_values(cases, "country", "raw_country", "sale_count").select(
        "raw_country",
        standard_country(col("raw_country")).alias("country"),
        "sale_count",
    )


def attempt_count_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sheet's attempt counts as integers and as published in the master table."""
    raw = col("raw_attempts")
    return (
        Sources.from_folder(spark, data_dir)
        .archive.groupBy("source_callsheet", col("call_attempts").alias("raw_attempts"))
        .agg(count("*").alias("row_count"))
        .withColumns({"attempts": to_integer(raw), "published": zero_if_missing(raw)})
    )


def status_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw call outcomes in sales and archived sheets with their master table status.

    Sales outcomes pass through the detail table, which cleans its values. Archived ones do not.
    """
    sources = Sources.from_folder(spark, data_dir)
    raw = col("raw_status")
    return union_by_name(
        count_raw_values(df, column, "raw_status").select(
            lit(source).alias("source"),
            "*",
            normalize_status(status).alias("call_status"),
        )
        for source, df, column, status in (
            ("archive", sources.archive, "call_status", raw),
            ("sales", sources.sales(), "recent_disposition", clean_cell(raw)),
        )
    )


def answer_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw answers with their detail table values: lists unwrapped, skipped answers null."""
    responses = Sources.from_folder(spark, data_dir).responses
    return count_raw_values(responses, "answer", "raw_answer").withColumn(
        "answer", clean_cell(col("raw_answer"))
    )


def caller_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call log names as split in the detail table and recombined in the master table."""
    first_name, last_name = map(clean_cell, split_name(col("raw_name")))
    return (
        count_raw_values(Sources.from_folder(spark, data_dir).calls, "name", "raw_name")
        .withColumns({"first_name": first_name, "last_name": last_name})
        .withColumn("name", full_name(col("first_name"), col("last_name")))
    )


def contact_phone_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report survey contact phones and whether their answers join to the detail table.

    The join key is ``answer_key``, which must equal the cleaned phone of a sale. For unmatched
    phones, ``reason`` is ``formatting`` if a sale has the same digits, ``prefix`` if one has the
    same subscriber number, and ``no_sale`` otherwise. ``went_through_float`` flags phones ending
    in ``.0``, which adds an extra digit to every join key.
    """
    sources = Sources.from_folder(spark, data_dir)
    raw = col("raw_phone")
    phones = count_raw_values(
        sources.contacts.dropna(subset="phone"), "phone", "raw_phone"
    )
    phones = phones.withColumns(
        {"answer_key": strip_plus(raw), "digits": digits_only(raw)}
    )
    subscriber = subscriber_number(col("digits")).alias("subscriber")
    phones = materialize(phones.select("*", subscriber), "phone-spellings")

    sale_phones = (
        sources.sales()
        .select(digits_only(col("main_contact")).alias("digits"))
        .distinct()
    )
    subscribers = sale_phones.select(subscriber, lit("prefix").alias("near")).distinct()
    joined = lookup_join(
        phones, sale_phones.withColumn("sold", lit(True)), "digits", ["raw_phone"]
    )
    joined = lookup_join(
        joined, subscribers, "subscriber", ["raw_phone"], key_source=phones
    )

    is_match = col("sold").isNotNull() & (col("answer_key") == col("digits"))
    formatting_reason = when(col("sold") & (col("digits") != ""), "formatting")
    return joined.select(
        *phones.drop("subscriber").columns,
        is_match.alias("reaches_detail"),
        when(~is_match, coalesce(formatting_reason, "near", lit("no_sale"))).alias(
            "reason"
        ),
        (clean_id(raw) != raw).alias("went_through_float"),
    )
