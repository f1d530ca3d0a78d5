"""Customer contact details: the phone directory and each sale's corrected name and phones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from ringback.functions.phones import digits_only, has_min_digits, phone_key
from ringback.functions.text import full_name, empty_to_null, strip
from ringback.operators.columns import union_by_name
from ringback.plans.checklists.items import with_checklist
from ringback.sources import schemas
from ringback.sources.catalog import Sources

# Maps each source table containing customer phones to its row count column in the directory.
PHONE_SOURCES = {
    schemas.CALLS: "call_rows",
    schemas.CASES: "sale_rows",
    schemas.CONTACTS: "contact_rows",
    schemas.REGISTRATIONS: "registration_rows",
    schemas.ARCHIVE: "archive_rows",
}


def build_directory(sources: Sources) -> DataFrame:
    """Return each normalized phone's source row counts, raw format count and most common format."""
    count_cols = list(PHONE_SOURCES.values())
    raw_phones = union_by_name(
        sources.phones(table).withColumn(count_col, lit(1))
        for table, count_col in PHONE_SOURCES.items()
    )
    format_counts = raw_phones.groupBy("raw_phone").agg(
        count("*").alias("rows"),
        *(count(count_col).alias(count_col) for count_col in count_cols),
    )
    most_common_format = F.min(struct(-col("rows"), "raw_phone"))["raw_phone"]
    return (
        format_counts.filter(has_min_digits(col("raw_phone")))
        .groupBy(digits_only(col("raw_phone")).alias("phone"))
        .agg(
            *(F.sum(count_col).alias(count_col) for count_col in count_cols),
            count("*").alias("spellings"),
            most_common_format.alias("usual_spelling"),
        )
    )


def apply_corrections(sales: DataFrame) -> DataFrame:
    """Apply the checklist corrections that agents made on calls to each sale's name and phones."""

    def get_correction(item: str) -> Column:
        return col("checklist")[item]["update_to"]

    original = {
        "name": empty_to_null(full_name(col("first_name"), col("last_name"))),
        "phone": phone_key(col("main_contact")),
        "alternative_phone": phone_key(col("alternative_phone_label")),
    }
    corrections = {
        "name": empty_to_null(strip(get_correction("customer_name"))),
        "phone": phone_key(get_correction("phone")),
        "alternative_phone": phone_key(get_correction("alternative_phone_number")),
    }
    corrected = {
        field: coalesce(corrections[field], original[field]) for field in original
    }
    changed_count = sum(
        (~corrected[field].eqNullSafe(original[field])).cast("int")
        for field in original
    )
    return with_checklist(sales).select(
        col("id").alias("sale_id"),
        *(value.alias(field) for field, value in corrected.items()),
        changed_count.alias("changed_fields"),
    )


def phone_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every phone in the five customer sources, with source counts and format statistics."""
    return build_directory(Sources.from_folder(spark, data_dir))


def corrected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's customer name and phones with corrections from calls applied."""
    return apply_corrections(Sources.from_folder(spark, data_dir).sales())
