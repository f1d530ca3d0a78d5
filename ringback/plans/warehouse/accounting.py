"""Row count reconciliation: which source rows a refresh keeps or drops, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from ringback.config import DEFAULT_RULES, Rules
from ringback.functions.dates import timestamp_ntz_literal
from ringback.functions.phones import digits_only
from ringback.functions.serials import base_serial
from ringback.functions.text import empty_to_null
from ringback.operators.columns import union_by_name
from ringback.operators.joins import lookup_join
from ringback.plans.warehouse.detail import build_detail, get_latest_records
from ringback.plans.warehouse.master import (
    SHEET_COLUMNS,
    append_to_archive,
    normalize_sheet,
)
from ringback.sources import schemas
from ringback.sources.catalog import Sources, filter_sales


def reconcile_row_counts(
    calls: DataFrame, cases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count calls and cases by refresh outcome (``fate``); counts sum to each table's row count.

    Calls are ``undated``, ``before_cutoff``, ``no_sale``, ``superseded`` or ``shown``. Cases are
    ``other_type``, ``superseded`` or ``shown``. The shown case count equals the detail row count.
    """
    sales = filter_sales(cases, rules)
    call_counts = calls.groupBy("phone").agg(
        count("*").alias("calls"),
        count("created_at").alias("dated"),
        count_if(col("created_at") > timestamp_ntz_literal(rules.cutoff)).alias(
            "recent"
        ),
    )
    case_counts = cases.groupBy(col("main_contact").alias("phone")).agg(
        count("*").alias("cases"),
        count_if(col("verification_type") == rules.verification_type).alias("sales"),
    )
    matched_count = when(col("sales") > 0, col("recent"))
    per_phone = (
        call_counts.join(case_counts, "phone", "full")
        .withColumn("matched", matched_count)
        .drop("phone")
    )
    summary = union_by_name(
        [
            per_phone.agg(*(F.sum(name).alias(name) for name in per_phone.columns)),
            get_latest_records(calls, sales, rules).agg(
                count("*").alias("phones"), count_if("is_call").alias("won")
            ),
        ]
    )
    totals = {name: coalesce(F.max(name), lit(0)) for name in summary.columns}
    outcomes = [
        (schemas.CALLS, "undated", totals["calls"] - totals["dated"]),
        (schemas.CALLS, "before_cutoff", totals["dated"] - totals["recent"]),
        (schemas.CALLS, "no_sale", totals["recent"] - totals["matched"]),
        (schemas.CALLS, "superseded", totals["matched"] - totals["won"]),
        (schemas.CALLS, "shown", totals["won"]),
        (schemas.CASES, "other_type", totals["cases"] - totals["sales"]),
        (schemas.CASES, "superseded", totals["sales"] - totals["phones"]),
        (schemas.CASES, "shown", totals["phones"]),
    ]
    outcome_array = array(
        *(
            struct(lit(table), lit(outcome), row_count.alias("row_count"))
            for table, outcome, row_count in outcomes
        )
    )
    return summary.agg(outcome_array.alias("fates")).select(
        inline("fates").alias("table_name", "fate", "row_count")
    )


def find_superseded(
    calls: DataFrame, sales: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find sales superseded in the detail table by another sale with the same normalized phone.

    If ``same_serial`` is false, the dropped sale is for a different unit, which goes unreported.
    """
    sale_keys = sales.select(
        col("id").alias("sale_id"),
        digits_only(col("main_contact")).alias("phone"),
        empty_to_null(base_serial(col("sn_mod"))).alias("serial"),
    )
    retained_sales = (
        get_latest_records(calls, sales, rules)
        .join(sale_keys.drop("phone"), "sale_id")
        .select("phone", struct("sale_id", "serial").alias("shown"))
    )
    return (
        lookup_join(sale_keys, retained_sales, "phone", ["sale_id"])
        .filter(col("sale_id") != col("shown.sale_id"))
        .select(
            "sale_id",
            "phone",
            col("shown.sale_id").alias("shown_sale_id"),
            (col("serial") == col("shown.serial")).alias("same_serial"),
        )
    )


def find_duplicate_rows(sheet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find rows that are duplicates after normalization, with their count in ``copies``."""
    grouped = normalize_sheet(sheet, rules).groupBy(*SHEET_COLUMNS)
    return grouped.agg(count("*").alias("copies")).filter(col("copies") > 1)


def find_ambiguous_phones(registrations: DataFrame) -> DataFrame:
    """Find raw phones with multiple registrations, along with the latest one, which lookups use.

    Lookups join on the normalized phone, so raw phones with non-digit characters never match.
    """
    return (
        registrations.filter(col("main_contact") == digits_only(col("main_contact")))
        .groupBy("main_contact")
        .agg(
            count("*").alias("registration_count"),
            count_distinct(empty_to_null(base_serial(col("sn_mod")))).alias(
                "serial_count"
            ),
            F.max("id").alias("survey_id"),
            max_by("sn_mod", "id").alias("sn_mod"),
        )
        .filter(col("registration_count") > 1)
    )


def refresh_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls and cases kept in the detail table and those dropped at each stage."""
    sources = Sources.from_folder(spark, data_dir)
    return reconcile_row_counts(sources.calls, sources.cases)


def newest_record_per_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detail row's lineage: the latest sale or call, and its associated sale."""
    sources = Sources.from_folder(spark, data_dir)
    records = get_latest_records(sources.calls, sources.sales())
    return records.select("phone", "is_call", "id", "updated_at", "sale_id")


def superseded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales dropped when the detail table is deduplicated by phone."""
    sources = Sources.from_folder(spark, data_dir)
    return find_superseded(sources.calls, sources.sales())


def repeated_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive and detail rows that are deduplicated in the master call sheet."""
    sources = Sources.from_folder(spark, data_dir)
    return find_duplicate_rows(
        append_to_archive(sources.archive, build_detail(sources))
    )


def ambiguous_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phones that match multiple registrations in the master call sheet lookup."""
    return find_ambiguous_phones(Sources.from_folder(spark, data_dir).registrations)
