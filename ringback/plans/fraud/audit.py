"""Sales audits: reconciliation against registrations and sampling for a second call."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, sha2, struct, when

from ringback.config import REPORTING_DATE
from ringback.functions.expressions import any_of
from ringback.functions.phones import phone_key
from ringback.functions.serials import base_serial
from ringback.functions.text import fold, null_if_skipped, null_to_empty, empty_to_null
from ringback.operators.columns import union_by_name
from ringback.operators.joins import lookup_join
from ringback.operators.sequences import running_row_number, with_running_aggregates
from ringback.sources.catalog import Sources

_COMPARED_FIELDS = ("phone", "serial", "leader")


def reconcile_registrations(sales: DataFrame, registrations: DataFrame) -> DataFrame:
    """Compare each sale with its registration, keeping unmatched rows from both sides.

    A comparison is null if either value is missing, and does not count as a mismatch.
    """
    sold = sales.select(
        col("id").alias("sale_id"), "survey_id", _comparison_struct().alias("sold")
    )
    registered = registrations.select(
        col("id").alias("survey_id"),
        col("id").alias("registration_id"),
        _comparison_struct().alias("registered"),
    )
    # Avoid a full outer join, which cannot distribute a skewed join key across tasks.
    unmatched = registered.join(
        sold.select("survey_id").distinct(), "survey_id", "left_anti"
    )
    combined = union_by_name(
        [
            lookup_join(sold, registered, "survey_id", ["sale_id"]),
            unmatched.select("registration_id"),
        ]
    )

    matches = {
        field: col("sold")[field] == col("registered")[field]
        for field in _COMPARED_FIELDS
    }
    outcome = (
        when(col("sale_id").isNull(), "registration_only")
        .when(col("survey_id").isNull(), "no_reference")
        .when(col("registration_id").isNull(), "unknown_registration")
        .when(any_of(~is_match for is_match in matches.values()), "differs")
        .otherwise("agrees")
    )
    return combined.select(
        "sale_id",
        "registration_id",
        outcome.alias("outcome"),
        *(is_match.alias(f"{field}_agrees") for field, is_match in matches.items()),
    )


def draw_audit_sample(
    sales: DataFrame, run_date: date, sales_per_sample: int = 20
) -> DataFrame:
    """Sample ``1 / sales_per_sample`` of each agent's verified sales, rounded up.

    Sales are selected in order of the SHA-256 hash of ``<run date>:<id>``, so an auditor can
    reproduce the sample without Spark.
    """
    sample_hash = sha2(
        concat(lit(f"{run_date.isoformat()}:"), col("id").cast("string")), 256
    )
    verified = sales.filter("is_verified").select(
        col("id").alias("sale_id"),
        fold(null_to_empty(col("cx_agent"))).alias("agent"),
        "main_contact",
        sample_hash.alias("ticket"),
    )
    agent_counts = verified.groupBy("agent").agg(count("*").alias("agent_sales"))
    ranked = with_running_aggregates(
        verified, ["agent"], ["ticket"], draw_no=running_row_number()
    )
    return (
        lookup_join(ranked, agent_counts, "agent", ["sale_id"], key_source=verified)
        .filter((col("draw_no") - 1) * sales_per_sample < col("agent_sales"))
        .select("sale_id", "agent", "agent_sales", "draw_no", "main_contact")
    )


def sales_registration_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales and registrations in both directions, comparing phone, serial and leader."""
    sources = Sources.from_folder(spark, data_dir)
    return reconcile_registrations(sources.sales(), sources.registrations)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of each agent's verified sales for a second call."""
    return draw_audit_sample(
        Sources.from_folder(spark, data_dir).sales(), REPORTING_DATE
    )


def _comparison_struct() -> Column:
    """Build a struct of the normalized fields to reconcile, with empty values set to null."""
    return struct(
        phone_key(col("main_contact")).alias("phone"),
        empty_to_null(base_serial(col("sn_mod"))).alias("serial"),
        empty_to_null(fold(null_if_skipped(col("team_leader")))).alias("leader"),
    )
