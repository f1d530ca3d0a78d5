"""Call dispositions, built by joining calls to sales on the raw phone string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ringback.config import DEFAULT_RULES, Rules
from ringback.functions.expressions import named
from ringback.functions.phones import digits_only
from ringback.functions.text import split_name
from ringback.operators.joins import many_to_many_join
from ringback.operators.ranking import latest_per_key
from ringback.sources.catalog import Sources, filter_after_cutoff

# Sale columns included in each call record, in the column order of the published tables.
RECORD_COLUMNS = (
    "survey_id",
    "country",
    "start",
    "activator_label",
    "activator_id",
    "survey_region",
    "survey_channel",
    "sn_mod",
    "product_name",
    "first_name",
    "alternative_phone_label",
    "residence_level1",
    "residence_level2",
    "residence_level3",
    "preferred_language_to_be_called",
    "submission_time",
    "territory_sales_manager",
    "team_leader",
    "processing_date",
    "created_at",
    "call_attempts",
    "notes",
    "is_verified",
    "last_name",
    "cx_agent",
    "follow_up_agent",
    "preferred_time_to_be_called",
    "preferred_time_to_be_called_cx",
    "status",
    "last_call_time",
    "recent_disposition",
    "priority",
    "verification_type",
    "biomass_prospect_delivery_date",
)


def join_calls_to_sales(calls: DataFrame, sales: DataFrame) -> DataFrame:
    """Join every call row to every sale with the same raw phone, dropping unmatched calls.

    ``call_id``, ``name`` and ``updated_at`` come from the call, all other columns from the sale.
    """
    calls = _prepare_calls_for_join(calls)
    sales = _prepare_sales_for_join(sales)
    joined = many_to_many_join(calls, sales, ["main_contact"], "call_id", "sale_id")
    return joined.select(
        *calls.columns, *map(named, sales.drop("main_contact").columns)
    )


def join_latest_calls_to_sales(
    calls: DataFrame, sales: DataFrame, every_phone: bool = False
) -> DataFrame:
    """Join the latest call to the highest-id sale for each raw phone.

    Unlike :func:`join_calls_to_sales`, both sides are deduplicated first for a one-to-one join: a
    placeholder phone with millions of calls and thousands of sales still yields a single row.

    With ``every_phone``, phones that were never called are kept, with a null ``has_call``. The
    sale columns are then ``sale_id``, ``survey_id`` and the phone's ``newest_sale``.
    """
    latest_calls = latest_per_key(
        _prepare_calls_for_join(calls), ["main_contact"], ["updated_at", "call_id"]
    )
    if every_phone:
        flagged_calls = latest_calls.withColumn("has_call", lit(True))
        joined = flagged_calls.join(
            _get_max_id_and_latest_sales(sales), "main_contact", "right"
        )
    else:
        max_id_sales = latest_per_key(
            _prepare_sales_for_join(sales), ["main_contact"], ["sale_id"]
        )
        joined = latest_calls.join(max_id_sales, "main_contact")
    return joined.withColumn("phone", digits_only(col("main_contact")))


def build_dispositions(
    calls: DataFrame, sales: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest call since the cutoff per normalized phone, with its sale's columns."""
    joined = join_latest_calls_to_sales(filter_after_cutoff(calls, rules), sales)
    first_name, last_name = split_name(col("name"))
    return (
        latest_per_key(joined, ["phone"], ["updated_at", "call_id", "sale_id"])
        .withColumns({"first_name": first_name, "last_name": last_name})
        .select(
            col("call_id").alias("id"),
            col("phone").alias("main_contact"),
            "updated_at",
            *RECORD_COLUMNS,
            "metadata",
            lit(rules.call_label).alias("source_callsheet"),
        )
    )


def call_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest verification call per customer phone, with its sale's attributes."""
    sources = Sources.from_folder(spark, data_dir)
    return build_dispositions(sources.calls, sources.sales())


def call_history_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every call row since the cutoff to every sale with the same raw phone."""
    sources = Sources.from_folder(spark, data_dir)
    return join_calls_to_sales(
        filter_after_cutoff(sources.calls),
        sources.sales().select(
            "id",
            "main_contact",
            "survey_id",
            "country",
            "sn_mod",
            "product_name",
            "cx_agent",
            "recent_disposition",
        ),
    ).withColumnRenamed("updated_at", "call_updated_at")


def _prepare_calls_for_join(calls: DataFrame) -> DataFrame:
    return calls.select(
        col("id").alias("call_id"),
        "updated_at",
        "name",
        col("phone").alias("main_contact"),
    )


def _prepare_sales_for_join(sales: DataFrame) -> DataFrame:
    return sales.drop("call_id", "sale_id", "updated_at", "name").withColumnRenamed(
        "id", "sale_id"
    )


def _get_max_id_and_latest_sales(sales: DataFrame) -> DataFrame:
    """Return the highest-id sale and the most recently updated sale per raw phone, in one pass."""
    sales_by_phone = sales.groupBy("main_contact").agg(
        F.max(struct(col("id").alias("sale_id"), "survey_id")).alias("last_sale"),
        F.max(struct("updated_at", "id", "survey_id")).alias("newest_sale"),
    )
    return sales_by_phone.select("main_contact", "last_sale.*", "newest_sale")
