"""Explode checklists into rows or flatten them into columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    count_if,
    explode,
)

from ringback.functions.checklists import item_names, parse_checklist
from ringback.functions.expressions import named
from ringback.operators.columns import (
    collect_headers,
    column_name,
    require_unique_names,
)
from ringback.operators.partitioning import repartition_if_small
from ringback.operators.summaries import aggregate_grouping_sets
from ringback.sources.catalog import Sources
from ringback.sources.scratch import scratch_path
from ringback.sources.tables import Table

# Items that the master call sheet depends on. Their columns are always in the schema.
REQUIRED_ITEMS = ("serial_number", "phone", "customer_name", "alternative_phone_number")

# Column name template for each item field.
COLUMN_TEMPLATES = {
    "verified": "checklist_%s_verified_status",
    "update_to": "checklist_%s_updated_to",
}


def item_column(item: str, field: str) -> str:
    """Return the column name for an item's ``verified`` or ``update_to`` field."""
    return column_name(COLUMN_TEMPLATES[field] % item)


def item_columns(items: Iterable[str]) -> list[str]:
    """Return both column names for each item."""
    return [item_column(item, field) for item in items for field in COLUMN_TEMPLATES]


def item_values(checklist: Column, items: Iterable[str]) -> list[Column]:
    """Extract the values of a parsed checklist in :func:`item_columns` order."""
    return [checklist[item][field] for item in items for field in COLUMN_TEMPLATES]


def include_required_items(items: Iterable[str]) -> tuple[str, ...]:
    """Return the required items, followed by the remaining ``items`` in sorted order."""
    return (*REQUIRED_ITEMS, *sorted(set(items) - set(REQUIRED_ITEMS)))


def with_checklist(cases: DataFrame) -> DataFrame:
    """Replace ``metadata`` with the parsed ``checklist``, which is null if missing or invalid."""
    parsed = repartition_if_small(cases, "id").withColumn(
        "checklist", parse_checklist(col("metadata"))
    )
    return parsed.drop("metadata")


def distinct_items(cases: DataFrame) -> DataFrame:
    """Return the distinct ``item`` names across all valid checklists."""
    documents = repartition_if_small(cases.select("id", "metadata"), "id")
    return documents.select(
        explode(item_names(col("metadata"))).alias("item")
    ).distinct()


def explode_items(cases: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Explode checklists into one row per case and item name, keeping ``passthrough_cols``."""
    exploded = repartition_if_small(
        cases.select("id", "metadata", *passthrough_cols), "id"
    ).select(
        "id",
        *passthrough_cols,
        explode(parse_checklist(col("metadata"))).alias("item_name", "item"),
    )
    return exploded.select(
        col("id").alias("sale_id"),
        "item_name",
        col("item.index").alias("item_index"),
        "item.verified",
        "item.update_to",
        *passthrough_cols,
    )


def flatten_checklists(cases: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
    """Replace ``metadata`` with two columns per item, returning the DataFrame and the item names.

    Raises :class:`ColumnNameError` if two columns would have the same name.
    """
    items = include_required_items(
        row.item for row in collect_headers(distinct_items(cases))
    )
    passthrough_cols = cases.drop("metadata").columns
    require_unique_names([*passthrough_cols, *item_columns(items)])
    parsed = repartition_if_small(cases, "id").withColumn(
        "metadata", parse_checklist(col("metadata"))
    )
    flattened = parsed.select(
        *map(named, passthrough_cols), *item_values(col("metadata"), items)
    )
    return flattened.toDF(*passthrough_cols, *item_columns(items)), items


def compute_item_rates(sales: DataFrame) -> DataFrame:
    """Compute each item's failure rate and correction count by product, channel, both and overall."""
    grains = {
        "both": ["item_name", "product_name", "survey_channel"],
        "product": ["item_name", "product_name"],
        "channel": ["item_name", "survey_channel"],
        "item": ["item_name"],
    }
    counts = aggregate_grouping_sets(
        explode_items(sales, ["product_name", "survey_channel"]),
        grains,
        item_count=count("*"),
        failed_count=count_if(col("verified") == "False"),
        corrected_count=count("update_to"),
    )
    failure_rate = col("failed_count") / col("item_count")
    return counts.select(
        "item_name",
        *counts.drop("item_name").columns,
        failure_rate.alias("failure_rate"),
    )


def checklist_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per case and checklist item."""
    return explode_items(Sources.from_folder(spark, data_dir).cases)


def checklist_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cases with two columns per checklist item, and return the required items."""
    flattened, items = flatten_checklists(Sources.from_folder(spark, data_dir).cases)
    published = Table(spark, scratch_path(spark, "checklist-columns")).replace(
        flattened
    )
    non_null_count = array_size(array_compact(array(*map(named, item_columns(items)))))
    return published.select(
        col("id").alias("sale_id"),
        *item_columns(REQUIRED_ITEMS),
        non_null_count.alias("filled_cells"),
    )


def checklist_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checklist item failure rates and correction counts by product and sales channel."""
    return compute_item_rates(Sources.from_folder(spark, data_dir).sales())
