"""Incremental upserts by phone and a change feed for the detail table between full refreshes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from ringback.config import DEFAULT_RULES, LAST_QUARTER_START, Rules
from ringback.errors import NotPublishedError
from ringback.functions.dates import timestamp_ntz_literal
from ringback.functions.expressions import named
from ringback.functions.phones import digits_only
from ringback.functions.rendering import format_value
from ringback.functions.text import null_to_empty
from ringback.operators.joins import semi_join, skew_join
from ringback.plans.warehouse.detail import (
    DetailLayout,
    build_detail,
    detail_table,
    discover_layout,
)
from ringback.sources import schemas
from ringback.sources.catalog import Sources
from ringback.sources.scratch import materialize, scratch_path, scratch_scope
from ringback.sources.tables import KeyedTable

_CUSTOMER_COLUMNS = (
    "source_callsheet",
    "survey_id",
    "first_name",
    "last_name",
    "country",
    "sn_mod",
    "team_leader",
    "recent_disposition",
)
_CAPTURED_SERIAL = "checklist_serial_number_updated_to"


def split_sources(sources: Sources, watermark: datetime) -> tuple[Sources, Sources]:
    """Split calls and cases into a baseline updated before ``watermark`` and an increment.

    Rows with a null ``updated_at`` go in the baseline. The other tables are unfiltered in both.
    """
    in_increment = col("updated_at").isNotNull() & (
        col("updated_at") >= timestamp_ntz_literal(watermark)
    )

    def filter_sources(condition: Column) -> Sources:
        calls = sources.calls.filter(condition)
        cases = sources.cases.filter(condition)
        return sources.replacing({schemas.CALLS: calls, schemas.CASES: cases})

    return filter_sources(~in_increment), filter_sources(in_increment)


def update_detail(
    table: KeyedTable,
    sources: Sources,
    increment: Sources,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Upsert the rows for phones with calls or cases in ``increment``, in a single commit.

    An affected phone is rebuilt from all its rows in ``sources``, which must include the increment,
    because a new sale also joins to older calls. Its row is deleted if it no longer has a sale. New
    checklist items and questions add columns. If a case's phone changed, its previous phone is also
    affected. Other phones are not updated until the next full refresh, even if their answers changed.
    """
    if not table.exists():
        raise NotPublishedError(
            f"{table.path} needs a full refresh before it can be updated"
        )
    raw_phones = increment.phones(schemas.CALLS).union(increment.phones(schemas.CASES))
    raw_phones = raw_phones.union(
        _find_affected_phones(table.read(), increment.cases, rules)
    )

    with scratch_scope(table.spark):
        affected_phones = raw_phones.select(
            digits_only(col("raw_phone")).alias("_phone")
        ).distinct()
        affected_phones = materialize(affected_phones, "touched-phones")

        def filter_affected_rows(df: DataFrame, phone_col: str) -> DataFrame:
            keyed = df.withColumn("_phone", digits_only(col(phone_col)))
            return skew_join(
                keyed, affected_phones, ["_phone"], "left_semi", ["id"]
            ).drop("_phone")

        sales = materialize(
            filter_affected_rows(sources.sales(rules), "main_contact"), "sales"
        )
        affected_sources = sources.replacing(
            {
                schemas.CASES: sales,
                schemas.CALLS: filter_affected_rows(sources.calls, "phone"),
                schemas.CONTACTS: filter_affected_rows(sources.contacts, "phone"),
            }
        )
        updates = build_detail(
            affected_sources, discover_layout(affected_sources, rules), rules
        )
        sale_phones = sales.select(
            digits_only(col("main_contact")).alias("_phone")
        ).distinct()
        table.upsert(
            updates,
            affected_phones.join(sale_phones, "_phone", "left_anti").toDF("phone"),
        )


def _find_affected_phones(
    detail: DataFrame, cases: DataFrame, rules: Rules
) -> DataFrame:
    """Find the phones whose stored detail row may derive from one of ``cases``.

    Rows sourced from calls have no sale id, so they are matched on the sale's creation time.
    """
    created_at = format_value(col("created_at"), cases.schema["created_at"].dataType)
    case_keys = cases.select(
        explode(array(col("id").cast("string"), null_to_empty(created_at)))
    )
    is_call = col("source_callsheet") == rules.call_label
    join_key = when(is_call, null_to_empty(col("created_at"))).otherwise(col("id"))
    detail_keys = detail.select("phone", join_key.alias("mark"))
    return semi_join(detail_keys, case_keys.toDF("mark"), "mark", ["phone"]).select(
        "phone"
    )


def label_merge_actions(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Label each new row as ``inserted``, ``updated`` or ``unchanged`` by comparing ``columns``."""
    values = struct(*map(named, columns))
    action = (
        when(col("_old").isNull(), "inserted")
        .when(col("_old") == values, "unchanged")
        .otherwise("updated")
    )
    joined = new.join(old.select("phone", values.alias("_old")), "phone", "left")
    return joined.select("phone", *map(named, columns), action.alias("merge_action"))


def diff_detail_versions(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per phone and column whose value differs between two detail table versions.

    A phone missing from one version is treated as all null there and marked ``added`` or
    ``removed`` rather than ``changed``.
    """
    values = array(*map(named, columns))
    versions = old.select("phone", values.alias("old")).join(
        new.select("phone", values.alias("new")), "phone", "full"
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        versions.filter(~col("old").eqNullSafe(col("new")))
        .select("*", posexplode(lit(list(columns))).alias("place", "column_name"))
        .select(
            "phone",
            "column_name",
            get("old", "place").alias("old_value"),
            get("new", "place").alias("new_value"),
            change_type.alias("change_type"),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def detail_incremental_update(
    spark: SparkSession, data_dir: str, since: datetime = LAST_QUARTER_START
) -> DataFrame:
    """Write the detail as of ``since``, upsert later changes and return merge actions by phone."""
    sources = Sources.from_folder(spark, data_dir)
    baseline, increment = split_sources(sources, since)
    table = detail_table(spark, scratch_path(spark, "verification-detail"))
    old_detail = table.replace(build_detail(baseline, discover_layout(baseline)))
    update_detail(table, sources, increment)
    columns = ["id", "updated_at", *_CUSTOMER_COLUMNS, _CAPTURED_SERIAL]
    return label_merge_actions(old_detail, table.read(), columns)


def detail_change_feed(
    spark: SparkSession, data_dir: str, since: datetime = LAST_QUARTER_START
) -> DataFrame:
    """Return column-level changes between the detail as of ``since`` and the current version."""
    sources = Sources.from_folder(spark, data_dir)
    layout = DetailLayout(questions=(), items=("serial_number",))
    baseline, _ = split_sources(sources, since)
    columns = [*_CUSTOMER_COLUMNS, "is_verified", _CAPTURED_SERIAL]
    return diff_detail_versions(
        build_detail(baseline, layout), build_detail(sources, layout), columns
    )
