"""Export the detail table as sorted bulk-load files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    desc_nulls_last,
    input_file_name,
    monotonically_increasing_id,
)

from ringback.operators.sequences import running_row_number, with_running_aggregates
from ringback.plans.warehouse.detail import build_detail, discover_layout
from ringback.sources.catalog import Sources
from ringback.sources.scratch import materialize, scratch_path
from ringback.sources.tsv import TsvTable


def export_detail(detail: DataFrame, target: TsvTable) -> None:
    """Overwrite ``target`` with the detail table, sorted by descending ``updated_at``, then phone.

    Each file holds one range partition. Sampling the range boundaries takes an extra pass over
    the input, so ``detail`` should be materialized first.
    """
    target.replace(detail.orderBy(desc_nulls_last("updated_at"), "phone"))


def with_record_numbers(records: DataFrame) -> DataFrame:
    """Prepend ``record_no``, the row number across files, to rows read directly from an export."""
    with_offsets = records.withColumns(
        {"_file": input_file_name(), "_offset": monotonically_increasing_id()}
    )
    numbered = with_running_aggregates(
        with_offsets, [], ["_file", "_offset"], record_no=running_row_number()
    )
    return numbered.select("record_no", *records.columns)


def detail_tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the detail table as TSV files, then read back and return its main columns."""
    sources = Sources.from_folder(spark, data_dir)
    target = TsvTable(spark, scratch_path(spark, "detail-export"))
    export_detail(
        materialize(build_detail(sources, discover_layout(sources)), "detail"), target
    )
    records = target.read().select(
        "phone",
        "id",
        "updated_at",
        "first_name",
        "last_name",
        "survey_id",
        "sn_mod",
        "notes",
        "checklist_customer_name_updated_to",
        "source_callsheet",
    )
    return with_record_numbers(records)
