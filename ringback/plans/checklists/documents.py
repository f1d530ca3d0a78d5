"""Quarantine invalid metadata documents and convert valid ones to JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, substring, when

from ringback.functions.checklists import checklist_problem
from ringback.functions.documents import is_json_document, to_json_text
from ringback.functions.expressions import bind
from ringback.functions.text import null_to_empty
from ringback.operators.partitioning import repartition_if_small
from ringback.sources.catalog import Sources
from ringback.sources.scratch import scratch_path
from ringback.sources.tables import Table


def find_unparseable_checklists(cases: DataFrame) -> DataFrame:
    """Return the full rows of cases whose checklist cannot be parsed, each with a ``reason``."""
    # Filtering on the reason instead of exploding would parse every invalid document twice.
    reasons = array_compact(array(checklist_problem(col("metadata"))))
    return repartition_if_small(cases, "id").withColumn("reason", explode(reasons))


def convert_documents(cases: DataFrame) -> DataFrame:
    """Convert each case's metadata to strict JSON, recording the source format in ``notation``.

    ``notation`` is ``missing``, ``json``, ``python`` or ``malformed``. ``document`` is null for
    missing or malformed metadata.
    """
    metadata = col("metadata")
    is_missing = null_to_empty(metadata) == ""
    converted_json = bind(
        to_json_text(metadata), lambda text: when(is_json_document(text), text)
    )
    document = when(is_json_document(metadata), metadata).when(
        ~is_missing, converted_json
    )
    source_format = (
        when(is_missing, "missing")
        .when(col("document") == metadata, "json")
        .when(col("document").isNotNull(), "python")
        .otherwise("malformed")
    )
    return (
        repartition_if_small(cases.select("id", "metadata"), "id")
        .withColumn("document", document)
        .select(col("id").alias("sale_id"), source_format.alias("notation"), "document")
    )


def checklist_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cases with unparseable checklists to a quarantine table and return the reasons."""
    invalid_cases = find_unparseable_checklists(
        Sources.from_folder(spark, data_dir).cases
    )
    quarantined = Table(spark, scratch_path(spark, "checklist-quarantine")).replace(
        invalid_cases
    )
    return quarantined.select(
        col("id").alias("sale_id"),
        "reason",
        substring("metadata", 1, 200).alias("excerpt"),
    )


def metadata_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata of every case as strict JSON for downstream tools."""
    return convert_documents(Sources.from_folder(spark, data_dir).cases)
