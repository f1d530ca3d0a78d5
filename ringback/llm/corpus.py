"""Helpers for reading documents, building their keys and joining narrow results back to them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from ringback.llm.steps import materialize_job_result
from ringback.operators.partitioning import fits_broadcast

# Composite key: rows that match on both columns are the same document.
IDENTITY_COLUMNS = ("doc_id", "text_hash")


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a corpus table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(table_path(data_dir, name))


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with null replaced by an empty string."""
    return coalesce("text", lit("")).alias("text")


def text_hash() -> Column:
    """Hash the text to distinguish documents with duplicate or null ids."""
    return xxhash64(text_or_empty()).alias("text_hash")


def select_identity_and_text(documents: DataFrame) -> DataFrame:
    """Select ``IDENTITY_COLUMNS`` and ``text``."""
    return documents.select(document_id(), text_hash(), text_or_empty())


def document_key() -> Column:
    """Combine ``IDENTITY_COLUMNS`` into a null-safe struct join key named ``document``."""
    return struct(*IDENTITY_COLUMNS).alias("document")


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return unhex(sha2(text, 256))


def id_fold(num_folds: int) -> Column:
    """Assign each id a deterministic fold from 0 to ``num_folds - 1``, for holdout splits."""
    return crc32(col("doc_id").cast("string")) % num_folds


def hint_hash_join(build_side: DataFrame) -> DataFrame:
    """Hint a shuffle hash join unless the narrow side can be broadcast, to avoid sorting texts."""
    return build_side if fits_broadcast(build_side) else build_side.hint("shuffle_hash")


def exclude_documents(
    documents: DataFrame, find_excluded: Callable[[], DataFrame], once: bool = False
) -> DataFrame:
    """Anti-join documents with ``find_excluded()`` on ``IDENTITY_COLUMNS``, preserving all columns.

    Only the excluded keys stay materialized; the callback's intermediate results, which may be as
    large as the corpus, are deleted. If ``once`` is set, rows are also deduplicated by that key.
    """
    excluded_keys = materialize_job_result(
        documents.sparkSession,
        lambda: find_excluded().select(document_key()).distinct(),
        "unwanted",
    )
    keyed_rows = documents.select(
        struct(document_id(), text_hash()).alias("document"), struct("*").alias("row")
    )
    if once:
        keyed_rows = keyed_rows.dropDuplicates(["document"])
    return keyed_rows.join(
        hint_hash_join(excluded_keys), "document", "left_anti"
    ).select("row.*")
