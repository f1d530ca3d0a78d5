"""Customer identity resolution using alternative and corrected phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, get

from ringback.functions.dates import parse_timestamp
from ringback.functions.phones import SUBSCRIBER_DIGITS, phone_key
from ringback.operators.graphs import connected_components, resolve_chains
from ringback.operators.ranking import latest_per_key
from ringback.sources.catalog import Sources
from ringback.sources.scratch import materialize


def cluster_phones(cases: DataFrame, archive: DataFrame) -> DataFrame:
    """Label each full-length phone with its cluster's minimum phone and size.

    Clusters are the connected components of a graph linking phones that appear in the same row.
    """
    edges = _build_phone_edges(cases, "main_contact", "alternative_phone_label").union(
        _build_phone_edges(archive, "phone", "cc_phone", "cc_alternative_phone")
    )
    edges = materialize(edges.distinct(), "phone-links")
    nodes = edges.select(col("b").alias("node")).distinct()
    return connected_components(nodes, edges).toDF(
        "phone", "cluster_phone", "cluster_size"
    )


def latest_corrections(archive: DataFrame) -> DataFrame:
    """Return the latest correction, ``next_phone``, for each corrected ``phone``."""
    corrections = archive.select(
        phone_key(col("phone")).alias("phone"),
        phone_key(col("cc_phone")).alias("next_phone"),
        parse_timestamp(col("call_max_date")).alias("called_at"),
    ).filter(col("next_phone") != col("phone"))
    return latest_per_key(corrections, ["phone"], ["called_at", "next_phone"]).drop(
        "called_at"
    )


def resolve_corrections(archive: DataFrame) -> DataFrame:
    """Resolve each corrected phone to its ``current_phone``, or null if its chain has a cycle."""
    corrections = materialize(latest_corrections(archive), "phone-corrections")
    resolved = resolve_chains(corrections.toDF("node", "target")).withColumnRenamed(
        "node", "phone"
    )
    return corrections.join(resolved, "phone").select(
        "phone",
        "next_phone",
        col("end").alias("current_phone"),
        col("hops").cast("int"),
        col("end").isNull().alias("loops"),
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clusters of linked phones across sales and archived calls."""
    sources = Sources.from_folder(spark, data_dir)
    return cluster_phones(sources.cases, sources.archive)


def phone_correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each phone corrected on an archived call to the customer's current number."""
    return resolve_corrections(Sources.from_folder(spark, data_dir).archive)


def _build_phone_edges(df: DataFrame, *columns: str) -> DataFrame:
    """Build edges from a row's first phone ``a`` to each of its phones ``b``, including itself."""
    phones = array(*(phone_key(col(column), SUBSCRIBER_DIGITS) for column in columns))
    exploded = df.select(explode(array(array_compact(phones))).alias("phones"))
    return exploded.select(get("phones", 0).alias("a"), explode("phones").alias("b"))
