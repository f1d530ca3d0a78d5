"""Graph distance from each sale to the nearest sale denied by a customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, lit, struct

from ringback.config import DEFAULT_RULES, Rules
from ringback.functions.labels import is_denial
from ringback.functions.phones import SUBSCRIBER_DIGITS, phone_key
from ringback.functions.serials import serial_key
from ringback.operators.graphs import find_nearest_origin
from ringback.operators.joins import skew_join
from ringback.sources.catalog import Sources
from ringback.sources.scratch import materialize


def trace_denials(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find the nearest denied sale for each sale connected to one by shared phones or serials.

    Phones and serials are the graph's nodes, and each sale is an edge between its phone and its
    serial. A phone shared by many sales is a single node, which avoids a self-join of those sales.
    """
    edges = sales.select(
        col("id").alias("sale_id"),
        concat(lit("phone:"), phone_key(col("main_contact"), SUBSCRIBER_DIGITS)).alias(
            "a"
        ),
        concat(lit("serial:"), serial_key(col("sn_mod"), rules)).alias("b"),
        is_denial(col("recent_disposition")).eqNullSafe(True).alias("denied"),
    )
    edges = materialize(edges, "sale-links")
    endpoints = edges.select(
        "sale_id", "denied", explode(array("a", "b")).alias("node")
    ).dropna()

    origins = endpoints.filter("denied").select("node", col("sale_id").alias("origin"))
    reachable = find_nearest_origin(edges, origins)
    nearest = (
        skew_join(
            endpoints.filter(~col("denied")), reachable, ["node"], spread_by=["sale_id"]
        )
        .groupBy("sale_id")
        .agg(F.min(struct("hops", "origin")).alias("nearest"))
    )
    denied = edges.filter("denied").select(
        "sale_id", lit(0).alias("hops"), col("sale_id").alias("denied_sale_id")
    )
    return denied.union(
        nearest.select("sale_id", col("nearest.hops") + 1, "nearest.origin")
    )


def denied_sale_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales connected to a denied sale by shared phones or serials, with the hop count."""
    return trace_denials(Sources.from_folder(spark, data_dir).sales())
