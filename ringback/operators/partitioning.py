"""Helpers for reading optimizer size estimates and choosing partition counts."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on its input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will automatically broadcast this DataFrame in a join."""
    threshold = _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    return threshold >= 0 and estimated_bytes(df) <= threshold


def task_count(df: DataFrame) -> int:
    """Return the task count for expensive work: one per core, or per shuffle partition if large."""
    spark = df.sparkSession
    return (
        spark.sparkContext.defaultParallelism
        if _is_small(df)
        else get_shuffle_partitions(spark)
    )


def repartition_if_small(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition an input too small for Spark to split, to parallelize expensive per-row work."""
    return df.repartition(task_count(df), unique_column) if _is_small(df) else df


def with_fan_in(df: DataFrame) -> DataFrame:
    """Add a ``fan_in`` column that buckets the input partitions for two-stage aggregation.

    Aggregating by it first distributes the merging of large partial results, such as sketches,
    which would otherwise run in a single task.
    """
    return df.withColumn(
        "fan_in", spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    )


def _is_small(df: DataFrame) -> bool:
    return (
        estimated_bytes(df) <= _get_sql_conf(df.sparkSession).filesMaxPartitionBytes()
    )


def _get_sql_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().conf()
