"""Materialize the intermediate results of long jobs to shared storage with minimal disk usage."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from ringback.session import default_settings
from ringback.sources.scratch import (
    materialize,
    materialize_measured,
    scratch_path,
    scratch_scope,
)

# Text shuffle files are as large as the corpus, and are not read again once the result is written.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def low_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes default to zstd and clean up shuffle files on completion."""
    return default_settings(spark, _LOW_DISK_USAGE_CONF)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame and read it back, so executor loss never recomputes upstream stages."""
    with low_disk_usage(df.sparkSession):
        return materialize(df, label)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics over it in the same pass."""
    with low_disk_usage(df.sparkSession):
        return materialize_measured(df, label, **metrics)


def materialize_job_result(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Run a job, materialize its result and delete its intermediate outputs."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        result = job()
        with low_disk_usage(spark):
            result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
