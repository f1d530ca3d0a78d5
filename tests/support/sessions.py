"""Helpers for the Spark session and in-process database used in tests."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from ringback.session import build_session


def build_local_session(checkpoint_dir: Path) -> SparkSession:
    """Build a local session in a time zone with DST, which must not affect any result."""
    # Most plans run only once in tests, so the JVM's optimizing compiler is not worth its overhead.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        f"-Dderby.stream.error.file={os.devnull}"
    )
    spark = build_session(
        "ringback-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Lisbon",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": jvm_options,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def overriding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config setting, restoring it on exit."""
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE disabled."""
    with overriding(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        row_counts = [
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        ]
    return max(row_counts) / sum(row_counts)
