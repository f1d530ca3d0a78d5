"""A Spark session tuned for the jobs in this library."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings only affect performance: every job gives the same result on a default session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs and micro-batches repeat their plans, so they can reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ringback",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the spark-submit value applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings in ``wanted`` that are not already set on the session."""
    missing_settings = {
        name: value
        for name, value in wanted.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)
