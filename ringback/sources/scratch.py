"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ringback.sources.folders import Folder

_enclosing_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a folder in its warehouse."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ringback-scratch"
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return (
        f"{_enclosing_scope.get() or shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. DataFrames backed by it must not be used afterwards."""
    root = Folder(spark, shared_folder(spark))
    with root.new_entry("scratch", keep=False) as name:
        token = _enclosing_scope.set(root.child(name))
        try:
            yield
        finally:
            _enclosing_scope.reset(token)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates its lineage in a way that survives executor loss. Unlike a checkpoint, the
    result is compressed, supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(**frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, using each keyword as the ``purpose``."""
    with ThreadPoolExecutor(len(frames)) as pool:
        futures = [
            pool.submit(copy_context().run, materialize, frame, purpose)
            for purpose, frame in frames.items()
        ]
    return [future.result() for future in futures]


def materialize_measured(
    frame: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    materialized = materialize(frame.observe(observation, *agg_exprs), purpose)
    return materialized, observation.get


def materialize_with_count(frame: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    materialized, metrics = materialize_measured(frame, purpose, rows=count("*"))
    return materialized, metrics["rows"]
