"""State store configuration for streaming queries."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from ringback.session import default_settings, is_local

# State grows unbounded without a watermark, so it must be stored on disk rather than on the heap.
_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Tracking the state row count for Spark's progress metrics adds a lookup before every write.
STEADY_STATE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}

# Short-lived queries stop before background maintenance compacts changelogs into snapshots, so
# the next run would replay them key by key. Commit snapshots directly instead, and unload state
# stores once they are no longer needed.
BACKFILL_CONF = {
    **STEADY_STATE_CONF,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def use_rocksdb_state_store(
    spark: SparkSession, extra_conf: Mapping[str, str] | None = None
) -> AbstractContextManager[None]:
    """Apply state store defaults to unset session configs. A query copies them at startup."""
    conf = {**_ROCKSDB_CONF, **(extra_conf or {})}
    if is_local(spark):
        # Each partition has a state store that commits every batch; 200 is excessive in local mode.
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return default_settings(spark, conf)
