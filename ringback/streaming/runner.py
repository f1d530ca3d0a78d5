"""Run streaming jobs on a live inbox directory or backfill their tables from historical data."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from ringback.config import DEFAULT_RULES, Rules
from ringback.sources.catalog import Sources
from ringback.sources.folders import Folder
from ringback.sources.schemas import SCHEMAS
from ringback.sources.scratch import scratch_path, scratch_scope
from ringback.streaming.state import (
    BACKFILL_CONF,
    STEADY_STATE_CONF,
    use_rocksdb_state_store,
)


class StreamJob(ABC):
    """Base class for streaming jobs. The inbox, checkpoint and tables are stored under ``home``.

    Attributes:
        reads: Source tables to read as streams; other sources are read when the job starts.
        output_mode: Output mode for :meth:`changes`: append new rows or update aggregates.
    """

    reads: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        sources: Sources,
        rules: Rules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.home = home
        self.sources = sources
        self.rules = rules

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, given one input stream per table in ``reads``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes to the tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def prepare(self) -> None:
        """Build and persist lookup tables from the static sources, once per start."""

    def start(
        self, interval: str | None = None, max_batch_bytes: int = 64 << 30
    ) -> StreamingQuery:
        """Consume the Parquet files under ``<home>/inbox/<table>``, resuming from the checkpoint.

        With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise
        it stops after processing all available data.
        """
        self.prepare()
        home = Folder(self.spark, self.home)
        for table in self.reads:
            home.create_folder(f"inbox/{table}")
        streams = (
            self.spark.readStream.schema(SCHEMAS[table])
            .options(recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes)
            .parquet(home.child(f"inbox/{table}"))
            for table in self.reads
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.home}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._store_and_tidy)
        )
        with use_rocksdb_state_store(
            self.spark, STEADY_STATE_CONF if interval else BACKFILL_CONF
        ):
            return writer.start()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)


def backfill(job: StreamJob, deliveries: int = 3) -> None:
    """Backfill a new job by replaying historical source data through its inbox.

    Rows are hash-partitioned into ``deliveries`` batches, so they arrive out of event-time order.
    The job stops after processing each batch and resumes from its checkpoint for the next. An
    interrupted backfill is safe to rerun.
    """
    home = Folder(job.spark, job.home)
    for table in job.reads:
        home.create_folder(f"inbox/{table}")
        if not home.has(f"history-{table}"):
            _write_batches(
                job.sources.table(table), deliveries, home, f"history-{table}"
            )

    for index in range(deliveries):
        for table in job.reads:
            partition_dir = f"history-{table}/delivery={index}"
            if home.has(partition_dir):
                home.move(partition_dir, f"inbox/{table}/history-{index}")
        job.start().awaitTermination()


def run_backfill(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Create a ``job_class`` instance, backfill it from ``data_dir`` and return its output."""
    job = job_class(
        spark, scratch_path(spark, "stream"), Sources.from_folder(spark, data_dir)
    )
    backfill(job)
    return job.read()


def _write_batches(
    df: DataFrame, deliveries: int, home: Folder, output_dir: str
) -> None:
    """Write one partition per batch, even if empty. ``output_dir`` appears only when complete."""
    batched_df = df.withColumn("delivery", pmod(xxhash64(*df.columns), deliveries))
    with home.new_entry("dealing") as staging_dir:
        batched_df.write.partitionBy("delivery").parquet(home.child(staging_dir))
        for partition_dir in (
            f"{staging_dir}/delivery={index}" for index in range(deliveries)
        ):
            if not home.has(partition_dir):
                df.limit(0).write.parquet(home.child(partition_dir))
    home.move(staging_dir, output_dir)
