"""Streaming job that incrementally groups calls into redial sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ringback.plans.calls.log import select_dials
from ringback.plans.calls.timing import (
    SESSION_GAP,
    build_partial_sessions,
    merge_sessions,
)
from ringback.sources import schemas
from ringback.sources.scratch import materialize
from ringback.sources.tables import KeyedTable
from ringback.streaming.runner import StreamJob, run_backfill
from ringback.streaming.sightings import deduplicate_stream


class RedialSessions(StreamJob):
    """Sessionize calls by phone. A late-arriving call may merge two existing sessions.

    Spark's session windows would need a watermark to close sessions, which would drop late data.
    """

    reads = (schemas.CALLS,)
    output_mode = "update"

    @property
    def table(self) -> KeyedTable:
        """Output table with one row per phone and session start time."""
        keys = ["phone", "first_call_at"]
        return KeyedTable(
            self.spark, f"{self.home}/sessions", keys, bucket_by=["phone"]
        )

    def changes(self, calls: DataFrame) -> DataFrame:
        return deduplicate_stream(select_dials(calls), ["id", "phone", "created_at"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_sessions = materialize(build_partial_sessions(batch_df), "new-bursts")
        superseded = (
            self._stored_near(new_sessions)
            if self.table.exists()
            else new_sessions.limit(0)
        )
        self.table.upsert(
            merge_sessions(new_sessions.unionByName(superseded)), superseded, batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _stored_near(self, new_sessions: DataFrame) -> DataFrame:
        start = col("first_call_at")
        end = col("last_call_at")
        gap = lit(SESSION_GAP)
        time_ranges = new_sessions.groupBy("phone").agg(
            (F.min(start) - gap).alias("since"), (F.max(end) + gap).alias("until")
        )
        existing_sessions = self.table.read(
            new_sessions, lambda df: df.join(time_ranges, "phone")
        )
        overlaps = (end >= col("since")) & (start <= col("until"))
        return materialize(
            existing_sessions.filter(overlaps).select(*new_sessions.columns),
            "near-sessions",
        )


def stream_redial_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full call log and return the redial sessions for each phone."""
    return run_backfill(RedialSessions, spark, data_dir)
