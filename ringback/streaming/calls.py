"""Streaming jobs for the call log: ingestion, latest call per phone, and hourly call volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, create_map, explode, lit, when

from ringback.functions.dates import hour_start
from ringback.functions.phones import digits_only
from ringback.operators.ranking import latest_per_key
from ringback.plans.calls.dispositions import join_latest_calls_to_sales
from ringback.sources import schemas
from ringback.sources.catalog import filter_after_cutoff
from ringback.sources.scratch import materialize
from ringback.sources.tables import KeyedTable, Table
from ringback.streaming.runner import StreamJob, run_backfill
from ringback.streaming.sightings import count_occurrences, deduplicate_stream

ACCEPTED = "accepted"


class CallIngest(StreamJob):
    """Write each call version exactly once, quarantining invalid rows with a rejection reason."""

    reads = (schemas.CALLS,)
    output_mode = "update"

    @property
    def accepted(self) -> Table:
        """Calls that passed validation."""
        return Table(self.spark, f"{self.home}/calls")

    @property
    def quarantine(self) -> Table:
        """Calls missing ``created_at`` or a phone, or with ``updated_at`` before ``created_at``."""
        return Table(self.spark, f"{self.home}/quarantine")

    def changes(self, calls: DataFrame) -> DataFrame:
        outcome = (
            when(col("created_at").isNull(), "no_created_at")
            .when(col("phone") == "", "no_phone")
            .when(col("updated_at") < col("created_at"), "time_order")
            .otherwise(ACCEPTED)
        )
        phone = digits_only(col("phone")).alias("phone")
        return (
            deduplicate_stream(calls, ["id", "updated_at"])
            .select("id", "updated_at", "name", phone, "created_at")
            .withColumn("outcome", outcome)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_calls = materialize(batch_df, "new-calls")
        self.accepted.append(new_calls.filter(col("outcome") == ACCEPTED), batch_id)
        self.quarantine.append(new_calls.filter(col("outcome") != ACCEPTED), batch_id)

    def read(self) -> DataFrame:
        return self.accepted.read().union(self.quarantine.read())


class CallDispositions(StreamJob):
    """Maintain the latest call per normalized phone, with the matching sale's disposition."""

    reads = (schemas.CALLS,)

    @property
    def table(self) -> KeyedTable:
        """Output table with one row per phone."""
        return KeyedTable(
            self.spark, f"{self.home}/dispositions", ["phone"], bucket_by=["phone"]
        )

    @property
    def last_sales(self) -> Table:
        """Lookup table of the sale with the highest ID for each raw phone."""
        return Table(self.spark, f"{self.home}/last_sales", bucket_by=["main_contact"])

    def prepare(self) -> None:
        sales = self.sources.sales(self.rules).select(
            "id", "main_contact", "survey_id", "recent_disposition"
        )
        self.last_sales.replace(latest_per_key(sales, ["main_contact"], ["id"]))

    def changes(self, calls: DataFrame) -> DataFrame:
        return filter_after_cutoff(calls, self.rules)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = self.last_sales.read(
            touched_by=batch_df.withColumnRenamed("phone", "main_contact")
        )
        updates = join_latest_calls_to_sales(batch_df, sales).select(
            "phone",
            "call_id",
            "updated_at",
            "name",
            "sale_id",
            "survey_id",
            "recent_disposition",
        )
        order_by = ["updated_at", "call_id", "sale_id"]
        self.table.merge_latest(materialize(updates, "new-pairs"), order_by, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class HourlyCalls(StreamJob):
    """Maintain exact row, call and phone counts per event-time hour, including late data."""

    reads = (schemas.CALLS,)
    output_mode = "update"

    @property
    def table(self) -> KeyedTable:
        """Output table with one row per hour."""
        return KeyedTable(self.spark, f"{self.home}/hours", ["hour_start"])

    def changes(self, calls: DataFrame) -> DataFrame:
        # Streaming does not support exact distinct counts, so count first occurrences instead.
        # Explode each row into three keys within its hour: a row marker, its call ID and its phone.
        values_by_kind = create_map(
            *(lit("row"), lit("*")),
            *(lit("call"), col("id").cast("string")),
            *(lit("phone"), digits_only(col("phone"))),
        )
        hourly_keys = (
            calls.filter(col("created_at").isNotNull())
            .withColumn("hour_start", hour_start(col("created_at")))
            .select("hour_start", explode(values_by_kind).alias("kind", "value"))
            .filter(col("value") != "")
        )
        return count_occurrences(hourly_keys, hourly_keys.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        kind, is_new = col("kind"), col("is_new")
        updates = batch_df.groupBy("hour_start").agg(
            F.max(when(kind == "row", col("sightings"))).alias("row_count"),
            count_if(is_new & (kind == "call")).alias("call_count"),
            count_if(is_new & (kind == "phone")).alias("phone_count"),
        )
        # row_count is already cumulative; call_count and phone_count are per-batch increments.
        self.table.accumulate(
            materialize(updates, "revised-hours"),
            batch_id,
            row_count=F.max("row_count"),
            call_count=F.sum("call_count"),
            phone_count=F.sum("phone_count"),
        )

    def read(self) -> DataFrame:
        return self.table.read()


def stream_call_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full call log and return both accepted and quarantined calls."""
    return run_backfill(CallIngest, spark, data_dir)


def stream_call_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full call log and return the latest call per phone with its sale's disposition."""
    return run_backfill(CallDispositions, spark, data_dir)


def stream_hourly_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full call log and return hourly call volume."""
    return run_backfill(HourlyCalls, spark, data_dir)
