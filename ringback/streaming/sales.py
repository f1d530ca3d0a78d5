"""Streaming jobs for new sales: serial number mismatch alerts and follow-up call tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from ringback.functions.dates import time_bucket
from ringback.functions.phones import digits_only
from ringback.functions.serials import captured_serial, recorded_serial
from ringback.operators.columns import union_by_name
from ringback.operators.joins import lookup_join, skew_join
from ringback.plans.calls.log import select_dials
from ringback.plans.calls.timing import (
    FOLLOW_UP_WINDOW,
    follow_up,
    select_sale_creations,
)
from ringback.plans.checklists.items import explode_items
from ringback.sources import schemas
from ringback.sources.catalog import filter_sales
from ringback.sources.scratch import materialize, materialize_measured
from ringback.sources.tables import KeyedTable, Table
from ringback.streaming.runner import StreamJob, run_backfill

_SALE_COLUMNS = ["sale_id", "phone", "created_at"]


class SerialAlerts(StreamJob):
    """Emit one alert per sale whose recorded serial differs from the one captured on the call."""

    reads = (schemas.CASES,)

    @property
    def table(self) -> Table:
        """Output table with one row per alert."""
        return Table(self.spark, f"{self.home}/alerts")

    @property
    def registered(self) -> Table:
        """Lookup table of the serial number for each registration."""
        return Table(self.spark, f"{self.home}/registered", bucket_by=["survey_id"])

    def prepare(self) -> None:
        serials = self.sources.registrations.select(
            "id", recorded_serial(col("sn_mod"))
        )
        self.registered.replace(serials.toDF("survey_id", "registered"))

    def changes(self, cases: DataFrame) -> DataFrame:
        return filter_sales(cases, self.rules).select(
            "id", "main_contact", "survey_id", "sn_mod", "metadata"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        call_serial = col("sn_cc")
        mismatches = (
            explode_items(batch_df, ["main_contact", "survey_id", "sn_mod"])
            .filter(col("item_name") == "serial_number")
            .withColumn("sn_mode", recorded_serial(col("sn_mod")))
            .withColumn("sn_cc", captured_serial(col("update_to"), self.rules))
            .filter((call_serial != "") & (call_serial != col("sn_mode")))
        )
        registrations = self.registered.read(touched_by=batch_df)
        alerts = lookup_join(
            mismatches, registrations, "survey_id", ["sale_id"], key_source=batch_df
        ).select(
            "sale_id",
            digits_only(col("main_contact")).alias("phone"),
            "sn_mode",
            "sn_cc",
            call_serial.eqNullSafe(col("registered")).alias("matches_registration"),
        )
        self.table.append(alerts, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class SaleFollowUp(StreamJob):
    """Track calls made within three days of each sale. Sales and calls may arrive in any order.

    A stream-stream join would produce a Cartesian product of the sales and calls that share a
    placeholder phone. Instead, dials are persisted and each batch recomputes only affected sales.
    """

    reads = (schemas.CASES, schemas.CALLS)

    @property
    def table(self) -> KeyedTable:
        """Output table with one row per sale."""
        return KeyedTable(
            self.spark, f"{self.home}/follow_up", ["sale_id"], bucket_by=["phone"]
        )

    @property
    def dial_log(self) -> Table:
        """Dial history, retained for matching against late-arriving sales."""
        return Table(self.spark, f"{self.home}/dials", bucket_by=["phone"])

    def changes(self, cases: DataFrame, calls: DataFrame) -> DataFrame:
        return union_by_name(
            [
                select_sale_creations(filter_sales(cases, self.rules)),
                select_dials(calls),
            ]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_dial = col("sale_id").isNull()
        events, dial_metrics = materialize_measured(
            batch_df.distinct(),
            "new-sales-and-dials",
            buckets=self.table.touched_buckets(is_dial),
        )
        new_dials = events.filter(is_dial).drop("sale_id")
        self.dial_log.append(new_dials, batch_id)

        sales = events.filter(~is_dial).select(*_SALE_COLUMNS)
        if self.table.exists():
            existing_sales = self.table.read(
                dial_metrics["buckets"],
                lambda df: _filter_by_time_range(df, "sale_id", new_dials),
            )
            sales = sales.union(existing_sales.select(*_SALE_COLUMNS))
        sales, sale_metrics = materialize_measured(
            sales, "affected-sales", buckets=self.dial_log.touched_buckets()
        )
        dial_history = self.dial_log.read(touched_by=sale_metrics["buckets"])
        dials = materialize(
            _find_candidate_follow_ups(dial_history, sales, key_source=new_dials),
            "their-dials",
        )
        self.table.upsert(follow_up(sales, dials), batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "sale_id", "call_count", "first_call_at", "missed"
        )


def stream_serial_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and return the serial number mismatch alerts."""
    return run_backfill(SerialAlerts, spark, data_dir)


def stream_sale_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales and calls, and flag sales with no follow-up call within three days."""
    return run_backfill(SaleFollowUp, spark, data_dir)


def _filter_by_time_range(
    df: DataFrame, id_column: str, events: DataFrame
) -> DataFrame:
    """Keep rows within the per-phone time range of ``events``, padded by the follow-up window."""
    padding = lit(FOLLOW_UP_WINDOW)
    time_ranges = events.groupBy("phone").agg(
        (F.min("created_at") - padding).alias("since"),
        (F.max("created_at") + padding).alias("until"),
    )
    joined_df = skew_join(df, time_ranges, ["phone"], spread_by=[id_column])
    in_range = col("created_at").between(col("since"), col("until"))
    return joined_df.filter(in_range).select(*df.columns)


def _find_candidate_follow_ups(
    dials: DataFrame, sales: DataFrame, key_source: DataFrame
) -> DataFrame:
    """Return candidate follow-up dials, with the creation time range of the matching sales.

    Time buckets are as wide as the follow-up window. A sale's dials fall in its own bucket or the
    next, so each dial joins to a single range spanning at most two buckets, even for hot keys.
    """
    created_at = col("created_at")
    period = time_bucket(created_at, FOLLOW_UP_WINDOW)
    time_ranges = (
        sales.withColumn("period", explode(array(period, period + 1)))
        .groupBy("phone", "period")
        .agg(F.min(created_at).alias("since"), F.max(created_at).alias("until"))
    )
    joined_df = skew_join(
        dials.withColumn("period", period),
        time_ranges,
        ["phone", "period"],
        spread_by=["id"],
        key_source=key_source.withColumn("period", period),
    )
    in_range = created_at.between(col("since"), col("until") + lit(FOLLOW_UP_WINDOW))
    return joined_df.filter(in_range).drop("period")
