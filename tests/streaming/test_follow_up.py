"""Test the follow-up stream against a brute-force reference and check per-batch reads."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from ringback.plans.calls.timing import FOLLOW_UP_WINDOW
from ringback.streaming.runner import backfill
from ringback.streaming.sales import SaleFollowUp
from tests.support.frames import (
    TABLES,
    parse_timestamp,
    call,
    collect_sorted,
    sale,
    make_sources,
    write_table,
)

pytestmark = pytest.mark.usefixtures("no_broadcast")


def brute_force_follow_ups(sales, calls):
    """Compute the expected rows by comparing every sale with every call."""

    def normalize_phone(phone):
        return "".join(filter(str.isdigit, phone or ""))

    rows = set()
    for sale_row in (row for row in sales if row["created_at"]):
        phone, sale_ts = (
            normalize_phone(sale_row["main_contact"]),
            sale_row["created_at"],
        )
        matched_calls = [
            row for row in calls if phone and normalize_phone(row["phone"]) == phone
        ]
        dated_calls = [row for row in matched_calls if row["created_at"]]
        follow_ups = [
            row
            for row in dated_calls
            if sale_ts <= row["created_at"] <= sale_ts + FOLLOW_UP_WINDOW
        ]
        first_call_ts = min((row["created_at"] for row in follow_ups), default=None)
        rows.add(
            (
                sale_row["id"],
                len({row["id"] for row in follow_ups}),
                first_call_ts,
                not follow_ups,
            )
        )
    return sorted(rows)


def test_matches_brute_force_for_dirty_and_duplicate_rows_at_window_boundaries(
    spark, tmp_path
):
    rng = random.Random(7)
    boundary = (
        datetime.min
        + (parse_timestamp("2025-06-01") - datetime.min)
        // FOLLOW_UP_WINDOW
        * FOLLOW_UP_WINDOW
    )
    days = [boundary + timedelta(days=day) for day in range(10)]
    timestamps = [
        None,
        *(
            str(day + timedelta(microseconds=offset))
            for day in days
            for offset in (-1, 0, 1)
        ),
    ]
    phones = [None, "", "n/a", *["+1", "1"] * 4, *map(str, range(2, 12))]
    ids = [None, *range(6)]
    sales = [
        sale(n, rng.choice(phones), created_at=parse_timestamp(rng.choice(timestamps)))
        for n in range(80)
    ]
    calls = [
        call(rng.choice(ids), rng.choice(phones), rng.choice(timestamps))
        for _ in range(120)
    ]
    batches = [
        {"cases": [], "calls": []},
        {"cases": sales[:50], "calls": calls[:70] * 2},
        {"calls": calls[50:]},
        {"cases": sales[40:] * 2},
    ]

    job = SaleFollowUp(spark, str(tmp_path), make_sources(spark, tmp_path / "static"))
    for batch_number, input_batch in enumerate(batches):
        for name, rows in input_batch.items():
            write_table(
                tmp_path / "inbox" / TABLES[name] / f"{batch_number}.parquet",
                TABLES[name],
                rows,
            )
        job.start().awaitTermination()
    assert collect_sorted(job.read()) == brute_force_follow_ups(sales, calls)


def test_batch_scans_dial_log_once_and_preaggregates_calls(
    spark, tmp_path, monkeypatch
):
    scans = []
    sequence_row_counts = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        leaves = writer._df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().startswith("Scan parquet"):
                scans.append(leaf.relation().location().rootPaths().toString())
        original_write(writer, path)
        if "/sequence-" in path:
            sequence_row_counts.append(spark.read.parquet(path).count())

    days = ["2025-01-01", "2025-12-01"]
    sales = [
        sale(n, "+1", created_at=parse_timestamp(day)) for n, day in enumerate(days)
    ]
    calls = [
        call(n, "1", str(parse_timestamp(days[0]) + timedelta(hours=n)))
        for n in range(365 * 24)
    ]
    sources = make_sources(spark, tmp_path / "sources", cases=sales, calls=calls)
    job = SaleFollowUp(spark, str(tmp_path / "home"), sources)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    backfill(job, deliveries=1)

    assert collect_sorted(job.read()) == [
        (n, 73, parse_timestamp(day), False) for n, day in enumerate(days)
    ]
    assert sum(job.dial_log.path in scan for scan in scans) == 1
    # Three rows per sale: the sale itself, one event before it and one after.
    assert sequence_row_counts == [3 * len(sales)]
