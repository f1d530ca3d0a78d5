"""Test incremental updates, change feeds, archiving and export of warehouse tables."""

import csv
from pathlib import Path

from ringback.plans.warehouse.archive import append_new_rows
from ringback.plans.warehouse.changes import (
    diff_detail_versions,
    split_sources,
    update_detail,
)
from ringback.plans.warehouse.detail import build_detail, detail_table, discover_layout
from ringback.plans.warehouse.export import export_detail, with_record_numbers
from ringback.sources.tables import Table
from ringback.sources.tsv import TsvTable
from tests.support.frames import (
    parse_timestamp,
    call,
    checklist,
    make_df,
    collect_sorted,
    sale,
    make_sources,
)
from tests.support.sessions import overriding


def test_incremental_update_matches_rebuild_and_writes_only_affected_phones(
    spark, tmp_path
):
    old_ts = parse_timestamp("2025-02-01")
    new_ts = parse_timestamp("2025-11-01")
    calls = [call(10, "+3", "2025-03-01", name="Early Caller")]
    initial_sales = [sale(n, f"+{n}", updated_at=old_ts) for n in (1, 2, 4)]
    updated_sales = [
        *initial_sales[:2],
        sale(3, "+3", updated_at=new_ts, metadata=checklist(location="Ward 5")),
        sale(4, "+4", updated_at=new_ts, verification_type="REPAIR"),
    ]
    before = make_sources(spark, tmp_path / "before", cases=initial_sales, calls=calls)
    calls.append(call(11, "+2", "2025-11-02", name="Late Caller"))
    after = make_sources(spark, tmp_path / "after", cases=updated_sales, calls=calls)

    table = detail_table(spark, str(tmp_path / "detail"))
    table.replace(build_detail(before))
    rebuilt_df = build_detail(after, discover_layout(after))
    expected = collect_sorted(rebuilt_df)
    _, increment = split_sources(after, parse_timestamp("2025-10-01"))
    for _ in range(2):
        update_detail(table, after, increment)
        assert collect_sorted(table.read(), *rebuilt_df.columns) == expected
    assert "checklist_location_updated_to" in table.read().columns
    assert collect_sorted(spark.read.parquet(table.folders()[-1]), "phone") == [
        ("2",),
        ("3",),
        ("4",),
    ]


def test_incremental_update_deletes_stale_rows_when_sale_phone_changes(spark, tmp_path):
    def make_sale(sale_id, phone, updated_at):
        return sale(
            sale_id,
            phone,
            created_at=parse_timestamp(f"2025-01-0{sale_id}"),
            updated_at=parse_timestamp(updated_at),
        )

    calls = [call(10, "+2", "2025-03-01")]
    initial_sales = [
        make_sale(sale_id, f"+{sale_id}", "2025-02-01") for sale_id in (1, 2, 3)
    ]
    updated_sales = [
        make_sale(1, "+8", "2025-11-01"),
        make_sale(2, "+9", "2025-11-01"),
        initial_sales[2],
    ]
    table = detail_table(spark, str(tmp_path / "detail"))
    table.replace(
        build_detail(
            make_sources(spark, tmp_path / "before", cases=initial_sales, calls=calls)
        )
    )
    after = make_sources(spark, tmp_path / "after", cases=updated_sales, calls=calls)
    update_detail(table, after, split_sources(after, parse_timestamp("2025-10-01"))[1])
    assert collect_sorted(table.read(), "phone", "id") == [
        ("3", "3"),
        ("8", "1"),
        ("9", "2"),
    ]


def test_change_feed_distinguishes_null_from_empty_string(spark):
    schema = "phone string, a string, b string"
    old_df = make_df(
        spark, schema, [("1", None, "x"), ("2", None, None), ("4", "gone", None)]
    )
    new_df = make_df(
        spark, schema, [("1", "", "x"), ("2", None, None), ("3", None, "y")]
    )
    assert collect_sorted(diff_detail_versions(old_df, new_df, ["a", "b"])) == [
        ("1", "a", None, "", "changed"),
        ("3", "b", None, "y", "added"),
        ("4", "a", "gone", None, "removed"),
    ]


def test_append_new_rows_is_idempotent_and_preserves_existing_duplicates(
    spark, tmp_path
):
    existing_row = {"phone": "1"}
    new_row = {"phone": "1", "name": ""}
    archive = Table(spark, tmp_path / "archive")
    archive.replace(
        make_sources(
            spark, tmp_path / "old", archive=[existing_row, existing_row]
        ).archive
    )
    incoming_df = make_sources(
        spark, tmp_path / "new", archive=[existing_row, new_row]
    ).archive
    assert [append_new_rows(archive, incoming_df) for _ in range(2)] == [1, 0]
    assert collect_sorted(archive.read(), "name") == [(None,), (None,), ("",)]


def test_export_sorts_newest_first_across_part_files(spark, tmp_path):
    timestamps = ["2025-03-01 00:00:00.500000", "2025-03-01 00:00:00", None]
    rows = [(f"{n:03d}", timestamps[n // 40], "two\nlines") for n in range(120)]
    target = TsvTable(spark, tmp_path)
    with overriding(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        for input_rows in (rows[:5], rows[::-1]):
            detail_df = make_df(
                spark, "phone string, updated_at string, notes string", input_rows
            )
            export_detail(detail_df, target)

    (folder,) = target.folders()
    files = sorted(Path(folder).glob("part-*"))
    lines = "".join(file.read_text() for file in files).splitlines(keepends=True)
    assert len(files) > 1
    assert [record[0] for record in csv.reader(lines, delimiter="\t")] == [
        row[0] for row in rows
    ]
    assert collect_sorted(with_record_numbers(target.read())) == [
        (n + 1, *row) for n, row in enumerate(rows)
    ]
