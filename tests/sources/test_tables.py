"""Test that writes to published tables are atomic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from ringback.errors import NotPublishedError, PublishError
from ringback.sources.folders import Folder
from ringback.sources.tables import KeyedTable, Table
from tests.support.frames import make_df, collect_sorted


def test_reading_unpublished_table_raises(spark, tmp_path):
    table = Table(spark, tmp_path / "new")
    assert not table.exists()
    with pytest.raises(NotPublishedError):
        table.read()


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    table = Table(spark, tmp_path)
    snapshot_df = table.replace(make_df(spark, "a int", [(1,)]))
    table.replace(make_df(spark, "b string", [("new",)]))
    assert collect_sorted(snapshot_df) == [(1,)]
    assert collect_sorted(Table(spark, tmp_path).read()) == [("new",)]


def test_failed_load_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(2))
    failing_expr = when(col("id") < 90, col("id")).otherwise(raise_error(lit("lost")))
    with pytest.raises(PublishError):
        table.replace(
            spark.range(100, numPartitions=4).select(failing_expr.alias("id"))
        )
    assert collect_sorted(table.read()) == [(0,), (1,)]
    assert table.version() == 1


def test_orphan_files_from_aborted_load_are_not_published(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(1))
    spark.range(50, 60).write.parquet(str(tmp_path / "load-000002-killed"))
    assert collect_sorted(table.read()) == [(0,)]
    table.append(spark.range(1, 2))
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_append_evolves_schema_and_skips_replayed_batches(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(make_df(spark, "a int", [(1,)]), batch_id=0)
    for _ in range(2):
        table.append(make_df(spark, "b string, a int", [("x", 2)]), batch_id=1)
    table.append(make_df(spark, "a int", [(9,)]), batch_id=0)
    assert collect_sorted(table.read()) == [(1, None), (2, "x")]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table, expected = KeyedTable(spark, tmp_path, ["key"], max_loads=2), {
        0: "first",
        1: "first",
    }
    table.replace(make_df(spark, "key int, value string", list(expected.items())))
    updates = [({1: "a", 2: "a"}, [0, 2]), ({3: None}, [1]), ({0: "c"}, [7]), ({}, [3])]
    for upserts, deleted_keys in updates:
        table.upsert(
            make_df(spark, "key int, value string", list(upserts.items())),
            make_df(spark, "key int", [(key,) for key in deleted_keys]),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert collect_sorted(table.read()) == sorted(expected.items())
        assert len(table.folders()) <= 2
    assert table.version() == 5


def test_single_key_update_reads_and_compacts_only_its_bucket(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], bucket_by=["id"], max_loads=2)
    initial_files = set(
        table.replace(spark.range(500).withColumn("total", col("id"))).inputFiles()
    )
    update_df = make_df(spark, "id bigint, total bigint", [(7, 100)])
    (bucket_file,) = table.read(touched_by=update_df).inputFiles()
    for batch_id in range(3):
        table.accumulate(update_df, batch_id, total=F.sum("total"))
    assert len(initial_files) > 1 and initial_files - set(
        table.read().inputFiles()
    ) == {bucket_file}
    assert collect_sorted(table.read()) == [
        (key, key + 300 * (key == 7)) for key in range(500)
    ]


def test_delete_is_preserved_when_compaction_skips_oldest_load(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], max_loads=2)
    for key in range(5):
        table.upsert(spark.range(key, key + 1), spark.range(1) if key == 3 else None)
    assert "load-000003" in table.folders()[0]
    assert collect_sorted(table.read()) == [(key,) for key in range(1, 5)]


def test_append_keeps_folder_count_within_max_loads(spark, tmp_path):
    table = Table(spark, tmp_path, max_loads=3)
    for _ in range(9):
        table.append(spark.range(2))
        assert len(table.folders()) <= 3
    assert table.read().count() == 18


def test_late_and_replayed_loads_do_not_overwrite_newer_rows(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    loads = [
        [(1, None, "undated"), (2, 5, "newest"), (3, None, "only")],
        [
            (1, 1, "dated"),
            (2, 4, "late"),
            (2, None, "later still"),
            (3, None, "replay"),
        ],
    ]
    for load in loads:
        table.merge_latest(
            make_df(spark, "id int, time int, value string", load), ["time"]
        )
    assert collect_sorted(table.read(), "id", "value") == [
        (1, "dated"),
        (2, "newest"),
        (3, "only"),
    ]


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("commit", "première")
    with pytest.raises(FileExistsError):
        folder.create_text("commit", "second")
    assert folder.read_text("commit") == "première"
