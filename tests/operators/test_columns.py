"""Tests of column naming and deduplication by key."""

import pytest

from ringback.errors import ColumnNameError
from ringback.operators import columns
from ringback.operators.ranking import latest_per_key
from tests.support.frames import evaluate, make_df, collect_sorted
from tests.support.sessions import overriding


def test_column_name_normalization_matches_in_python_and_spark(spark):
    expected = {
        "To cook ?": "to_cook_",
        "No. of `x`": "no_of_x",
        "Où\xa0(1-5)²": "où\xa015²",
    }
    assert [columns.column_name(text) for text in expected] == list(expected.values())
    assert evaluate(spark, columns.column_name_of, list(expected)) == list(
        expected.values()
    )


def test_sanitize_names_rejects_collisions(spark):
    with pytest.raises(ColumnNameError, match="in_use"):
        columns.sanitize_names(make_df(spark, "`In use` int, `in use?` int", []))


def test_detects_name_collision_after_truncation_at_character_boundary():
    names = ["x" * 62 + "é", "x" * 62 + "ж"]
    columns.require_unique_names(names)
    with pytest.raises(ColumnNameError):
        columns.require_unique_names(names, columns.MAX_IDENTIFIER_BYTES)


def test_collect_headers_raises_above_pivot_max_values(spark):
    with overriding(spark, "spark.sql.pivotMaxValues", "3"):
        assert len(columns.collect_headers(spark.range(3))) == 3
        with pytest.raises(ColumnNameError, match="more than 3"):
            columns.collect_headers(spark.range(4))


def test_tables_are_unioned_by_name_and_cast_to_string(spark):
    dfs = [
        make_df(spark, "a int, b boolean", [(1, True)]),
        make_df(spark, "c int, a int", [(3, 2)]),
    ]
    string_df = columns.cast_to_string(columns.union_by_name(dfs), null_as="")
    assert collect_sorted(string_df) == [("1", "True", ""), ("2", "", "3")]


def test_latest_per_key_keeps_entire_row_and_ranks_nulls_last(spark):
    rows = [
        ("a", None, 9, "x"),
        ("a", 1, 1, "y"),
        ("a", 1, 2, None),
        (None, None, 3, "z"),
    ]
    df = make_df(spark, "key string, time int, id int, value string", rows)
    assert collect_sorted(latest_per_key(df, ["key"], ["time", "id"])) == [
        rows[3],
        rows[2],
    ]
