"""Test validation and casting of sources to their declared schemas."""

import pytest

from ringback.errors import MissingColumnError
from ringback.sources import schemas
from tests.support.frames import parse_timestamp, make_df, collect_sorted


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnError, match="main_contact, team_leader"):
        schemas.conform_to_schema(
            make_df(spark, "id bigint, sn_mod string", []), schemas.REGISTRATIONS
        )


def test_accepts_phone_column_alias_and_orders_extra_columns_last(spark):
    source_df = make_df(
        spark,
        "extra int, team_leader string, sn_mod string, phone string, id int",
        [(0, "Lead", "AB123", "+1", 7)],
    )
    conformed_df = schemas.conform_to_schema(source_df, schemas.REGISTRATIONS)
    assert conformed_df.columns == [
        "id",
        "main_contact",
        "sn_mod",
        "team_leader",
        "extra",
    ]
    assert collect_sorted(conformed_df) == [(7, "+1", "AB123", "Lead", 0)]


def test_phone_column_takes_precedence_over_main_contact(spark):
    schema = "id bigint, main_contact string, phone string, sn_mod string, team_leader string"
    source_df = make_df(spark, schema, [(7, "+1", "+2", None, None)])
    assert collect_sorted(
        schemas.conform_to_schema(source_df, schemas.REGISTRATIONS)
    ) == [(7, "+2", None, None)]


def test_casts_drifted_types_to_declared_schema(spark):
    source_df = make_df(
        spark,
        "id double, name array<string>, main_contact double, created_at string, updated_at date",
        [
            (
                101.0,
                ["Bo"],
                254700000001.0,
                "25/04/2025",
                parse_timestamp("2025-05-01").date(),
            ),
            (2.5, None, None, "junk", None),
        ],
    )
    conformed_df = schemas.conform_to_schema(source_df, schemas.CALLS)
    assert (
        conformed_df.dtypes
        == make_df(spark, schemas.SCHEMAS[schemas.CALLS].toDDL(), []).dtypes
    )
    assert collect_sorted(conformed_df) == [
        (None, None, None, None, None),
        (
            101,
            "['Bo']",
            "254700000001",
            parse_timestamp("2025-04-25"),
            parse_timestamp("2025-05-01"),
        ),
    ]
