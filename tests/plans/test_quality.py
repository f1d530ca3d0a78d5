"""Test data quality reports against manually computed counts and published output."""

from tests.support.frames import (
    parse_timestamp,
    call,
    checklist,
    contact,
    question,
    make_response,
    sale,
)
from tests.support.golden import GOLDEN


def test_reports_reconcile_all_golden_dataset_rows(answer):
    rows = GOLDEN | {"calls": [*GOLDEN["calls"], call(17, "+254700000001", None)]}
    rows["cases"] = [*GOLDEN["cases"], sale(0, "254700000001", sn_mod="XY0001")]
    assert [row[1:] for row in answer("refresh_row_accounting", **rows)] == [
        ("before_cutoff", 1),
        ("no_sale", 2),
        ("shown", 1),
        ("superseded", 2),
        ("undated", 1),
        ("other_type", 1),
        ("shown", 3),
        ("superseded", 1),
    ]
    assert answer("superseded_sales", **rows) == [(0, "254700000001", 1, False)]
    assert answer("newest_record_per_phone", "sale_id", **rows) == [(1,), (2,), (3,)]
    assert answer("repeated_sheet_rows", "name", "copies", **rows) == [("Eli Banda", 2)]
    assert answer("ambiguous_registrations", **rows) == [
        ("254700000001", 2, 2, 101, "AB1234")
    ]
    assert answer("survey_respondents", "id", **rows) == [(21,), (22,)]


def test_integrity_checks_reject_null_foreign_keys_but_allow_null_timestamps(answer):
    checks = answer(
        "source_integrity_checks",
        calls=[
            call(1, "1", None),
            call(2, "n/a", "2025-02-01", updated_at=parse_timestamp("2025-01-01")),
        ],
        contacts=[contact(1, "1")],
        responses=[make_response(5, 59, None, "x"), make_response(6, 59, 1, "x")],
    )
    assert [row for row in checks if row[2]] == [
        ("call_phone", 2, 1, 2),
        ("call_time_order", 2, 1, 2),
        ("response_contact", 2, 1, 5),
        ("response_question", 2, 2, 5),
    ]


def test_source_profile_distinguishes_missing_value_types(answer):
    texts = [None, "", " ", "nan", "nan", "['é']", "Nan"]
    profile = answer(
        "source_profile", responses=[make_response(1, 1, 1, text) for text in texts]
    )
    assert [row[1:] for row in profile if row[2]] == [("answer", 7, 1, 2, 2, 1, 5, 5)]


def test_detects_full_and_truncated_column_name_collisions(answer):
    texts = ["Country?", "x" * 63 + "a", "x" * 63 + "b"]
    names = answer(
        "dynamic_column_names",
        questions=[question(n, text) for n, text in enumerate(texts)],
        cases=[sale(1, metadata=checklist(**{"Serial No.": ""}))],
    )
    assert {(row[1], row[3]) for row in names if row[4]} == {
        ("country", True),
        *zip(texts, [True, False, False]),
    }
    assert "checklist_serial_no_updated_to" in {row[2] for row in names}
