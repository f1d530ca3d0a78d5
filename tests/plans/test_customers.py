"""Tests of the customer, call and survey queries on synthetic rows with hand-computed results."""

from tests.support.frames import (
    parse_timestamp,
    call,
    checklist,
    contact,
    question,
    make_response,
    sale,
)


def test_corrections_replace_recorded_values(answer):
    corrections = checklist(
        customer_name=" Ana Banda ", phone="+1", alternative_phone_number="n/a"
    )
    cases = [
        sale(
            1, "1", first_name="Ana", alternative_phone_label="+2", metadata=corrections
        )
    ]
    assert answer("corrected_customers", cases=cases) == [(1, "Ana Banda", "1", "2", 1)]


def test_phones_cluster_across_sales_and_the_archive(answer):
    a, b, c, d = (digit * 9 for digit in "1234")
    cases = [
        sale(1, c, alternative_phone_label=f"+{b}"),
        sale(2, d, alternative_phone_label="12"),
    ]
    archive = [{"phone": "12", "cc_phone": b, "cc_alternative_phone": a}]
    clusters = answer("customer_identity_clusters", cases=cases, archive=archive)
    assert clusters == [(a, a, 3), (b, a, 3), (c, a, 3), (d, d, 1)]


def test_phone_correction_chains_resolve_using_latest_correction(answer):
    corrections = [
        ("1", "9", "junk"),
        ("1", "2", "1/2/2025"),
        ("2", "3", None),
        ("4", "5", None),
    ]
    archive = [
        {"phone": phone, "cc_phone": corrected, "call_max_date": call_date}
        for phone, corrected, call_date in [
            *corrections,
            ("5", "4", None),
            ("6", "+6", None),
        ]
    ]
    assert answer("phone_correction_chains", archive=archive) == [
        ("1", "2", "3", 2, False),
        ("2", "3", "3", 1, False),
        ("4", "5", None, None, True),
        ("5", "4", None, None, True),
    ]


def test_phone_directory_counts_occurrences_per_table(answer):
    directory = answer(
        "phone_directory",
        calls=[call(1, "+1", None)] * 2,
        cases=[sale(1, "1"), sale(2, "n/a")],
        archive=[{"phone": "(1)"}],
    )
    assert directory == [("1", 2, 1, 0, 0, 1, 3, "+1")]


def test_similar_customers_share_a_village_but_not_a_phone(answer):
    defaults = {"last_name": "Banda", "residence_level1": "C", "residence_level2": "W"}
    customers = [
        ("1", "Ana", "V"),
        ("2", "anna", "v"),
        ("+1", "Ana", "V"),
        ("3", "Ana", "Far"),
    ]
    cases = [
        sale(n, phone, first_name=name, residence_level3=village, **defaults)
        for n, (phone, name, village) in enumerate(customers)
    ]
    assert answer("similar_customers", cases=cases) == [
        (0, 1, "ANA BANDA", "ANNA BANDA", 1),
        (1, 2, "ANNA BANDA", "ANA BANDA", 1),
    ]


def test_unmatched_calls_get_first_applicable_reason(answer):
    phones = ["+254700000001", "n/a", "254700000001", "2", "0700000001", "9"]
    rows = {
        "cases": [sale(1, "+254700000001"), sale(2, "+2", verification_type="REPAIR")],
        "calls": [call(n, phone, "2025-02-01") for n, phone in enumerate(phones)],
    }
    assert answer("unmatched_calls", "call_id", "reason", "sale_id", **rows) == [
        (1, "no_phone", None),
        (2, "formatting", 1),
        (3, "other_type", 2),
        (4, "prefix", 1),
        (5, "no_sale", None),
    ]
    assert answer("call_history_with_sales", "call_id", "sale_id", **rows) == [(0, 1)]


def test_calls_are_numbered_per_sale_and_reconciled_with_recorded_attempts(answer):
    rows = {
        "cases": [
            sale(1, "1", created_at=parse_timestamp("2025-01-02")),
            sale(2, "1", created_at=parse_timestamp("2025-01-04"), call_attempts=5),
            sale(3, "3", is_verified=True),
            sale(4, "4"),
        ],
        "calls": [call(day, "+1", f"2025-01-0{day}") for day in (1, 2, 3, 4)],
    }
    assert answer("call_sale_attribution", **rows) == [
        (1, None, None, None),
        (2, 1, 0, 1),
        (3, 1, 86_400, 2),
        (4, 2, 0, 1),
    ]
    assert answer(
        "call_attempt_reconcile", "sale_id", "logged_calls", "finding", **rows
    ) == [
        (1, 2, "understated"),
        (2, 1, "overstated"),
        (3, 0, "verified_without_call"),
    ]


def test_survey_reports_count_contacts_rather_than_responses(answer):
    rows = {
        "cases": [sale(1, "12")],
        "surveys": [{"id": 8, "title": "Usage"}],
        "questions": [question(59, "Fuel"), question(60, "Why")],
        "contacts": [contact(1, "+1 2"), contact(2, "3")],
        "responses": [
            make_response(1, 59, 1, "Coal"),
            make_response(2, 59, 1, "['Gas', 'wood']"),
            make_response(3, 59, 2, " gas"),
            make_response(4, 60, 2, "blank"),
        ],
    }
    assert answer("answer_distribution", **rows) == [
        (59, "GAS", "Fuel", 2, 1.0),
        (59, "WOOD", "Fuel", 1, 0.5),
    ]
    assert answer("survey_completion", **rows) == [
        (59, 8, "Usage", 2, 2, 2, 1, 1.0),
        (60, 8, "Usage", 2, 1, 0, 1, 0.0),
    ]
    assert answer("answers_by_clean_phone", **rows) == [
        (1, "Fuel", "12", "Gas', 'wood", True)
    ]
