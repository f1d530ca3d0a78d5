"""Tests of the fraud and serial number checks on synthetic rows with hand-computed results."""

from hashlib import sha256

from tests.support.frames import parse_timestamp, make_registration, sale


def test_audit_samples_five_percent_of_verified_sales_per_agent_rounded_up(answer):
    cases = [sale(n, cx_agent="ann ", is_verified=True) for n in range(21)]
    cases += [sale(30, is_verified=True), sale(31, cx_agent="Bo", is_verified=False)]
    sample_order = sorted(
        range(21), key=lambda n: sha256(f"2026-01-01:{n}".encode()).hexdigest()
    )
    assert answer("audit_sample", "agent", "draw_no", "sale_id", cases=cases) == [
        ("", 1, 30),
        ("ANN", 1, sample_order[0]),
        ("ANN", 2, sample_order[1]),
    ]


def test_exposure_propagates_only_through_phones_and_serials_meeting_min_length(answer):
    cases = [
        sale(1, "+111111111", sn_mod="AB1", recent_disposition=" Denies purchase"),
        sale(2, "111111111", sn_mod="CD5678-01"),
        sale(3, "222", sn_mod="cd5678"),
        sale(4, "222", sn_mod="AB1"),
    ]
    assert answer("denied_sale_exposure", cases=cases) == [
        (1, 0, 1),
        (2, 1, 1),
        (3, 2, 1),
    ]


def test_serial_with_two_distinct_phones_is_reported_as_duplicate(answer):
    cases = [
        sale(1, "+1", sn_mod="AB1234-01", activator_id="a", is_verified=True),
        sale(
            2,
            "2",
            sn_mod=" ab1234",
            activator_id="a",
            created_at=parse_timestamp("2025-01-01"),
        ),
        sale(3, "n/a", sn_mod="AB1234"),
        sale(4, "+4", sn_mod="CD5678"),
        sale(5, "4", sn_mod="CD5678"),
    ]
    assert answer("duplicate_serials", cases=cases) == [("AB1234", 3, 2, 1, 1, 2)]


def test_resubmission_session_can_span_more_than_one_day(answer):
    times = ["2025-01-01", "2025-01-02", "2025-01-03", "2025-01-04 00:00:01"]
    cases = [
        sale(n, "1", sn_mod="AB", submission_time=parse_timestamp(time))
        for n, time in enumerate(times)
    ]
    assert answer("resubmitted_sales", cases=cases) == [
        (1, 0, 1, 86_400),
        (2, 0, 2, 172_800),
    ]


def test_sales_and_registrations_are_reconciled_in_both_directions(answer):
    cases = [
        sale(1, "+1", survey_id=10, sn_mod="ab1-01", team_leader="blank"),
        sale(2, "+2", survey_id=10, team_leader="lee"),
        sale(3, survey_id=99),
        sale(4),
    ]
    registrations = [
        make_registration(10, "1", "AB1", "Lee"),
        make_registration(11, None, None),
    ]
    assert answer(
        "sales_registration_reconcile", cases=cases, registrations=registrations
    ) == [
        (None, 11, "registration_only", None, None, None),
        (1, 10, "agrees", True, True, None),
        (2, 10, "differs", False, None, True),
        (3, None, "unknown_registration", None, None, None),
        (4, None, "no_reference", None, None, None),
    ]


def test_shared_phone_requires_at_least_three_distinct_names(answer):
    customers = [
        ("1", "Ana"),
        ("1", "Aná"),
        ("1", "Bo"),
        ("1", " "),
        ("2", "Ana"),
        ("2", "ANA "),
    ]
    cases = [
        sale(n, phone, first_name=name, activator_id="ba"[n % 2])
        for n, (phone, name) in enumerate([*customers, ("2", "Bo")])
    ]
    assert answer("shared_phones", cases=cases) == [("1", 4, 3, "a", 0.5)]


def test_captured_serials_are_matched_to_registered_owners(answer):
    archive = [{"phone": "+1", "sn_cc": "AB111, CD222 & EF333 stove"}] * 2
    registrations = [
        make_registration(1, "1", "ab111-01"),
        make_registration(2, "2", "AB111"),
    ]
    registrations.append(make_registration(3, "2", "CD222"))
    assert answer(
        "captured_serial_owners", archive=archive, registrations=registrations
    ) == [
        ("1", "AB111", 2, "own", 1),
        ("1", "CD222", 1, "other_customer", 3),
        ("1", "EF333", 0, "unregistered", None),
    ]


def test_serial_near_matches_include_single_edits_but_not_transpositions(answer):
    archive = [{"phone": "+1", "sn_cc": "AB1234", "sn_mode": "XX00000"}]
    registrations = [
        make_registration(n, str(n), serial)
        for n, serial in enumerate(["AB1243", "AB123", "AB1235"])
    ]
    assert answer(
        "serial_near_matches", archive=archive, registrations=registrations
    ) == [
        ("AB1234", "AB123", 1, True),
        ("AB1234", "AB1235", 2, False),
    ]
