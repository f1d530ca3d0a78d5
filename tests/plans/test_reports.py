"""Test reports on small synthetic datasets with manually computed results."""

from datetime import date

from tests.support.frames import (
    parse_timestamp,
    call,
    checklist,
    contact,
    make_registration,
    make_response,
    sale,
)

JANUARY, FEBRUARY, APRIL = (date(2025, month, 1) for month in (1, 2, 4))


def make_sheet_row(phone, status, day, **fields):
    return {"phone": phone, "call_status": status, "call_max_date": day, **fields}


def test_agent_scorecard_ranks_monthly_and_compares_with_previous_month(answer):
    archive = [
        make_sheet_row("1", "verified", "2025-01-05", call_agent=" ann"),
        make_sheet_row("2", "busy", "2025-01-06", call_agent="Ann"),
        make_sheet_row("3", "verified", "2025-01-07", call_agent="Bo"),
        make_sheet_row("4", "verified", "2025-02-01", call_agent="Ann"),
        make_sheet_row("5", "busy", "2025-04-01", call_agent="Ann"),
        make_sheet_row("6", "busy", "2025-04-01", call_agent=" "),
    ]
    columns = ("agent", "call_month", "verified_rate", "month_rank", "rate_change")
    assert answer("agent_scorecard", *columns, archive=archive) == [
        ("ANN", JANUARY, 0.5, 1, None),
        ("ANN", FEBRUARY, 1.0, 1, 0.5),
        ("ANN", APRIL, 0.0, 1, None),
        ("BO", JANUARY, 1.0, 1, None),
    ]


def test_callback_queue_sorts_by_priority_attempts_and_last_call_time(answer):
    cases = [
        sale(1, "1", call_attempts=1, last_call_time=parse_timestamp("2025-01-01")),
        sale(2, "2", call_attempts=1),
        sale(3, "3"),
        sale(4, "4", call_attempts=9, priority="HIGH"),
        sale(5, "5", is_verified=True),
        sale(6, "6", status="closed"),
        sale(7, "n/a"),
    ]
    queue = answer("callback_queue", "queue_no", "phone", "attempts", cases=cases)
    assert queue == [(1, "4", 9), (2, "3", 0), (3, "2", 1), (4, "1", 1)]


def test_daily_backlog_fills_date_gaps_and_clamps_close_date_to_open_date(answer):
    common_fields = {"created_at": parse_timestamp("2025-01-01 10:00")}
    cases = [
        sale(1, **common_fields),
        sale(
            2,
            status="closed",
            last_call_time=parse_timestamp("2025-01-03"),
            **common_fields,
        ),
        sale(
            3,
            status="closed",
            last_call_time=parse_timestamp("2024-12-01"),
            **common_fields,
        ),
    ]
    assert answer("daily_backlog", cases=cases) == [
        (None, date(2025, 1, 1), 3, 1, 2),
        (None, date(2025, 1, 2), 0, 0, 2),
        (None, date(2025, 1, 3), 0, 1, 1),
    ]


def test_fuel_mix_counts_verified_households_once_by_latest_known_fuel(answer):
    archive = [
        make_sheet_row(phone, status, day, primary_fuel=fuel, country="KEN")
        for phone, status, day, fuel in [
            ("1", "verified", "2025-01-01", "wood"),
            ("1", "verified", "2025-02-01", " gas"),
            ("1", "verified", "2025-03-01", "blank"),
            ("2", "verified", None, "Wood"),
            ("3", "busy", None, "Wood"),
        ]
    ]
    mix = answer("fuel_mix", archive=archive)
    assert mix == [("KENYA", "GAS", 1, 0.5), ("KENYA", "WOOD", 1, 0.5)]


def test_team_rollup_backfills_leaders_from_registrations(answer):
    rows = {
        "cases": [
            sale(1, activator_id="a", team_leader="Lee", is_verified=True),
            sale(2, activator_id="b", team_leader="blank", survey_id=7),
        ],
        "registrations": [make_registration(7, None, None, "Lee")],
    }
    assert answer("sales_team_rollup", **rows) == [
        ("activator", None, "Lee", "a", 1, 1, 1, 0, 1.0),
        ("activator", None, "Lee", "b", 1, 0, 0, 1, None),
        ("manager", None, None, None, 2, 1, 1, 1, 1.0),
        ("team", None, "Lee", None, 2, 1, 1, 1, 1.0),
        ("total", None, None, None, 2, 1, 1, 1, 1.0),
    ]
    backfilled = answer("team_leader_backfill", "team_leader", "leader_filled", **rows)
    assert backfilled == [("Lee", False), ("Lee", True)]


def test_serial_mismatch_reports_first_matching_reason(answer):
    serials = {
        "both_empty": (None, None),
        "not_captured": ("AB1234", None),
        "not_recorded": (None, "AB1234"),
        "equal": ("AB1234-01", "ab1234"),
        "case_only": ("ab1234", "AB1234"),
        "spacing": ("AB1234", "AB 1234"),
        "among_several": ("AB1234", "AB1234 & CD5678"),
        "ending_only": ("AB1234", "B1234"),
        "one_edit": ("AB1234", "AB1235"),
        "different": ("AB1234", "BA1234"),
    }
    archive = [
        {"source_callsheet": reason, "sn_mode": recorded, "sn_cc": captured}
        for reason, (recorded, captured) in serials.items()
    ]
    reasons = answer(
        "serial_mismatch_reasons", "source_callsheet", "reason", archive=archive
    )
    assert reasons == [(reason, reason) for reason in sorted(serials)]


def test_status_history_merges_consecutive_equal_statuses_into_periods(answer):
    archive = [
        make_sheet_row("1", "busy", "2025-01-01"),
        make_sheet_row("1", "Busy", "2025-01-09"),
        make_sheet_row("1", "busy", "2025-02-01"),
        make_sheet_row("1", "verified", "2025-02-01"),
        make_sheet_row("1", "", "2025-03-01"),
    ]
    assert answer("status_history", archive=archive) == [
        ("1", JANUARY, FEBRUARY, "BUSY", None, 2),
        ("1", FEBRUARY, None, "FULLY VERIFIED", "BUSY", 1),
    ]


def test_time_to_first_call_uses_first_call_after_sale(answer):
    cases = [
        sale(n, f"+{n}", created_at=parse_timestamp("2025-01-10")) for n in (1, 2, 3)
    ]
    calls = [
        call(1, "1", "2025-01-09"),
        call(2, "1", "2025-01-10 00:01"),
        call(3, "2", "2025-01-12 00:00:01"),
    ]
    wait_times = answer("time_to_first_call", cases=cases, calls=calls)
    assert wait_times == [(None, JANUARY, 3, 2, 1, 60, 172_801)]


def test_funnel_stage_counts_only_sales_from_previous_stage(answer):
    cases = [
        sale(
            n,
            str(n),
            created_at=parse_timestamp("2025-01-08"),
            survey_id=n,
            is_verified=n != 3,
        )
        for n in range(1, 6)
    ]
    funnel = answer(
        "verification_funnel",
        cases=cases,
        registrations=[make_registration(n, None, None) for n in (2, 3, 4, 5)],
        calls=[call(n, str(n), "2025-01-09") for n in (1, 3, 4, 5, 5)],
        contacts=[contact(n, f"+{n}") for n in range(1, 6)],
        responses=[make_response(n, 1, n, None) for n in (1, 2, 3, 5)],
    )
    assert funnel == [(date(2025, 1, 6), 5, 4, 3, 2, 1)]


def test_verification_rates_count_rows_and_distinct_phones(answer):
    serials = {"sn_mode": "AB1234", "sn_cc": "AB1234"}
    archive = [
        make_sheet_row(
            "1", "verified", None, country="KEN", start_date="2025-01-05", **serials
        ),
        make_sheet_row("1", "busy", None, country="Kenya", start_date="2025-02-05"),
    ]
    assert answer("verification_rates", archive=archive) == [
        ("country", "KENYA", None, 2, 1, 1, 1, 0.5, 0.5),
        ("country_month", "KENYA", JANUARY, 1, 1, 1, 1, 1.0, 1.0),
        ("country_month", "KENYA", FEBRUARY, 1, 1, 0, 0, 0.0, 0.0),
        ("total", None, None, 2, 1, 1, 1, 0.5, 0.5),
    ]


def test_failed_and_corrected_items_are_counted_at_every_grain(answer):
    cases = [
        sale(1, metadata=checklist(phone="+1")),
        sale(2, metadata=checklist(phone="").replace("False", "True")),
    ]
    assert answer("checklist_failure_rates", cases=cases) == [
        ("phone", grain, None, None, 2, 1, 1, 0.5)
        for grain in ("both", "channel", "item", "product")
    ]
