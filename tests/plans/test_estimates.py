"""Tests of sketch estimates against exact counts, on enough rows to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ringback.plans.estimates.distributions import estimate_delays, estimate_hot_phones
from ringback.plans.estimates.reach import estimate_overlap, estimate_reach
from ringback.sources import schemas
from tests.support.frames import (
    parse_timestamp,
    call,
    make_registration,
    sale,
    make_sources,
)

START = parse_timestamp("2025-01-01 12:00")


def make_skewed_phone(index: int) -> str:
    """Return a phone from a skewed mix of a placeholder, blanks, a few hot keys and a long tail."""
    if index % 3 == 0:
        return "0"
    if index % 50 == 1:
        return ""
    return str(index % 1000 % 37 if index % 20 == 2 else index % 70_001)


CALLS = [
    (make_skewed_phone(n), START + timedelta(days=n // 3000 * 2))
    for n in range(120_000)
]
DELAYS = {"Stove": [n * n for n in range(9_000)], None: [5, 5, 7]}


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    calls = [
        call(n, f"+{phone}", time.isoformat()) for n, (phone, time) in enumerate(CALLS)
    ]
    delays = [
        (product, delay)
        for product, values in DELAYS.items()
        for delay in [*values, -1]
    ]
    cases = [
        sale(
            n,
            f"({n * 10})",
            product_name=product,
            is_verified=True,
            submission_time=START,
            last_call_time=START + timedelta(seconds=delay + 0.5),
        )
        for n, (product, delay) in enumerate(delays)
    ]
    return make_sources(
        spark,
        tmp_path_factory.mktemp("estimates"),
        calls=[*calls, call(-1, "0", None)],
        cases=cases,
        registrations=[
            make_registration(n, str(n), None) for n in range(50_000, 110_000)
        ],
        archive=[{"phone": "5"}, {"phone": "n/a"}],
    )


def close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (exact if scale is None else scale))


def test_reach_is_within_five_percent(sources):
    phones_by_day = defaultdict(list)
    for phone, time in CALLS:
        if phone:
            phones_by_day[time.date()].append(phone)

    def count_distinct(end, window_days):
        return len(
            set().union(
                *(
                    phones_by_day[day]
                    for day in phones_by_day
                    if 0 <= (end - day).days < window_days
                )
            )
        )

    rows = estimate_reach(sources.calls).collect()
    assert {row.call_date: row.row_count for row in rows} == {
        d: len(p) for d, p in phones_by_day.items()
    }
    for row in rows:
        assert close(row.phones_day, count_distinct(row.call_date, 1))
        assert close(row.phones_30d, count_distinct(row.call_date, 30))
        assert close(row.phones_to_date, count_distinct(row.call_date, 1000))


def test_overlaps_are_within_five_percent_of_the_union(sources):
    phones_by_table = {
        schemas.CALLS: {phone for phone, _ in CALLS} - {""},
        schemas.CASES: {str(n * 10) for n in range(sources.cases.count())},
        schemas.CONTACTS: set(),
        schemas.REGISTRATIONS: {str(n) for n in range(50_000, 110_000)},
        schemas.ARCHIVE: {"5"},
    }
    rows = estimate_overlap(sources).collect()
    assert (
        len({(row.table_a, row.table_b) for row in rows if row.table_a < row.table_b})
        == 10
    )
    for row in rows:
        a = phones_by_table[row.table_a]
        b = phones_by_table[row.table_b]
        assert close(row.phones_a, len(a))
        assert close(row.phones_b, len(b))
        assert close(row.phones_either, len(a | b))
        assert close(row.phones_both, len(a & b), len(a | b))


@pytest.mark.parametrize("share", [0.001, 0.01])
def test_hot_phones_include_all_heavy_hitters_and_exclude_rare_phones(sources, share):
    exact_counts = Counter((time.date().replace(day=1), phone) for phone, time in CALLS)
    monthly_totals = Counter(month for month, _ in exact_counts.elements())
    estimates = {
        row[:2]: row for row in estimate_hot_phones(sources.calls, share).collect()
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= share * monthly_totals[key[0]]
    } <= estimates.keys()
    for key, row in estimates.items():
        assert row.month_rows == monthly_totals[key[0]]
        assert (
            exact_counts[key]
            >= share / 2 * row.month_rows
            >= abs(row.estimated_rows - exact_counts[key])
        )


def test_delay_percentile_rank_error_is_within_one_percent(sources):
    rows = estimate_delays(sources.sales()).collect()
    assert len(rows) == 6
    for row in rows:
        delays = DELAYS[row.product_name]
        assert row.sale_count == len(delays)
        assert row.delay_seconds in delays
        assert 100 * bisect_right(delays, row.delay_seconds) >= (row.pct - 1) * len(
            delays
        )
        assert 100 * bisect_left(delays, row.delay_seconds) <= (row.pct + 1) * len(
            delays
        )
