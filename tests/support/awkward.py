"""Synthetic sources sampled from small pools of edge cases, with many ties, duplicates and nulls."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from ringback.sources import schemas
from tests.support.frames import checklist, question
from tests.support.golden import FUEL_QUESTION

_TEXTS = [
    None,
    "",
    "blank",
    "['x']",
    "['blank']",
    "a",
    " A\xa0",
    "\\N",
    'say "hi"\tand\r\ngo \\',
]
_NAMES = [
    None,
    "",
    "blank",
    "Ana",
    "ANA ",
    "Anna",
    "Éna",
    " Bo",
    "Bo Di",
    "['Bo']",
    "O'Neil",
]
_SERIALS = [
    None,
    "",
    "-1",
    "AB1",
    "AB12345",
    "ab12345-01",
    " AB12346 -7",
    "AB1234",
    "CD98765",
]
_CAPTURED_SERIALS = [
    *_SERIALS,
    "SN: AB12347",
    "AB12345/CD98765",
    "AB 12345",
    "2345",
    "test",
    "B12345",
    "éSN 1",
]
_DATES = [
    None,
    "NaT",
    "31/02/2024",
    "3/4/2024",
    "25/04/2024 9:05",
    " 2024-03-04 ",
    "2024-04-25T23:30Z",
]
_OUTCOMES = [
    None,
    "",
    "Verified",
    " fully verified",
    "No answer",
    "Call back",
    " Denies purchase",
]
_COUNTRIES = [None, "KEN", " kenya", "['COD']", "cod", "MDG", "TZA", "blank"]
_ANSWERS = [
    None,
    "",
    "blank",
    "[]",
    "['blank']",
    "Wood",
    "wood ",
    "['Gas']",
    "['Gas', 'Wood']",
]

# Timestamps around the cutoff, a quarter boundary and Lisbon's daylight saving time gap.
_TIMES = [None] + [
    base_time + offset
    for base_time in (
        datetime(2025, 1, 1),
        datetime(2025, 3, 30, 1, 15),
        datetime(2025, 10, 1),
    )
    for offset in (
        timedelta(microseconds=-1),
        timedelta(0),
        timedelta(minutes=30),
        timedelta(hours=1, milliseconds=120),
        timedelta(hours=24),
        timedelta(hours=72),
    )
]

_PHONES = [None, "", "n/a", "12", "+２５４７００００００００"] + [
    template.format(number)
    for number in range(700000000, 700000025)
    for template in ("+254{}", "254{}", "0{}")[: number % 3 + 1]
]
_PLACEHOLDERS = ["+254700000000"] * (len(_PHONES) // 2)

# The last few documents are intentionally malformed.
_METADATA = [
    None,
    "",
    "{}",
    *(
        checklist(serial_number=serial, phone=None)
        for serial in _CAPTURED_SERIALS[3:12]
    ),
    checklist(
        customer_name=["N'Dala: True"], phone=254700000001, **{"Product Colour": "red"}
    ),
    checklist(alternative_phone_number=" +254 7\xa0", customer_name="blank", phone=0),
    '{"verification": [{"name": "phone", "verified": null, "update_to": "0"}]}',
    '{"verification": [{"name": "phone", "verified": true}]}',
    '{"verification": "skipped"}',
    "{'verification': [{'name': 'pho",
    "[]",
]

# Values to sample from, keyed by space-separated column names.
_VALUE_POOLS = {
    "phone main_contact alternative_phone_label cc_phone": _PHONES + _PLACEHOLDERS,
    "cc_alternative_phone": [None] * 300 + _PHONES,
    "name first_name last_name cx_agent call_agent team_leader": _NAMES,
    "sn_mod sn_mode": _SERIALS + [f"EF{number}" for number in range(100, 120)],
    "sn_cc": _CAPTURED_SERIALS,
    "start start_date call_max_date": _DATES,
    "recent_disposition call_status": _OUTCOMES,
    "country": _COUNTRIES,
    "answer primary_fuel": _ANSWERS,
    "created_at updated_at submission_time last_call_time": _TIMES,
    "processing_date biomass_prospect_delivery_date": [None, _TIMES[1].date()],
    "verification_type": ["SALES_VERIFICATION"] * 8 + [None, "SALES_VERIFICATION "],
    "survey_id contact_id": [None, -1, *range(1, 40)],
    "survey_question_id": [None, 0, 58, 59, 61, 64, 70, 77, 92],
    "metadata": _METADATA,
    "is_verified": [None, True, False],
    "status": [None, "new", "closed", "Closed"],
    "priority": [None, "high", "HIGH", "low"],
    "residence_level1 residence_level2 residence_level3": ["Kisumu"] * 8
    + [" KISUMU", "", "X"],
}


def make_edge_case_sources(seed: int, size: int = 150) -> dict[str, list[dict]]:
    """Generate rows for every source table, skewed so a third of the rows share a phone number."""
    rng = random.Random(seed)
    default_pools = {
        name: pool for names, pool in _VALUE_POOLS.items() for name in names.split()
    }

    def generate_rows(table: str, count: int, **pool_overrides: list) -> list[dict]:
        pools = default_pools | pool_overrides
        columns = schemas.SCHEMAS[table].names
        return [
            {name: rng.choice(pools.get(name, _TEXTS)) for name in columns}
            | {"id": row_id}
            for row_id in range(1, count + 1)
        ]

    versions = [
        row | {"id": rng.randrange(size)}
        for row in generate_rows(schemas.CALLS, 3 * size)
    ]
    calls = list({(row["id"], row["updated_at"]): row for row in versions}.values())
    attempts = [None, "", "2", " 2.0", "2.5", "nan", "1e2"]
    archive = generate_rows(schemas.ARCHIVE, size, call_attempts=attempts)
    return {
        "calls": calls + calls[::7],
        "cases": generate_rows(schemas.CASES, size, call_attempts=[None, 0, 2, 10]),
        "contacts": generate_rows(schemas.CONTACTS, 36),
        "surveys": [{"id": 8, "title": "After sale"}, {"id": 9}, {"id": 10}],
        "questions": [
            question(58, "Too early"),
            question(59, FUEL_QUESTION),
            question(61, "No. of `stoves`"),
            question(62, "Never answered"),
            question(64, None),
            question(70, FUEL_QUESTION, 9),
            question(77, "No questionnaire", None),
            question(92, "Où ?", 9),
        ],
        "responses": generate_rows(schemas.RESPONSES, 2 * size),
        "registrations": generate_rows(schemas.REGISTRATIONS, size // 2),
        "archive": archive + archive[::7],
    }
