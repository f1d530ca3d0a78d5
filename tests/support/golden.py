"""A small golden dataset with expected warehouse tables derived by hand. All people are fictional."""

from tests.support.frames import (
    parse_timestamp,
    call,
    contact,
    question,
    make_registration,
    make_response,
    sale,
)

FUEL_QUESTION = "What fuel do you use most in your household to cook ?"

_ELI_ARCHIVE_ROW = {
    "name": "Eli Banda",
    "call_status": "Verified",
    "sn_cc": "SN GH4321",
    "call_max_date": "2024-11-02",
    "start_date": "2024-10-30",
    "call_attempts": "3",
    "primary_fuel": "Wood",
    "country": "Malawi",
    "source_callsheet": "ARCHIVE",
}

GOLDEN = {
    "cases": [
        sale(
            1,
            "+254700000001",
            updated_at=parse_timestamp("2025-02-01"),
            first_name="Amani",
            last_name="Otieno",
            survey_id=101,
            country="KEN",
            sn_mod="AB1234-01",
            recent_disposition="verified",
            call_attempts=2,
            start="2025-01-15 08:00:00",
            last_call_time=parse_timestamp("2025-02-03 10:00"),
            status="closed",
            metadata="{'verification': [{'name': 'serial_number', 'verified': True, "
            "'update_to': 'sn: ab1234'}, {'name': 'phone', 'verified': True, 'update_to': ''}]}",
        ),
        sale(
            2,
            "+243 800-000002",
            updated_at=parse_timestamp("2025-03-01"),
            first_name="Bo",
            survey_id=102,
            country="COD",
            recent_disposition="no answer",
            team_leader="Lead B",
            start="junk",
        ),
        sale(
            3,
            "+255700000003",
            updated_at=parse_timestamp("2025-04-01"),
            first_name="Chi",
            last_name="Mushi",
            country="TZA",
            sn_mod="CD98765",
            recent_disposition="Partly Verified",
            call_attempts=1,
            start="2025-03-20",
            last_call_time=parse_timestamp("2025-04-01 09:00"),
            metadata='{"verification": [{"name": "serial_number", "verified": false, '
            '"update_to": "cd98765 & cd98766"}]}',
        ),
        sale(
            4,
            "+234700000004",
            verification_type="OTHER",
            updated_at=parse_timestamp("2025-04-01"),
        ),
    ],
    "calls": [
        call(11, "+254700000001", "2025-02-02", name="Amani Old"),
        call(12, "+254700000001", "2025-02-03", name="Amani Wa Otieno"),
        call(13, "243800000002", "2025-03-05", name="Bo Unmatched"),
        call(14, "+255700000003", "2025-03-25", name="Chi Stale"),
        call(
            15,
            "+255700000003",
            "2025-01-01",
            name="Chi Boundary",
            updated_at=parse_timestamp("2025-05-01"),
        ),
        call(16, "+234700000004", "2025-04-02", name="Dee Other"),
    ],
    "contacts": [
        contact(21, "+254700000001"),
        contact(22, "+243 800-000002"),
        contact(23, "+255700000003", "2024-12-31"),
    ],
    "surveys": [{"id": 8, "title": "After sale"}, {"id": 9, "title": "Usage"}],
    "questions": [
        question(59, FUEL_QUESTION),
        question(92, "Stove in use?", 9),
        question(78, "Out of range"),
        question(60, "Other questionnaire", 7),
    ],
    "responses": [
        make_response(31, 59, 21, "['Charcoal']"),
        make_response(32, 92, 21, "blank"),
        make_response(33, 59, 22, "Wood"),
        make_response(34, 59, 23, "LPG"),
        make_response(35, 78, 21, "x"),
        make_response(36, 60, 21, "y"),
    ],
    "registrations": [
        make_registration(100, "254700000001", "ZZ0000", "Lead Z"),
        make_registration(101, "254700000001", "AB1234", "Lead A"),
        make_registration(102, "243800000002", "EF5555", "Lead X"),
        make_registration(103, "+255700000003", "CD98765", "Lead C"),
    ],
    "archive": [
        dict(
            _ELI_ARCHIVE_ROW, phone="+265 990000005", sn_mode="GH4321", sn_cc="gh4321"
        ),
        dict(
            _ELI_ARCHIVE_ROW,
            phone="265990000005",
            sn_mode="GH4321-2",
            call_status="VERIFIED",
        ),
        {
            "name": "Amani Otieno",
            "phone": "254700000001",
            "sn_mode": "ZZ0000",
            "sn_cc": "test 1",
            "start_date": "2024-09-01",
            "country": "KEN",
            "source_callsheet": "ARCHIVE",
        },
    ],
}
