"""Table-driven tests for the scalar cleaning functions."""

import math
import sys
from datetime import date

import pytest
from pyspark.sql.functions import array
from pyspark.sql.types import DataType

from ringback.functions import dates, labels, numbers, phones, serials, text
from ringback.functions.rendering import format_value
from tests.support.frames import parse_timestamp, evaluate

CASES = {
    phones.digits_only: {
        "+254 700-001": "254700001",
        "n/a": "",
        None: "",
        "7.0": "70",
        "+２５": "２５",
    },
    phones.phone_key: {"+1 2": "12", "n/a": None, None: None},
    phones.strip_plus: {"+254 7": "254 7", "++1": "+1", " +1": " +1", None: None},
    phones.subscriber_number: {"254700000001": "700000001", "12345678": None},
    text.clean_cell: {
        "blank": None,
        "Blank": "Blank",
        "['x']": "x",
        "['']": "",
        "[']": "[']",
        "['a', 'b']": "a', 'b",
        "['blank']": "blank",
        "['$1\\']": "$1\\",
        "['a\nb']": "['a\nb']",
        "[]": "[]",
    },
    text.list_options: {"['a', 'b']": ["a", "b"], "a', 'b": ["a', 'b"], None: [None]},
    text.fill_and_trim: {None: "", "\t a b\xa0\n": "a b"},
    text.squeeze: {" a \xa0\tb\n": "a b"},
    labels.standard_country: {
        "COD": "DRC",
        "['COD']": "DRC",
        "cod": None,
        "Democratic Republic of Congo": "DRC",
        "MDG": "MADAGASCAR",
        " ken ": "KENYA",
        "TZA": None,
        None: None,
    },
    labels.normalize_status: {
        " verified ": "FULLY VERIFIED",
        "not verified": "NOT VERIFIED",
        None: "",
    },
    labels.choice: {" gas": "GAS", "Blank": None, "[]": None, " ": None},
    serials.recorded_serial: {
        " AB123 -01-2": "AB123",
        "-7": "",
        "ab123": "ab123",
        None: "",
    },
    serials.serial_key: {"ab123-1": "AB123", "AB12": None, None: None},
    serials.captured_serial: {
        "sn: ab1234": "AB1234",
        "SN SN-12345": "12345",
        "SN12345": "SN12345",
        "SN_123": "SN 123",
        "éSN 1": "SN 1",
        "1andSN 2": "1 2",
        "a1 and b2/c3": "A1 B2 C3",
        "BRAND123": "BR 123",
        "latest1": "",
        "AB123-1": "AB123 1",
        None: "",
    },
    numbers.clean_id: {
        "101.0": "101",
        "100": "100",
        "1.00": "1.00",
        "inf": "inf",
        None: "",
    },
    numbers.zero_if_missing: {
        "<NA>": "0",
        "nan": "0",
        "None": "0",
        None: "0",
        "": "",
        "2.0": "2.0",
    },
    numbers.to_integer: {
        " 2 ": 2,
        "2.0": 2,
        "-1": -1,
        "+100": 100,
        "0.00": 0,
        "2.5e1": 25,
        "2500e-2": 25,
        "999999999999999": 999999999999999,
        "1e15": None,
        "2.5": None,
        "2.00000000000000000001": None,
        "1e-999": None,
        "2d": None,
        "２": None,
        "inf": None,
        ".": None,
        "": None,
        None: None,
    },
    dates.parse_timestamp: {
        "2025-02-01 23:30:00-03:00": parse_timestamp("2025-02-01 23:30"),
        "2025-03-30T01:15Z": parse_timestamp("2025-03-30 01:15"),
        " 2025-02-01T01:02:03.123456789 ": parse_timestamp(
            "2025-02-01 01:02:03.123456"
        ),
        "03/04/2025": parse_timestamp("2025-03-04"),
        "25/4/2025 7:05": parse_timestamp("2025-04-25 07:05"),
        "29/02/2024": parse_timestamp("2024-02-29"),
        "31/02/2024": None,
        "0000-01-01": None,
        "2025-2-1": None,
        "2025-02-01Z": None,
        "2025-02-01 24:00": None,
        "2025-02-01 10:00:60": None,
        "2025-02-01\n": None,
        "45391": None,
        None: None,
    },
    dates.format_name: {
        "2025-02-01": "iso",
        "3/4/2025": "month_first",
        "13/4/2025": "day_first",
        "13/13/2025": "unreadable",
        None: "unreadable",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_cleaning_function_returns_expected_values(spark, function):
    inputs = list(CASES[function])
    assert dict(zip(inputs, evaluate(spark, function, inputs))) == CASES[function]


def test_strip_and_squeeze_match_same_whitespace_characters(spark):
    whitespace = [
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    ]
    assert evaluate(spark, text.strip, whitespace) == evaluate(
        spark, text.squeeze, whitespace
    )


def test_names_split_on_first_space_and_rejoin(spark):
    names = ["Amani Wa Otieno", "Bo", " Bo", "Bo\xa0 Di ", None]
    parts = [
        ["Amani", "Wa Otieno"],
        ["Bo", None],
        ["", "Bo"],
        ["Bo\xa0", "Di "],
        [None, None],
    ]
    assert evaluate(spark, lambda name: array(*text.split_name(name)), names) == parts
    rejoined = evaluate(
        spark, lambda name: text.full_name(*text.split_name(name)), names
    )
    assert rejoined == ["Amani Wa Otieno", "Bo", "Bo", "Bo Di", ""]


@pytest.mark.parametrize(("longest", "valid"), [(7, ["AB123", "AB12345"]), (4, [])])
def test_serial_validation_enforces_length_bounds(spark, longest, valid):
    inputs = ["AB12", "AB123", "AB12345", "AB123456", "A1 B2", "", None]
    flags = evaluate(
        spark, lambda serial: serials.is_well_formed(serial, 5, longest), inputs
    )
    assert flags == [serial in valid for serial in inputs]


@pytest.mark.parametrize(
    ("kind", "values", "expected"),
    [
        ("boolean", [True, False, None], ["True", "False", None]),
        ("bigint", [101, None], ["101", None]),
        ("double", [254700000001.0, 2.5, 1e-7], ["254700000001", "2.5", "0.0000001"]),
        ("double", [math.nan, math.inf, None], [None, "inf", None]),
        ("date", [date(2025, 3, 4)], ["2025-03-04"]),
        (
            "timestamp_ntz",
            [
                parse_timestamp("2025-03-30 01:15"),
                parse_timestamp("2025-03-04 03:04:05.120"),
                None,
            ],
            ["2025-03-30 01:15:00", "2025-03-04 03:04:05.120000", None],
        ),
        ("array<string>", [["a", "b"], [], None], ["['a', 'b']", "[]", None]),
        ("struct<a:int>", [{"a": 1}], ['{"a":1}']),
    ],
)
def test_format_value_converts_typed_values_to_strings(spark, kind, values, expected):
    data_type = DataType.fromDDL(kind)
    assert (
        evaluate(spark, lambda value: format_value(value, data_type), values, kind)
        == expected
    )


def test_hour_start_ignores_dst_gap_in_session_time_zone(spark):
    hours = evaluate(
        spark, dates.hour_start, [parse_timestamp("2025-03-30 01:15")], "timestamp_ntz"
    )
    assert hours == [parse_timestamp("2025-03-30 01:00")]
