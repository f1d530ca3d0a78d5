"""Tests for parsing JSON and Python-literal metadata. The malformed documents are synthetic."""

import ast
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ringback.functions import checklists as checklist_functions
from ringback.functions.checklists import checklist_problem, item_names, parse_checklist
from ringback.functions.rendering import format_value
from ringback.plans.checklists.documents import convert_documents
from tests.support.frames import checklist, evaluate, make_df, collect_sorted

EDGE_CASE_FRAGMENTS = [
    "'",
    '"',
    "\\",
    "True",
    "None",
    "\\x",
    "\xa0",
    "\n",
    "\U000e0001",
    "😀",
    ",]",
    "a",
]
STRINGS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=5).map(
    "".join
) | st.text(max_size=5)
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | STRINGS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(STRINGS, children, max_size=3),
    max_leaves=6,
)


def convert_texts(spark, texts):
    cases = make_df(spark, "id bigint, metadata string", list(enumerate(texts)))
    return [
        (notation, document and json.loads(document))
        for _, notation, document in collect_sorted(convert_documents(cases))
    ]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(VALUES, min_size=20, max_size=40))
def test_values_round_trip_from_python_literals_and_json(spark, values):
    texts = [serialize([value]) for serialize in (repr, json.dumps) for value in values]
    assert [document for _, document in convert_texts(spark, texts)] == [
        [v] for v in values
    ] * 2


def test_detects_document_format(spark):
    expected = {
        None: ("missing", None),
        "": ("missing", None),
        ' {"a": "it\'s True", "a": 2}\n': ("json", {"a": 2}),
        "[]": ("json", []),
        '{"a": None}': ("python", {"a": None}),
        "{'a': [1, 2,], \"b\": true,}": ("python", {"a": [1, 2], "b": True}),
        r"['\101\a\d', '\\x41']": ("python", ["A\a\\d", "\\x41"]),
        "['a\tb']": ("python", ["a\tb"]),
    }
    malformed = [
        " ",
        "1",
        '"a"',
        "[,]",
        "{} {}",
        "{}, {}",
        "{}]}",
        "[NaN]",
        "{1: 2}",
        '{"a": \'b"}',
    ]
    expected |= dict.fromkeys(
        [*malformed, r"['\x4']", "[Truest]", "['a\\"], ("malformed", None)
    )
    assert dict(zip(expected, convert_texts(spark, list(expected)))) == expected


def test_parses_python_numeric_literals_and_escape_sequences(spark):
    numbers = "1. .5 -.5e-3 1.e3 +254700000001 1_000 1_0.0_1 00 007.5 0xFE -0o17 0b1_1".split()
    edge_cases = [
        "- 5",
        r"'\N{BULLET}\N{grinning face}'",
        "'a\fb\x01'",
        "'a\\\nb'",
        "\f1",
        "'.5 1_0'",
    ]
    texts = [f"{{'k': [{value}]}}" for value in (*numbers, *edge_cases)]
    assert convert_texts(spark, texts) == [
        ("python", ast.literal_eval(text)) for text in texts
    ]

    malformed = [*"007 1__0 1_ . 1.2.3 0x 1+2 1j".split(), r"'\N{NO SUCH}'", "'\f\n'"]
    assert set(convert_texts(spark, [f"[{value}]" for value in malformed])) == {
        ("malformed", None)
    }

    checklists = [
        f"{checklist(a='x')[:-1]}, 'k': {value}}}" for value in (*numbers, *edge_cases)
    ]
    assert evaluate(spark, item_names, checklists) == [["a"]] * len(checklists)
    assert not any(evaluate(spark, checklist_problem, checklists + texts))


def test_rejects_injection_into_json_wrapper(spark):
    texts = [
        '{"a":1}],"closed":true} junk',
        '{"a":1}],"b":[2',
        '{}],"found":[{"a":1}',
        "{},{}]}",
    ]
    assert set(convert_texts(spark, texts)) == {("malformed", None)}
    assert set(evaluate(spark, checklist_problem, texts)) == {"malformed"}


def test_struct_metadata_preserves_null_corrections(spark):
    type_ddl = "struct<verification:array<struct<name:string,verified:boolean,update_to:string>>>"
    cases = make_df(
        spark, f"metadata {type_ddl}", [({"verification": [("a", True, None)]},)]
    )
    parsed = parse_checklist(
        format_value(cases.metadata, cases.schema["metadata"].dataType)
    )
    assert cases.select(parsed).first()[0] == {"a": (0, "True", None)}


def test_converts_item_values_to_strings(spark):
    expected = {
        "'verified': True, 'update_to': ''": ("True", None),
        '"verified": false, "update_to": 0': ("False", None),
        '"verified": "false", "update_to": "0"': ("false", "0"),
        "'verified': 1, 'update_to': 254700000001": ("1", "254700000001"),
        "'verified': 0, 'update_to': True": ("0", "True"),
        "'verified': None, 'update_to': None": (None, None),
        "'verified': '', 'update_to': {}": ("", None),
        "'verified': [], 'update_to': []": ("[]", None),
        "'verified': '{}', 'update_to': '[]'": ("{}", "[]"),
        "'verified': 'blank', 'update_to': ['blank']": (None, "blank"),
        "'verified': ['x'], 'update_to': ['a', \"b'c\"]": ("x", "a', 'b'c"),
        "'verified': True, 'update_to': \"['x']\"": ("True", "x"),
        "'verified': True, 'update_to': '[\"x\"]'": ("True", '["x"]'),
        "'verified': False, 'update_to': \"N'Dala: True\"": ("False", "N'Dala: True"),
        "'verified': False, 'update_to': 'a', 'update_to': 'b'": ("False", "b"),
        f"'verified': -{'1' * 40}, 'update_to': {'1' * 40}": (f"-{'1' * 40}", "1" * 40),
        '"verified": true, "update_to": {"k":1,"k":2}': ("True", '{"k":1,"k":2}'),
        "'verified': '~', 'update_to': ['~a', '\"~']": ("~", "~a', '\"~"),
    }
    # The non-JSON numeric literal (.5) forces the slower of the two parsing paths.
    for extra_field in ("", "'odd': .5, "):
        documents = [
            f"{{{extra_field}'verification': [{{'name': 'a', {fields}}}]}}"
            for fields in expected
        ]
        items = evaluate(
            spark, lambda metadata: parse_checklist(metadata)["a"], documents
        )
        assert dict(zip(expected, (item[1:] for item in items))) == expected


def test_corrections_preserve_special_characters(spark):
    texts = [
        first + second
        for first in EDGE_CASE_FRAGMENTS
        for second in EDGE_CASE_FRAGMENTS
    ]
    documents = [checklist(a=text) for text in texts]
    assert (
        evaluate(spark, lambda text: parse_checklist(text)["a"]["update_to"], documents)
        == texts
    )


def test_simple_checklist_fast_path_matches_json_parser(spark, monkeypatch):
    values = [
        True,
        False,
        None,
        "",
        "0",
        "blank",
        "false",
        "None",
        "['x']",
        "é😀",
        "a': 'b'}, {",
    ]
    item_lists = [
        [
            {"name": name, "verified": verified, "update_to": update_to}
            for name in ("a", ": true", "a")
        ]
        for verified in values
        for update_to in values
    ]
    documents = [repr({"verification": items}) for items in item_lists]
    documents += [
        json.dumps({"verification": items}, ensure_ascii=False) for items in item_lists
    ]
    # An extra key forces a fallback to the JSON parser.
    expected = evaluate(
        spark, parse_checklist, [f"{text[:-1]}, 'k': 1}}" for text in documents]
    )

    read_items = checklist_functions._items
    monkeypatch.setattr(checklist_functions, "_items", lambda _: read_items(lit("")))
    assert all(expected) and evaluate(spark, parse_checklist, documents) == expected


def test_duplicate_name_keeps_last_item(spark):
    items = [
        {"name": name, "verified": True, "update_to": update_to}
        for name, update_to in ("ax", "by", "az")
    ]
    (parsed,) = evaluate(spark, parse_checklist, [repr({"verification": items})])
    assert parsed == {"a": (2, "True", "z"), "b": (1, "True", "y")}


def test_parses_large_document_without_truncation(spark):
    log = [{"note": 'it\'s "None"\xa0', "ok": False}] * 20_000
    item = {"name": "a", "verified": True, "update_to": "x" * 100_000}
    (parsed,) = evaluate(
        spark, parse_checklist, [repr({"log": log, "verification": [item]})]
    )
    assert parsed["a"].update_to == item["update_to"]


def test_invalid_checklists_return_error_reason_and_no_items(spark):
    valid_item = "{'name': 'a', 'verified': None, 'update_to': None}"
    expected = {
        None: None,
        "": None,
        "{'queue': 'retry'}": None,
        "{'verification': []}": None,
        "{oops": "malformed",
        "None": "malformed",
        "''": "malformed",
        f"[{{'verification': [{valid_item}]}}]": "malformed",
        f"{{'verification': [{valid_item}]}} tail": "malformed",
        f"{{'verification': [{valid_item}], 'log': [oops]}}": "malformed",
        "{'verification': None}": "not_a_list",
        "{'verification': ''}": "not_a_list",
        "{'verification': '[]'}": "not_a_list",
        f"{{'verification': {valid_item}}}": "not_a_list",
        f"{{'verification': [{valid_item}, 'done']}}": "bad_item",
        f"{{'verification': [None, {valid_item}]}}": "bad_item",
        f"{{'verification': [[{valid_item}]]}}": "bad_item",
        f"{{'verification': [{valid_item}, {{'name': 'b', 'verified': True}}]}}": "bad_item",
        "{'verification': [{'name': 5, 'verified': True, 'update_to': ''}]}": "bad_item",
        "{'verification': [{'name': None, 'verified': True, 'update_to': ''}]}": "bad_item",
    }
    documents = list(expected)
    assert (
        dict(zip(documents, evaluate(spark, checklist_problem, documents))) == expected
    )
    assert not any(evaluate(spark, parse_checklist, documents))
    assert not any(evaluate(spark, item_names, documents))
