"""Parse the verification checklist that an agent completes on a call, stored in sale metadata.

A checklist is ``{"verification": [{"name": ..., "verified": ..., "update_to": ...}, ...]}``.
Values are parsed as variants to distinguish a missing key from a null and ``0`` from ``"0"``.
Variant parsing is expensive, so documents with exactly this structure, whose values are all
keywords or unescaped strings, use a regex fast path instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    coalesce,
    forall,
    length,
    lit,
    map_contains_key,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_extract_all,
    reverse,
    schema_of_variant,
    sequence,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
)

from ringback.functions.documents import (
    STRING_TAG,
    parse_plain,
    parse_tagged,
    strip_tags,
)
from ringback.functions.expressions import bind
from ringback.functions.rendering import format_list
from ringback.functions.text import clean_cell

_FIELDS = ("name", "verified", "update_to")
_ITEMS_SCHEMA = (
    "verification:array<struct<name:variant,verified:variant,update_to:variant>>"
)
_TAGGED_KEY = f"{STRING_TAG}verification"
_TAGGED_ITEMS_SCHEMA = f"`{_TAGGED_KEY}`:array<map<string,string>>"

# Integers with this many digits would lose precision as variants.
_LONG_INTEGER = r"\d{39}"

# JSON values of update_to that indicate no correction.
_NO_CORRECTION_VALUES = ('""', "0", "0.0", "-0.0", "false", "[]", "{}")

# Fast-path patterns for JSON or Python syntax. No quantifier backtracks, so matching is linear.
_STRING = r"""(?:"[^"\\\x00-\x1F]*+"|'[^'\\\x00-\x1F]*+')"""
_VALUE = rf"(?:{_STRING}|[Tt]rue|[Ff]alse|null|None)"
_MEMBER = r""" *+(?:"{0}"|'{0}') *+: *+{1} *+"""
_MEMBERS = ",".join(map(_MEMBER.format, _FIELDS, (_STRING, _VALUE, _VALUE)))
_ITEM = rf" *+\{{{_MEMBERS}\}} *+"
_LIST = _MEMBER.format("verification", rf"\[{_ITEM}(?:,{_ITEM})*+\]")
_SIMPLE_CHECKLIST_PATTERN = rf"\A *+\{{{_LIST}\}} *+\z"


def parse_checklist(metadata: Column) -> Column:
    """Map each item name to its ``index`` and its ``verified`` and ``update_to`` strings.

    Duplicate names keep the last item. Returns null if there is no checklist, or if the
    document or any of its items cannot be parsed.
    """
    parsed = bind(
        _items(metadata),
        lambda items: when(_all_items_complete(items), _items_to_entries(items)),
    )
    return _entries_to_map(
        when(
            metadata.rlike(_SIMPLE_CHECKLIST_PATTERN), _parse_simple_entries(metadata)
        ).otherwise(parsed)
    )


def item_names(metadata: Column) -> Column:
    """Return item names, including duplicates, or null if :func:`parse_checklist` returns null."""

    def extract_names(items: Column) -> Column:
        return when(_all_items_complete(items), items["name"].cast("array<string>"))

    return bind(_items(metadata), extract_names)


def checklist_problem(metadata: Column) -> Column:
    """Return the parse failure reason: ``malformed``, ``not_a_list`` or ``bad_item``.

    Returns null for a valid checklist and for metadata that has no checklist key.
    """
    is_valid = _all_items_complete(_items(metadata)).eqNullSafe(True)
    return when((metadata != "") & ~is_valid, diagnose_empty_checklist(metadata))


def diagnose_empty_checklist(metadata: Column) -> Column:
    """Return :func:`checklist_problem` for non-empty metadata known to yield no items."""

    def diagnose(document: Column) -> Column:
        return (
            when(document.isNull(), "malformed")
            .when(_get_last_value(document, _TAGGED_KEY).startswith("["), "bad_item")
            .when(map_contains_key(document, _TAGGED_KEY), "not_a_list")
        )

    return bind(parse_tagged(metadata), diagnose)


def _items(metadata: Column) -> Column:
    """Parse the items into structs of variants. Few documents need the slower fallback parser."""

    def to_variants(item: Column) -> Column:
        return transform(
            lit([STRING_TAG + name for name in _FIELDS]),
            lambda key: _tagged_field_to_variant(item, key),
        )

    def to_struct(values: Column) -> Column:
        return struct(*(values[i].alias(name) for i, name in enumerate(_FIELDS)))

    tagged_items = parse_tagged(metadata, _TAGGED_ITEMS_SCHEMA)[_TAGGED_KEY]
    fallback_items = transform(transform(tagged_items, to_variants), to_struct)
    return bind(
        when(~metadata.rlike(_LONG_INTEGER), parse_plain(metadata, _ITEMS_SCHEMA)),
        lambda parsed: when(parsed.isNotNull(), parsed["verification"]).otherwise(
            fallback_items
        ),
    )


def _tagged_field_to_variant(item: Column, key: Column) -> Column:
    """Convert a tagged field to a variant, or null if missing. Unsupported values become text."""

    def convert(text: Column) -> Column:
        fits_variant = ~text.rlike(rf"\A-?{_LONG_INTEGER}")
        string_fallback = when(
            key != f"{STRING_TAG}name", strip_tags(text).cast("variant")
        )
        return when(
            text.startswith(STRING_TAG), substr(text, lit(2)).cast("variant")
        ).otherwise(
            coalesce(
                when(fits_variant, try_parse_json(strip_tags(text))), string_fallback
            )
        )

    text = coalesce(_get_last_value(item, key), lit("null"))
    return when(array_contains(map_keys(item), key), bind(text, convert))


def _get_last_value(parsed: Column, key: Column | str) -> Column:
    """Return the last value for ``key`` in a map that may contain duplicate keys."""
    entries = F.filter(map_entries(parsed), lambda entry: entry["key"] == key)
    return try_element_at(entries, lit(-1))["value"]


def _all_items_complete(items: Column) -> Column:
    def is_complete(item: Column) -> Column:
        has_string_name = schema_of_variant(item["name"]).eqNullSafe("STRING")
        return (
            has_string_name
            & item["verified"].isNotNull()
            & item["update_to"].isNotNull()
        )

    return forall(items, is_complete)


def _items_to_entries(items: Column) -> Column:
    def build_entry(item: Column, index: Column) -> Column:
        correction = _clean_variant_value(item["update_to"], _NO_CORRECTION_VALUES)
        return _entry(
            item["name"].cast("string"),
            index,
            _clean_variant_value(item["verified"]),
            correction,
        )

    return transform(items, build_entry)


def _parse_simple_entries(metadata: Column) -> Column:
    """Extract entries from a fast-path document, which has exactly three values per item."""

    def build_entries(values: Column) -> Column:
        def build_entry(index: Column) -> Column:
            name, verified, update_to = (
                values[3 * index + offset] for offset in range(3)
            )
            correction = _clean_simple_value(update_to, ('""', "''", "false", "False"))
            return _entry(
                _strip_quotes(name), index, _clean_simple_value(verified), correction
            )

        item_count = (array_size(values) / 3).cast("int")
        return transform(sequence(lit(0), item_count - 1), build_entry)

    return bind(regexp_extract_all(metadata, lit(f": *+({_VALUE})")), build_entries)


def _entry(name: Column, index: Column, verified: Column, update_to: Column) -> Column:
    outcome = (
        index.alias("index"),
        verified.alias("verified"),
        update_to.alias("update_to"),
    )
    return struct(name.alias("name"), struct(*outcome).alias("outcome"))


def _entries_to_map(entries: Column) -> Column:
    def deduplicate_by_name(entries: Column) -> Column:
        names = entries["name"]
        return F.filter(
            entries, lambda entry, i: array_position(names, entry["name"]) == i + 1
        )

    return map_from_entries(bind(reverse(entries), deduplicate_by_name))


def _strip_quotes(quoted: Column) -> Column:
    return substr(quoted, lit(2), length(quoted) - 2)


def _clean_simple_value(value: Column, null_values: Sequence[str] = ()) -> Column:
    """Convert a keyword or quoted string to cleaned text, or null if it is in ``null_values``."""
    return (
        when(value.isin(*null_values, "null", "None"), None)
        .when(value.isin("true", "True"), "True")
        .when(value.isin("false", "False"), "False")
        .otherwise(bind(_strip_quotes(value), clean_cell))
    )


def _clean_variant_value(value: Column, null_values: Sequence[str] = ()) -> Column:
    """Convert a variant to cleaned text, or null if its JSON is in ``null_values``."""

    def format_variant(json_text: Column) -> Column:
        list_text = format_list(value.cast("array<string>"))
        text = when(json_text.startswith("["), list_text).otherwise(
            value.cast("string")
        )
        return (
            when(json_text.isin("null", *null_values), None)
            .when(json_text == "true", "True")
            .when(json_text == "false", "False")
            .otherwise(bind(text, clean_cell))
        )

    return bind(to_json(value), format_variant)
