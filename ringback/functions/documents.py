"""Parse documents stored as JSON, Python literals or a mix of the two.

The two syntaxes differ only in quoting, escapes, numbers and three keywords. These are normalized
with string expressions before Spark's JSON parser runs, so all processing stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    substr,
    transform,
    translate,
    try_reflect,
    when,
    xxhash64,
)

from ringback.functions.expressions import bind, map_lookup

_KEYWORDS = {"True": "true", "False": "false", "None": "null"}

# Python escapes to rewrite as Unicode escapes. Including the escaped quotes guarantees that a
# rewritten string literal ends at the next matching quote.
_ESCAPES = {
    escape: rf"\u{ord(character):04x}"
    for escape, character in {r"\'": "'", r"\"": '"', r"\a": "\a", r"\v": "\v"}.items()
}

# Control characters allowed unescaped in Python strings but not in JSON strings.
_CONTROL_CHARS = r"\x01-\x09\x0B\x0C\x0E-\x1F"

_ESCAPE_OR_TEXT = r"(?s)\\(?:U00(?:0\p{XDigit}|10)\p{XDigit}{4}|N\{[\w -]++\}|[0-7]{1,3}|\r\n|.?)|[^\\]+"

# Tokens outside string literals: a candidate number with optional sign, a word, or anything else.
_NUMBER = r"(?:[+-]\s*+)?\.?\d(?:[eE][+-]|[\w.])*+"
_NUMBER_OR_OTHER = rf"(?s){_NUMBER}|\w++|[^\w.+-]++|."
_DIGITS = r"\d++(?:_\d++)*+"
_DECIMAL = rf"(?!0[\d_]*[1-9][\d_]*\z)(?:{_DIGITS})?(?:\.(?:{_DIGITS})?)?(?:[eE][+-]?{_DIGITS})?"
# Hexadecimal, octal and binary integers that fit in 64 bits.
_INTEGER_PATTERNS_BY_BASE = {
    16: r"0x(?:_?\p{XDigit}){1,16}",
    8: r"0o(?:_?[0-7]){1,21}",
    2: r"0b(?:_?[01]){1,64}",
}

# Prefix that :func:`parse_tagged` adds to every string and key.
STRING_TAG = "~"

# Matches a string literal (possibly unterminated) or the text between literals. A trailing comma
# in a list or dict matches neither, so it is dropped.
_STRING_OR_SYNTAX = r""""[^"]*+"?|'[^']*+'?|(?:[\[{]\s*+,|[^"',]|,(?!\s*+[\]}]))++"""


def parse_plain(document: Column, fields: str) -> Column:
    """Parse an object with the given fields (fast path); return null if it needs normalization.

    Keywords are replaced everywhere, each followed by a newline. A newline is whitespace between
    values but invalid inside a string, so parsing fails instead of silently altering a string.
    """
    json_text = _replace_all(
        document, {word: f"{json}\n" for word, json in _KEYWORDS.items()}
    )
    return _parse_json_strict(
        json_text, f"struct<seal:string,{fields}>", single_quotes=True
    )


def parse_tagged(document: Column, fields: str | None = None) -> Column:
    """Parse a JSON or Python object, prefixing every string and key with ``STRING_TAG``.

    The tag distinguishes ``"0"`` from ``0`` when values are read as text. Without ``fields``, the
    result maps each key to that text. Returns null if parsing fails.
    """
    tagged = regexp_replace(to_json_text(document), '"([^"]*+)"', f'"{STRING_TAG}$1"')
    schema = f"struct<seal:string,{fields}>" if fields else "map<string,string>"
    return _parse_json_strict(tagged, schema)


def strip_tags(json_text: Column) -> Column:
    """Remove the tags from a list or object that :func:`parse_tagged` returned as text."""
    return regexp_replace(json_text, rf'(?<!\\)"{STRING_TAG}', '"')


def to_json_text(document: Column) -> Column:
    """Normalize a document to JSON, preserving string values. Malformed input stays malformed."""
    escaped = _rewrite_tokens(document, _ESCAPE_OR_TEXT, _to_json_escape)
    return _rewrite_tokens(escaped, _STRING_OR_SYNTAX, _to_json_token)


def is_json_document(text: Column) -> Column:
    """Return whether the text is a single, strictly valid JSON object or array."""
    # Check the prefix first to avoid an expensive parse failure on most Python literals.
    has_json_prefix = text.rlike(r"\A\s*+[\[{][\s\[{]*+(?!')")
    return has_json_prefix & _parse_json_strict(text, "string").isNotNull()


def _parse_json_strict(
    json_text: Column, schema: str, single_quotes: bool = False
) -> Column:
    """Parse exactly one JSON value with the given schema; return null for any other input.

    ``from_json`` ignores content after the first value and returns partial results for malformed
    input. Wrapping the text in an array between two sentinels detects both cases. Each sentinel
    contains a hash of the input, so the input cannot forge one.
    """
    options = {
        "allowSingleQuotes": str(single_quotes).lower(),
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "rejected",
    }

    def parse(text: Column) -> Column:
        digest = xxhash64(text).cast("string")
        sentinel = concat(lit('{"seal":"'), digest, lit('"}'))
        envelope = concat(
            lit('{"found":['), concat_ws(",", sentinel, text, sentinel), lit("]}")
        )

        def extract_value(parsed: Column) -> Column:
            elements = parsed["found"]
            first, last = (get(elements, i).cast("string") for i in (0, 2))
            is_complete = parsed["rejected"].isNull() & (array_size(elements) == 3)
            return when(
                is_complete & (first == last) & first.contains(digest), elements[1]
            )

        parsed = from_json(envelope, f"found array<{schema}>, rejected string", options)
        return bind(parsed, extract_value)

    return bind(json_text, parse)


def _rewrite_tokens(
    text: Column, token_pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    tokens = regexp_extract_all(text, lit(token_pattern), 0)
    return array_join(transform(tokens, rewrite), "")


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _to_json_escape(piece: Column) -> Column:
    converted = (
        when(~piece.startswith("\\"), piece)
        .when(piece == r"\x", r"\u00")
        .when(piece.rlike(r"\A.U."), _code_point_escape(substr(piece, lit(3)), 16))
        .when(piece.rlike(r"\A.[0-7]"), _code_point_escape(substr(piece, lit(2)), 8))
        .when(piece.startswith("\\N{"), coalesce(_named_escape(piece), piece))
        .when(piece.rlike(r"\A.[\r\n]"), "")
        # Python preserves the backslash in unrecognized escape sequences.
        .when(piece.rlike(r"\A.[^\\/bfnrtuUN]"), concat(lit("\\"), piece))
        .otherwise(piece)
    )
    return coalesce(map_lookup(piece, _ESCAPES), converted)


def _named_escape(piece: Column) -> Column:
    """Convert a named Unicode escape to a JSON escape, or null if the name is unknown."""
    name = regexp_extract(piece, r"\{(.*)\}", 1)
    code = try_reflect(lit("java.lang.Character"), lit("codePointOf"), name)
    return bind(
        code, lambda digits: when(digits.isNotNull(), _code_point_escape(digits, 10))
    )


def _code_point_escape(digits: Column, base: int) -> Column:
    """Return the JSON escape for a code point: one UTF-16 code unit or a surrogate pair."""
    code = conv(digits, base, 10).cast("int")
    pair = format_string(
        r"\u%04x\u%04x", shiftright(code, 10) + 0xD7C0, code % 0x400 + 0xDC00
    )
    return when(code > 0xFFFF, pair).otherwise(format_string(r"\u%04x", code))


def _to_json_token(token: Column) -> Column:
    requoted = _replace_all(token, {'"': _ESCAPES[r"\""], "'": '"'})
    has_digit = token.rlike(r"\d")
    syntax = when(
        has_digit, _rewrite_tokens(token, _NUMBER_OR_OTHER, _to_json_number)
    ).otherwise(token)
    string = when(token.startswith("'"), requoted).when(token.startswith('"'), token)
    return coalesce(
        bind(string, _escape_control_chars),
        _replace_all(syntax, _KEYWORDS | {"\f": " "}),
    )


def _escape_control_chars(string: Column) -> Column:
    def escape(piece: Column) -> Column:
        return when(piece < " ", format_string(r"\u%04x", F.ascii(piece))).otherwise(
            piece
        )

    escaped = _rewrite_tokens(
        string, f"[{_CONTROL_CHARS}]|[^{_CONTROL_CHARS}]++", escape
    )
    # Raw line breaks and NULs are invalid in both JSON and Python strings, so leave them invalid.
    is_repairable = string.rlike(f"[{_CONTROL_CHARS}]") & ~string.rlike(r"[\x00\n\r]")
    return when(is_repairable, escaped).otherwise(string)


def _to_json_number(piece: Column) -> Column:
    """Convert a Python numeric literal to JSON. Other tokens pass through to the JSON parser."""

    def convert_unsigned(digits: Column) -> Column:
        cleaned = translate(digits, "_", "")
        decimal = regexp_replace(concat(lit("0"), cleaned), r"\A0+(?=\d)", "")
        base_conversions = (
            when(
                digits.rlike(rf"(?i)\A{pattern}\z"),
                conv(substr(cleaned, lit(3)), base, 10),
            )
            for base, pattern in _INTEGER_PATTERNS_BY_BASE.items()
        )
        return coalesce(
            when(
                digits.rlike(rf"\A{_DECIMAL}\z"),
                regexp_replace(decimal, r"\.(?!\d)", ".0"),
            ),
            *base_conversions,
        )

    # Replace a plus sign with a space so that ``1+2`` does not become ``12``.
    sign = (
        when(piece.startswith("-"), "-").when(piece.startswith("+"), " ").otherwise("")
    )
    number = concat(
        sign, bind(regexp_replace(piece, r"\A[+-]\s*", ""), convert_unsigned)
    )
    return coalesce(when(piece.rlike(rf"\A{_NUMBER}"), number), piece)
