"""Column functions for cleaning free-text values, names and labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_replace,
    split,
    trim,
    upper,
    when,
)

from ringback.functions.expressions import any_of, map_lookup

# Sentinel value that the survey and call-centre tools store for a skipped field.
SKIPPED_MARKER = "blank"

# The characters with the Unicode property White_Space.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_LIST_CELL = r"\A\['([^\n]*)'\]\z"


def null_to_empty(text: Column) -> Column:
    """Replace null with ``''``."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column) -> Column:
    """Replace ``''`` with null."""
    return nullif(text, lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def fill_and_trim(text: Column) -> Column:
    """Replace null with ``''`` and trim whitespace."""
    return strip(null_to_empty(text))


def fold(text: Column) -> Column:
    """Trim and upper-case text to normalize manually entered labels for comparison."""
    return upper(strip(text))


def squeeze(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space, then trim."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def null_if_skipped(text: Column) -> Column:
    """Replace the exact value ``blank`` with null."""
    return nullif(text, lit(SKIPPED_MARKER))


def unwrap_list(text: Column) -> Column:
    """Strip the outer ``['`` and ``']`` of a single-line list: ``['a', 'b']`` gives ``a', 'b``."""
    return when(
        text.startswith("['"), regexp_replace(text, _LIST_CELL, "$1")
    ).otherwise(text)


def list_options(text: Column) -> Column:
    """Parse a single-line ``['a', 'b']`` into an array; other text becomes a one-element array."""
    options = split(unwrap_list(text), "', '")
    return when(text.rlike(_LIST_CELL), options).otherwise(array(text))


def clean_cell(text: Column) -> Column:
    """Set skipped fields to null, then unwrap lists, so ``['blank']`` gives ``blank``, not null."""
    return when(text != SKIPPED_MARKER, unwrap_list(text))


def recode(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace exact matches using ``replacements``, leaving other values unchanged."""
    return coalesce(map_lookup(text, replacements), text)


def standardize(text: Column, vocabulary: Mapping[str, str]) -> Column:
    """Look up the trimmed, upper-cased text in ``vocabulary``, returning null if not found."""
    return map_lookup(fold(text), vocabulary)


def blank_if_contains(text: Column, keywords: Iterable[str]) -> Column:
    """Replace the text with ``''`` if it contains any keyword as a substring."""
    return when(any_of(text.contains(keyword) for keyword in keywords), "").otherwise(
        text
    )


def split_name(name: Column) -> tuple[Column, Column]:
    """Split on the first space into first and last name; a single word has a null last name."""
    parts = split(name, " ", 2)
    return get(parts, 0), get(parts, 1)


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate the trimmed names with a space, returning ``''`` if both are null."""
    return trim(concat_ws(" ", strip(first_name), strip(last_name)))
