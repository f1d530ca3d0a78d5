"""Parse and clean counts and ids that are loaded into the warehouse as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    when,
)

from ringback.functions.text import null_to_empty

# Placeholders for missing numbers in spreadsheet and DataFrame exports.
MISSING_NUMBERS = ("<NA>", "nan", "None")

_DECIMAL = r"\A *[+-]?([0-9]++)(?:\.([0-9]*+))?(?:[eE]([+-]?[0-9]++))? *\z"

# Every integer below this magnitude is exactly representable as a double.
_EXACT_LIMIT = 1e15


def to_integer(text: Column) -> Column:
    """Parse an integer-valued decimal such as ``2``, ``2.0`` or ``2e3``; otherwise return null.

    The integer check uses the original digits, because casting to double would lose a very
    small fractional part.
    """
    int_part, fraction, exponent = (
        regexp_extract(text, _DECIMAL, group) for group in (1, 2, 3)
    )
    significant_length = length(rtrim(concat(int_part, fraction), lit("0")))
    point_pos = length(int_part) + when(exponent == "", 0).otherwise(
        exponent.try_cast("double")
    )
    value = when(text.rlike(_DECIMAL), text.try_cast("double"))
    is_integer = (significant_length == 0) | (significant_length <= point_pos)
    return when((F.abs(value) < _EXACT_LIMIT) & is_integer, value.try_cast("bigint"))


def zero_if_missing(count: Column) -> Column:
    """Replace null and missing-number placeholders with ``0``, leaving other values unchanged."""
    return when(count.isNull() | count.isin(*MISSING_NUMBERS), "0").otherwise(count)


def clean_id(text: Column) -> Column:
    """Strip the trailing ``.0`` from an id that was stored as a float. Null becomes ``''``."""
    return regexp_replace(null_to_empty(text), r"\.0\z", "")
