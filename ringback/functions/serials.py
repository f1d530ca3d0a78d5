"""Clean and validate product serial numbers recorded at sale or captured on a call."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_replace,
    replace,
    substring_index,
    trim,
    upper,
    when,
)

from ringback.config import DEFAULT_RULES, Rules
from ringback.functions.text import blank_if_contains, null_to_empty, strip

# Separators between serials: any character outside A-Z and 0-9, or the label SN as a whole word.
_NOISE_PATTERN = r"(?:[^A-Z0-9]|(?<![\p{L}\p{N}_])SN(?![\p{L}\p{N}_]))++"


def recorded_serial(serial: Column) -> Column:
    """Remove any suffix such as ``-01`` and trim, preserving case. Null becomes ``''``."""
    return strip(substring_index(null_to_empty(serial), "-", 1))


def base_serial(serial: Column) -> Column:
    """Return the uppercase recorded serial, which identifies a unit across sources."""
    return upper(recorded_serial(serial))


def serial_key(serial: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the base serial as a join key, or null if it is too short to identify a unit."""
    base = base_serial(serial)
    return when(length(base) >= rules.min_serial_length, base)


def captured_serial(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Normalize agent input to tokens of A-Z and 0-9 separated by single spaces.

    Remarks and nulls become ``''``. AND acts as a separator even without surrounding spaces.
    """
    cleaned = blank_if_contains(upper(null_to_empty(text)), rules.serial_remarks)
    return trim(
        regexp_replace(replace(cleaned, lit("AND"), lit(" ")), _NOISE_PATTERN, " ")
    )


def is_well_formed(
    captured: Column, min_length: int, max_length: Column | int
) -> Column:
    """Return whether a cleaned serial is a single token of A-Z and 0-9 within the length bounds."""
    serial = null_to_empty(captured)
    return serial.rlike(r"\A[A-Z0-9]+\z") & length(serial).between(
        min_length, max_length
    )
