"""Normalize phone numbers, the join key shared by all sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, regexp_replace, right, when

from ringback.functions.text import null_to_empty

# Length of a subscriber number, excluding the country code or leading zero.
SUBSCRIBER_DIGITS = 9


def digits_only(phone: Column) -> Column:
    """Keep only Unicode decimal digits. Return ``''`` if the phone is null or has no digits."""
    return regexp_replace(null_to_empty(phone), r"\P{Nd}+", "")


def has_min_digits(phone: Column, at_least: int = 1) -> Column:
    """Return whether the raw phone number has ``at_least`` digits or more; false for null."""
    return null_to_empty(phone).rlike(rf"\A(?:\P{{Nd}}*+\p{{Nd}}){{{at_least}}}")


def phone_key(phone: Column, at_least: int = 1) -> Column:
    """Return a digits-only join key, or null (which never matches) if there are too few digits."""
    return when(has_min_digits(phone, at_least), digits_only(phone))


def subscriber_number(digits: Column) -> Column:
    """Return the last nine digits, common to local and international formats; null if too short."""
    return when(
        length(digits) >= SUBSCRIBER_DIGITS, right(digits, lit(SUBSCRIBER_DIGITS))
    )


def strip_plus(phone: Column) -> Column:
    """Remove a single leading ``+``."""
    return regexp_replace(phone, r"\A\+", "")
