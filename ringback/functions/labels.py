"""Normalize categorical values: countries, call outcomes and survey choices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import upper, when

from ringback.config import DEFAULT_RULES, Rules
from ringback.functions.text import (
    fill_and_trim,
    fold,
    recode,
    standardize,
    unwrap_list,
)

FULLY_VERIFIED = "FULLY VERIFIED"
DENIES_PURCHASE = "DENIES PURCHASE"

# Trimmed, uppercase values treated as missing answers.
NON_ANSWERS = ("", "BLANK", "[]")


def standard_country(country: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a country value to its canonical name, or to null if it is unrecognized.

    Aliases are applied before trimming and uppercasing, so ``COD`` matches but ``cod`` does not.
    """
    return standardize(
        recode(unwrap_list(country), rules.country_aliases), rules.country_names
    )


def normalize_status(status: Column) -> Column:
    """Trim and upper-case a call outcome. Null gives ``''``, and VERIFIED is FULLY VERIFIED."""
    return recode(upper(fill_and_trim(status)), {"VERIFIED": FULLY_VERIFIED})


def is_denial(disposition: Column) -> Column:
    """Return whether the customer denied the purchase, or null if the disposition is missing."""
    return fold(disposition) == DENIES_PURCHASE


def choice(option: Column) -> Column:
    """Trim and uppercase an answer option, returning null for values in ``NON_ANSWERS``."""
    normalized = fold(option)
    return when(~normalized.isin(*NON_ANSWERS), normalized)
