"""Business rules shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Literal

# Exact-match country aliases, applied before trimming and uppercasing.
COUNTRY_ALIASES = {
    "Democratic Republic of Congo": "DRC",
    "COD": "DRC",
    "MDG": "MADAGASCAR",
}

# Maps trimmed, uppercase country values to their canonical names.
COUNTRY_NAMES = {
    "KEN": "KENYA",
    "KENYA": "KENYA",
    "DRC": "DRC",
    "MOZ": "MOZAMBIQUE",
    "MOZAMBIQUE": "MOZAMBIQUE",
    "MWI": "MALAWI",
    "MALAWI": "MALAWI",
    "NGA": "NIGERIA",
    "NIGERIA": "NIGERIA",
    "TANZANIA": "TANZANIA",
    "ZAMBIA": "ZAMBIA",
    "MADAGASCAR": "MADAGASCAR",
}

# Keywords indicating that an agent entered a remark or a place name in the serial field.
SERIAL_REMARKS = ("TEST", "FULLY VERIFIED", "DISTRITO", "NANDI", "SABON", "INCHWARA")

# Fixed as-of date for the named queries, so that their results are reproducible.
REPORTING_DATE = date(2026, 1, 1)

# Start of the quarter before the reporting date. Incremental loads and holdout periods begin here.
LAST_QUARTER_START = datetime(2025, 10, 1)


@dataclass(frozen=True)
class Rules:
    """Business rules for identifying sales, selecting survey answers and validating values.

    Attributes:
        cutoff: Only calls and contacts created strictly after this time are included.
        verification_type: Call-center case type that identifies a sale.
        sale_label: ``source_callsheet`` value for detail rows sourced from a sale.
        call_label: ``source_callsheet`` value for detail rows sourced from a call.
        questionnaires: Ids of the questionnaires whose answers are reported.
        question_range: Inclusive range of question ids to report.
        extra_questions: Additional question ids to report outside that range.
        repeated_answers: ``latest`` keeps the last answer saved; ``error`` fails the job.
        country_aliases: Exact-match replacements applied before the country lookup.
        country_names: Mapping to canonical country names; unmapped values become null.
        serial_remarks: A captured serial containing any of these keywords is treated as blank.
        min_serial_length: Minimum length of a well-formed serial.
        normalize_all_phones: Also normalize contact and registration phones to digits only,
            so that formatted numbers join to their answers and registrations.
        fill_blank_serials: Fill empty recorded serials on the master sheet from registrations.
    """

    cutoff: datetime = datetime(2025, 1, 1)
    verification_type: str = "SALES_VERIFICATION"
    sale_label: str = "SALE"
    call_label: str = "CALL"
    questionnaires: tuple[int, ...] = (8, 9)
    question_range: tuple[int, int] = (59, 77)
    extra_questions: tuple[int, ...] = (92,)
    repeated_answers: Literal["latest", "error"] = "latest"
    country_aliases: Mapping[str, str] = field(default_factory=COUNTRY_ALIASES.copy)
    country_names: Mapping[str, str] = field(default_factory=COUNTRY_NAMES.copy)
    serial_remarks: tuple[str, ...] = SERIAL_REMARKS
    min_serial_length: int = 5
    normalize_all_phones: bool = False
    fill_blank_serials: bool = False


DEFAULT_RULES = Rules()
