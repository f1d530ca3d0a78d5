"""Timezone-naive date and timestamp functions, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    trunc,
    when,
)


class DateFormat(NamedTuple):
    """A date format, defined by a regex and a replacement that yields year-month-day order."""

    name: str
    pattern: str
    rewrite: str

    def parse(self, text: Column) -> Column:
        """Parse the full string as a timestamp, ignoring surrounding spaces; null on failure."""
        anchored_pattern = rf"\A *{self.pattern} *\z"
        normalized = regexp_replace(text, anchored_pattern, self.rewrite)
        return when(text.rlike(anchored_pattern), normalized.try_cast("timestamp_ntz"))


_YEAR = r"(?!0000)\d{4}"
_MONTH = r"0?[1-9]|1[0-2]"
_ISO_TIME = r"(?:([ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|[+-]\d\d:\d\d)?)?"
_SHEET_TIME = r"( \d\d?:\d\d(?::\d\d)?)?"

# Date formats found on call sheets, in order of precedence.
SHEET_FORMATS = (
    DateFormat("iso", rf"({_YEAR}-\d\d-\d\d){_ISO_TIME}", "$1$2"),
    DateFormat(
        "month_first", rf"({_MONTH})/(\d\d?)/({_YEAR}){_SHEET_TIME}", "$3-$1-$2$4"
    ),
    DateFormat(
        "day_first", rf"(\d\d?)/({_MONTH})/({_YEAR}){_SHEET_TIME}", "$3-$2-$1$4"
    ),
)


def parse_timestamp(
    text: Column, formats: Sequence[DateFormat] = SHEET_FORMATS
) -> Column:
    """Parse a timestamp with the first format that yields a valid date, ignoring UTC offsets."""
    return coalesce(*(fmt.parse(text) for fmt in formats))


def parse_date(text: Column, formats: Sequence[DateFormat] = SHEET_FORMATS) -> Column:
    """Return the date part of :func:`parse_timestamp`."""
    return parse_timestamp(text, formats).cast("date")


def format_name(text: Column, formats: Sequence[DateFormat] = SHEET_FORMATS) -> Column:
    """Return the name of the format used by :func:`parse_timestamp`, or ``unreadable``."""
    names = (when(fmt.parse(text).isNotNull(), fmt.name) for fmt in formats)
    return coalesce(*names, lit("unreadable"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``F.lit`` would apply the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to a later ``end``, rounded down."""
    return (end - start).cast("bigint")


def time_bucket(time: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return call_function(
        "div", time - timestamp_ntz_literal(datetime.min), lit(bucket_size)
    )


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = time.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(time))


def week_start(time: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(time.cast("date"), "week")


def month_start(time: Column) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(time.cast("date"), "month")
