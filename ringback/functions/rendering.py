"""Format typed values for the string-only warehouse tables."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    call_function,
    concat,
    isnan,
    lit,
    rpad,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value of the given type as a string, preserving nulls.

    Booleans become ``True`` or ``False``. Timestamps have six fractional digits unless all are
    zero. Floats have no exponent or trailing ``.0``, and NaN becomes null. String arrays are
    formatted as ``['a', 'b']``, and other nested values as JSON.
    """
    match data_type:
        case StringType():
            return value
        case BooleanType():
            return when(value, "True").when(~value, "False")
        case TimestampNTZType() | TimestampType():
            text = value.cast("string")
            return rpad(text, when(text.contains("."), 26).otherwise(19), "0")
        case FloatType() | DoubleType():
            return _format_float(value)
        case ArrayType(elementType=StringType()):
            return format_list(value)
        case ArrayType() | MapType() | StructType():
            return to_json(value, {"ignoreNullFields": "false"})
        case _:
            return value.cast("string")


def format_list(strings: Column) -> Column:
    """Format an array of strings as ``['a', 'b']``, without escaping."""
    quoted = concat(lit("['"), array_join(strings, "', '", ""), lit("']"))
    return when(array_size(strings) == 0, "[]").otherwise(quoted)


def _format_float(value: Column) -> Column:
    full_precision_format = lit("0." + "#" * 340)
    return (
        when(value == math.inf, "inf")
        .when(value == -math.inf, "-inf")
        .when(
            ~isnan(value), call_function("format_number", value, full_precision_format)
        )
    )
