"""Small combinators for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, create_map, lit, transform, try_element_at


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; return true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once per row, however often ``func`` references it.

    Spark does not share subexpressions across CASE branches, and it inlines aliased expressions
    into every pushed-down filter. Binding the value to a lambda variable avoids both problems.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a literal mapping, returning null if it is not found."""
    if not mapping:
        return lit(None).cast("string")
    entries = (lit(text) for entry in mapping.items() for text in entry)
    return try_element_at(create_map(*entries), key)
