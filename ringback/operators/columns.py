"""DataFrame-wide column operations: sanitizing names, casting to string and unioning by name."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, lit, lower, regexp_replace, translate

from ringback.errors import ColumnNameError
from ringback.functions.expressions import named
from ringback.functions.rendering import format_value

# PostgreSQL silently truncates longer identifiers to this many bytes.
MAX_IDENTIFIER_BYTES = 63


def column_name(text: str) -> str:
    """Lowercase, drop punctuation and replace each space with an underscore, without collapsing."""
    return re.sub(r"[^\w\s]", "", text.lower()).replace(" ", "_")


def column_name_of(text: Column) -> Column:
    """Apply the :func:`column_name` normalization to a string column."""
    return translate(regexp_replace(lower(text), r"(?U)[^\p{L}\p{N}_\s]", ""), " ", "_")


def sanitize_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`column_name`, raising if the new names collide."""
    names = [column_name(name) for name in df.columns]
    require_unique_names(names)
    return df.toDF(*names)


def require_unique_names(names: Iterable[str], max_bytes: int | None = None) -> None:
    """Raise :class:`ColumnNameError` if names collide, in full or truncated to ``max_bytes``."""
    names_by_prefix = defaultdict(list)
    for name in names:
        names_by_prefix[name.encode()[:max_bytes].decode(errors="ignore")].append(name)
    collisions = [group for group in names_by_prefix.values() if len(group) > 1]
    if collisions:
        raise ColumnNameError(f"Column names collide: {collisions}")


def collect_headers(headers: DataFrame) -> list[Row]:
    """Collect one row per pivot column, raising if they exceed ``spark.sql.pivotMaxValues``."""
    max_columns = int(headers.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = headers.orderBy(*headers.columns).take(max_columns + 1)
    if len(rows) > max_columns:
        raise ColumnNameError(f"The data calls for more than {max_columns} columns")
    return rows


def cast_to_string(df: DataFrame, null_as: str | None = None) -> DataFrame:
    """Format every column as a string, replacing nulls with ``null_as`` if it is given."""
    columns = {
        field.name: format_value(named(field.name), field.dataType)
        for field in df.schema
    }
    if null_as is not None:
        columns = {
            name: coalesce(column, lit(null_as)) for name, column in columns.items()
        }
    return df.select(*(column.alias(name) for name, column in columns.items()))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
