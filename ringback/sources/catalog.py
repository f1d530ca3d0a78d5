"""Catalog of the source tables that a job reads."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringback.config import DEFAULT_RULES, Rules
from ringback.functions.dates import timestamp_ntz_literal
from ringback.sources import schemas

log = logging.getLogger(__name__)


class Sources:
    """The eight source tables, each loaded lazily and conformed to its declared schema."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._raw = cache(load_table)
        self._conformed = cache(
            lambda name: schemas.conform_to_schema(self._raw(name), name)
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        path_overrides: Mapping[str, str] | None = None,
    ) -> Sources:
        """Read each table from ``<folder>/<table>.parquet``, or its entry in ``path_overrides``."""
        paths = {name: f"{folder}/{name}.parquet" for name in schemas.SCHEMAS}
        paths.update(path_overrides or {})
        return cls(lambda name: spark.read.parquet(paths[name]))

    def replacing(self, overrides: Mapping[str, DataFrame]) -> Sources:
        """Return a copy of these sources with the given tables overridden."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self._raw(name)
        )

    def check(self, *names: str) -> None:
        """Validate the given tables eagerly, failing if a required column is missing.

        Logs a warning for values that become null when cast to their declared type.
        Listing files and reading footers is I/O-bound, so the tables are opened concurrently.
        """
        with ThreadPoolExecutor(len(names)) as pool:
            list(pool.map(self.with_extras, names))
        for name in names:
            for column, count in schemas.count_cast_failures(
                self._raw(name), name
            ).items():
                log.warning(
                    "%d values of %s.%s are unreadable, so null", count, name, column
                )

    def table(self, name: str) -> DataFrame:
        """Return the named source table with only its declared columns."""
        df = self.with_extras(name)
        declared_columns = schemas.SCHEMAS[name].names
        return df if df.columns == declared_columns else df.select(*declared_columns)

    def with_extras(self, name: str) -> DataFrame:
        """Return the named source table, including any undeclared columns."""
        return self._conformed(name)

    def phones(self, name: str) -> DataFrame:
        """Select a table's phone column as ``raw_phone``."""
        table = self.table(name)
        return table.select(col(schemas.phone_column(table.columns)).alias("raw_phone"))

    def sales(self, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Return the cases that are sales."""
        return filter_sales(self.cases, rules)

    @property
    def calls(self) -> DataFrame:
        """The dialler log: one row per version of a call, including duplicates."""
        return self.table(schemas.CALLS)

    @property
    def cases(self) -> DataFrame:
        """Call centre cases of every verification type, including undeclared columns."""
        return self.with_extras(schemas.CASES)

    @property
    def contacts(self) -> DataFrame:
        """Customers as entered in the survey tool."""
        return self.table(schemas.CONTACTS)

    @property
    def surveys(self) -> DataFrame:
        """Survey definitions."""
        return self.table(schemas.SURVEYS)

    @property
    def questions(self) -> DataFrame:
        """Survey questions; ``survey_id`` references the surveys table."""
        return self.table(schemas.QUESTIONS)

    @property
    def responses(self) -> DataFrame:
        """Survey responses; ids increase in the order the responses were saved."""
        return self.table(schemas.RESPONSES)

    @property
    def registrations(self) -> DataFrame:
        """Product registrations; a case's ``survey_id`` references this table's ``id``."""
        return self.table(schemas.REGISTRATIONS)

    @property
    def archive(self) -> DataFrame:
        """Concatenated historical call sheets, with only string columns and no primary key."""
        return self.table(schemas.ARCHIVE)


def filter_sales(cases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the cases whose verification type exactly matches the configured sale type."""
    return cases.filter(col("verification_type") == rules.verification_type)


def filter_after_cutoff(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the calls or contacts that were created strictly after the cutoff."""
    return df.filter(col("created_at") > timestamp_ntz_literal(rules.cutoff))
