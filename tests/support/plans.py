"""Helpers for inspecting the physical plans of a job's intermediate and final DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class PlanLog:
    """Physical plans of the DataFrames written so far."""

    def __init__(self):
        self._plans: list[str] = []

    def add(self, df: DataFrame) -> None:
        """Record a DataFrame's physical plan."""
        self._plans.append(df._jdf.queryExecution().sparkPlan().toString())

    def steps_among(self, operators: Iterable[str], result_df: DataFrame) -> list[str]:
        """Record the result's plan and return the given operators found in any recorded plan."""
        self.add(result_df)
        return [
            operator
            for operator in operators
            if any(operator in plan for plan in self._plans)
        ]
