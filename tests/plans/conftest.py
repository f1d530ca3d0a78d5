"""Fixtures for the batch job tests."""

import pytest

from ringback.registry import discover_queries
from tests.support.frames import collect_sorted, write_sources


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a helper that runs a named query on the given rows and collects selected columns."""

    def run_query(name, *columns, **source_rows):
        source_dir = write_sources(tmp_path_factory.mktemp("sources"), **source_rows)
        return collect_sorted(discover_queries()[name](spark, source_dir), *columns)

    return run_query
