"""End-to-end CLI tests, from argument parsing to published tables."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ringback.cli import main
from ringback.sources import schemas
from ringback.sources.tables import Table
from tests.support.frames import collect_sorted, write_sources
from tests.support.golden import GOLDEN

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source(tmp_path):
    return write_sources(tmp_path / "sources", **GOLDEN)


def run(command: str, **options: object) -> int:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([*command.split(), *flags])


def test_refresh_fails_on_missing_required_column(source, tmp_path, caplog):
    path = f"{source}/{schemas.ARCHIVE}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["country"]), path)
    assert run("refresh", source=source, warehouse=tmp_path / "warehouse") == 1
    assert "lacks the required columns: country" in caplog.text


def test_update_rejects_partial_initial_load(source, tmp_path):
    assert (
        run("update", source=source, warehouse=tmp_path / "new", since="2025-03-01")
        == 1
    )
    assert not (tmp_path / "new").exists()


def test_named_query_publishes_to_target_directory(spark, source, tmp_path):
    assert (
        run("query country_standardization", source=source, target=tmp_path / "out")
        == 0
    )
    assert ("COD", "DRC", 1) in collect_sorted(Table(spark, tmp_path / "out").read())
