"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.support.plans import PlanLog
from tests.support.sessions import build_local_session, overriding


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="folder under TEST_DATA_DIR to compare queries on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return build_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path, pytestconfig: pytest.Config) -> str:
    return str(data_root / pytestconfig.getoption("tables"))


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so small inputs use the same code paths as large ones."""
    with overriding(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def plans(monkeypatch: pytest.MonkeyPatch) -> PlanLog:
    """Record the query plan of every DataFrame written to Parquet during the test."""
    plan_log = PlanLog()
    original_parquet = DataFrameWriter.parquet

    def log_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plan_log.add(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", log_plan_and_write)
    return plan_log
