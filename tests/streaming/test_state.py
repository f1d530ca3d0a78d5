"""Test state store overhead and checkpoint recovery."""

import pytest

from ringback.session import default_settings
from ringback.sources import schemas
from ringback.streaming.calls import HourlyCalls
from tests.support.frames import (
    parse_timestamp,
    call,
    collect_sorted,
    make_sources,
    write_table,
)

ROCKSDB_CONF_PREFIX = "spark.sql.streaming.stateStore.rocksdb"


@pytest.fixture
def job(spark, tmp_path):
    return HourlyCalls(
        spark, str(tmp_path / "home"), make_sources(spark, tmp_path / "static")
    )


@pytest.fixture
def deliver(tmp_path):
    def write_calls(*call_ids):
        calls = [
            call(call_id, f"+{call_id % 2}", "2025-06-01 09:30") for call_id in call_ids
        ]
        input_dir = tmp_path / "home" / "inbox" / schemas.CALLS
        write_table(input_dir / f"{max(call_ids)}.parquet", schemas.CALLS, calls)

    return write_calls


def catch_up(job):
    """Run a job to completion and return its state operator metrics."""
    query = job.start()
    query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    return state_metrics


def list_changelogs(folder):
    return list(folder.rglob("*.changelog"))


def test_catch_up_leaves_no_changelog_to_replay(job, deliver, tmp_path):
    deliver(1, 2)
    catch_up(job)
    assert not list_changelogs(tmp_path)


def test_each_state_key_is_looked_up_once_per_batch(job, deliver):
    deliver(1, 2, 3)
    state_metrics = catch_up(job)
    assert (
        state_metrics.customMetrics["rocksdbGetCount"]
        == state_metrics.numRowsUpdated
        == 6
    )


def test_job_can_switch_between_catch_up_and_processing_time_triggers(
    job, deliver, tmp_path
):
    deliver(1, 2)
    catch_up(job)

    deliver(2, 3)
    query = job.start("1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert list_changelogs(tmp_path)

    deliver(1, 3, 4)
    catch_up(job)
    assert collect_sorted(job.read()) == [
        (parse_timestamp("2025-06-01 09:00"), 7, 4, 2)
    ]


def test_restores_state_checkpointed_with_different_settings(
    spark, job, deliver, tmp_path
):
    rocksdb_options = ("changelogCheckpointing.enabled", "trackTotalNumberOfRows")
    deliver(1, 2)
    with default_settings(
        spark, {f"{ROCKSDB_CONF_PREFIX}.{name}": "true" for name in rocksdb_options}
    ):
        assert catch_up(job).numRowsTotal == 5
    assert list_changelogs(tmp_path)

    deliver(2, 3)
    catch_up(job)
    assert collect_sorted(job.read()) == [
        (parse_timestamp("2025-06-01 09:00"), 4, 3, 2)
    ]
