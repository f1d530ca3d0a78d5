"""Test materialization to the shared scratch directory and per-scope cleanup."""

from pathlib import Path
from types import SimpleNamespace

from ringback.sources.scratch import materialize, scratch_scope, shared_folder


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    shared_dir = Path(shared_folder(spark))
    assert shared_dir == Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(3), "outside")
    initial_paths = set(shared_dir.iterdir())
    with scratch_scope(spark):
        assert materialize(unscoped_df, "inside").count() == 3
        assert set(shared_dir.iterdir()) > initial_paths
    assert set(shared_dir.iterdir()) == initial_paths
    assert unscoped_df.count() == 3


def test_falls_back_to_warehouse_dir_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///w/"}, sparkContext=context
    )
    assert shared_folder(session) == "hdfs:///w/ringback-scratch"
