import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation

from reelstar import scratch
from reelstar.parallel import map_concurrently
from reelstar.scratch import (
    CHECKPOINT_SETTING,
    checkpoint_with_count,
    materialize,
    scratch_path,
    scratch_scope,
)


def get_table_directory(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_scratch_path_is_under_configured_checkpoint_directory(spark):
    assert scratch_path(spark, "label").startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_scratch_path_raises_on_cluster_without_checkpoint_directory():
    context = SimpleNamespace(
        applicationId="on-a-cluster", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "label")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dirs = map_concurrently(
            spark,
            lambda size: get_table_directory(materialize(spark.range(size))),
            [1, 2],
        )
        assert all(directory.exists() for directory in scoped_dirs)
    assert not any(directory.exists() for directory in scoped_dirs)
    assert outer_df.count() == 3


def test_checkpoint_returns_count_when_observation_times_out(spark, monkeypatch):
    release_event = threading.Event()
    monkeypatch.setattr(scratch, "OBSERVATION_WAIT_SECONDS", 0.01)
    monkeypatch.setattr(
        Observation, "get", property(lambda _: release_event.wait() and {})
    )
    assert checkpoint_with_count(spark.range(7))[1] == 7
    release_event.set()


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0, 2])
