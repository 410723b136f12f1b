"""Tests for scratch storage, temporary config overrides and concurrent steps in a shared SparkSession."""

import threading
from types import SimpleNamespace

import pytest

from claimdesk.scratch import materialize, scratch_folder
from claimdesk.session import session_settings, run_concurrently
from tests.support.faults import Stopped


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.sparkContext.getCheckpointDir().removeprefix("file:") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=stub_context, conf={}), "rows")


def test_session_settings_are_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(Stopped), session_settings(spark, overrides):
        raise Stopped
    assert [spark.conf.get(key) for key in overrides] == ["8", "false"]


def test_overlapping_settings_contexts_can_exit_in_any_order(spark):
    key = "spark.sql.shuffle.partitions"
    first = session_settings(spark, {key: "3"})
    second = session_settings(spark, {key: "5"})
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(key) == "5"
    second.__exit__(None, None, None)
    assert spark.conf.get(key) == "8"


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    barrier = threading.Barrier(2, timeout=60)
    sc = spark.sparkContext

    def get_team_property() -> str:
        barrier.wait()
        return sc.getLocalProperty("team")

    sc.setLocalProperty("team", "lost property")
    assert run_concurrently(
        spark, {"a": get_team_property, "b": get_team_property}
    ) == {"a": "lost property", "b": "lost property"}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, {"sound": spark.range(1).count, "faulty": lambda: 1 / 0}
        )
