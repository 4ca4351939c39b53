"""Tests for materializing intermediate results in the shared checkpoint directory."""

import atexit
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from polyloom.plans import workspace
from polyloom.plans.workspace import (
    IterationCheckpointer,
    materialize,
    scratch_space,
    get_checkpoint_dir,
)


def get_storage_dir(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert get_storage_dir(materialize(spark.range(3))).parents[1] == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_space_cleans_up_only_results_created_in_scope(spark):
    outer_dir = get_storage_dir(materialize(spark.range(3)))
    with scratch_space(spark):
        inner_dir = get_storage_dir(materialize(spark.range(3)))
    assert outer_dir.exists() and not inner_dir.exists()


def test_unscoped_results_are_cleaned_up_at_process_exit(spark, monkeypatch):
    existing_dir = get_storage_dir(materialize(spark.range(3)))
    exit_handlers = []
    monkeypatch.setattr(workspace, "_process_scratches", {})
    monkeypatch.setattr(atexit, "register", exit_handlers.append)
    new_dir = get_storage_dir(materialize(spark.range(3)))
    [cleanup] = exit_handlers
    cleanup()
    assert existing_dir.exists() and not new_dir.exists()


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer(spark)
    df = spark.range(3)
    for _ in range(3):
        df, metrics = checkpointer.save(
            df.withColumn("id", F.col("id") * 2), total=F.sum("id")
        )
    assert metrics == {"total": 24}
    assert list(get_storage_dir(df).parent.iterdir()) == [get_storage_dir(df)]
