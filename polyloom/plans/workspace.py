"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from polyloom.functions.columns import alias_columns
from polyloom.sources.filesystem import Folder, join_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)
_process_scratches: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="polyloom-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Return a unique path under the checkpoint directory.

    Unless `lasting` is set, it is deleted when the current `scratch_space` exits, or at process exit if there is none.
    """
    parent_dir = (
        get_checkpoint_dir(spark)
        if lasting
        else _scratch_dir.get() or _get_process_scratch_dir(spark)
    )
    return join_path(parent_dir, f"{label}-{uuid.uuid4().hex[:16]}")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a temporary directory that is deleted on exit.

    DataFrames created in the block may depend on those results, so write or collect them before it exits.
    """
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    scratch_name = f"scratch-{uuid.uuid4().hex}"
    token = _scratch_dir.set(checkpoint_dir.path(scratch_name))
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        checkpoint_dir.remove(scratch_name)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that it is computed only once.

    Uses Parquet rather than `checkpoint()` so that downstream steps can prune columns and choose join strategies
    based on its actual size.
    """
    return _store(rows, make_unique_path(rows.sparkSession, "stage"))


def materialize_with_metrics(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also collect aggregate metrics in the same pass."""
    return _write_with_metrics(
        rows, make_unique_path(rows.sparkSession, "stage"), measures
    )


class IterationCheckpointer:
    """Truncates lineage between iterations. Each checkpoint deletes the previous one, which must not be reused."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, make_unique_path(spark, "iterations"))
        self._saved = 0

    def save(
        self, rows: DataFrame, /, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint the next state and return it with its metrics, like `materialize_with_metrics`."""
        result = _write_with_metrics(
            rows, self._folder.path(f"state-{self._saved + 1}"), measures
        )
        if self._saved:
            self._folder.remove(f"state-{self._saved}")
        self._saved += 1
        return result


def _get_process_scratch_dir(spark: SparkSession) -> str:
    path = get_checkpoint_dir(spark)
    if path not in _process_scratches:
        checkpoint_dir = Folder(spark, path)
        scratch_name = f"scratch-{uuid.uuid4().hex}"
        _process_scratches[path] = checkpoint_dir.path(scratch_name)

        @atexit.register
        def remove_scratch_dir() -> None:
            # The JVM may already have shut down.
            with suppress(Py4JError, ConnectionError):
                checkpoint_dir.remove(scratch_name)

    return _process_scratches[path]


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_with_metrics(
    rows: DataFrame, path: str, measures: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    if not measures:
        return _store(rows, path), {}
    observation = Observation()
    materialized_df = _store(
        rows.observe(observation, *alias_columns(**measures)), path
    )
    return materialized_df, observation.get
