"""Spark session settings that the library relies on."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Keep the last value of a duplicate key in a JSON object instead of rejecting the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the INT96 default, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Send text and file content to Python in small Arrow batches to limit off-heap buffers on both sides.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Streaming state spills to disk and uses changelog checkpointing, so it can exceed the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Without these, jobs with many short steps spend much of their time capturing call sites and recompiling code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply `SQL_DEFAULTS` to a session without overriding values that are already set."""
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    app_name: str = "polyloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_CONFIG | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def splits_of_at_most(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap input splits at `size` bytes, keeping the session's limit if it is already lower."""
    config_key = "spark.sql.files.maxPartitionBytes"
    number, unit = re.match(
        r"(\d+)([kmgtp]?)", spark.conf.get(config_key).strip().lower()
    ).groups()
    current_bytes = int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
    with session_settings(spark, {config_key: min(size, current_bytes)}):
        yield


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage on this cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
