"""Helpers for reading streams and writing their micro-batches to idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.plans.workspace import materialize_with_metrics, scratch_space
from polyloom.session import parallelism, session_settings
from polyloom.sources.filesystem import Folder
from polyloom.sources.records import Schema
from polyloom.sources.table import BatchId

Sink = Callable[[DataFrame, BatchId], object]

_BATCH_BYTES_PER_TASK = 128 << 20
_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"
_UNLOAD_STATE_SETTING = "spark.sql.streaming.stateStore.unloadOnCommit"


@dataclass(frozen=True)
class Pacing:
    """Trigger and batch size settings. By default the stream processes all available data, then stops.

    A micro-batch holds about one full input split per task, or `files_per_batch` files if set. Setting `every` to an
    interval such as "1 minute" keeps the stream running on a processing-time trigger.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def unlimited(self) -> Pacing:
        """Return a copy that reads all available files in one batch, unless `files_per_batch` is set."""
        return Pacing(self.files_per_batch or 2**31 - 1, self.every)


AVAILABLE_NOW = Pacing()


def read_stream(
    spark: SparkSession, path: str, schema: Schema, pacing: Pacing = AVAILABLE_NOW
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new Parquet files under a directory."""
    # The default maxFileAge skips files a week older than the newest one, even if they were only just delivered.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", maxFileAge="36500d"
    )
    if pacing.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pacing.files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", parallelism(spark) * _BATCH_BYTES_PER_TASK
        )
    # The file source treats a plain path as a directory, whereas a glob can also match a single file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    sink: Sink,
    mode: str = "append",
    pacing: Pacing = AVAILABLE_NOW,
) -> int:
    """Pass each micro-batch to `sink` until the stream stops, and return the total row count.

    A restart from the same checkpoint restores the stream's state. The interrupted batch is replayed with the same
    `BatchId`, which tables and topics use to skip duplicate writes.
    """
    spark = stream.sparkSession
    total_rows = 0

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        nonlocal total_rows
        # Spark disables AQE for stateful streams. The sink runs ordinary batch queries and needs it restored
        # to handle skewed keys and size its output files.
        with session_settings(
            batch_df.sparkSession,
            {_AQE_ENABLED_SETTING: spark.conf.get(_AQE_ENABLED_SETTING)},
        ), scratch_space(spark):
            # Materialize so that state is updated exactly once, whether the sink rereads the batch or skips it.
            materialized_df, metrics = materialize_with_metrics(
                batch_df, rows=F.count("*")
            )
            sink(materialized_df, BatchId("stream", batch_number))
        total_rows += metrics["rows"]

    trigger = (
        {"processingTime": pacing.every} if pacing.every else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    # An availableNow run should not leave state stores loaded, since they hold off-heap memory.
    with session_settings(
        spark, {} if pacing.every else {_UNLOAD_STATE_SETTING: "true"}
    ):
        query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return total_rows


def run_in_batches(
    stream: DataFrame, checkpoint: str, sink: Sink, split_by: str, num_splits: int
) -> int:
    """Incrementally load unprocessed files, regardless of the IDs they contain, and return the row count.

    Each micro-batch is passed to `sink` as `num_splits` ascending ranges of the non-null integer column `split_by`.
    The checkpoint pins the initial number of splits, so a replayed batch contains the same rows.
    """
    num_splits = int(
        Folder(stream.sparkSession, checkpoint).remember("parts", str(num_splits))
    )

    def split_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        low, high = batch_df.agg(F.min(split_by), F.max(split_by)).first()
        for index, bounds in enumerate(
            [] if low is None else split_range(low, high, num_splits)
        ):
            sink(
                batch_df.filter(F.col(split_by).between(*bounds)),
                BatchId(batch_id.source, batch_id.number * num_splits + index),
            )

    return run_stream(stream, checkpoint, split_batch)


def split_range(low: int, high: int, num_splits: int) -> list[tuple[int, int]]:
    """Split `[low, high]` into contiguous integer ranges and return their inclusive bounds. Ranges may be empty."""
    boundaries = (
        low + (high + 1 - low) * index // num_splits for index in range(num_splits + 1)
    )
    return [(start, end - 1) for start, end in pairwise(boundaries)]
