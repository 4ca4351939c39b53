"""Read streams in log order, tracking event time independently of micro-batch boundaries.

Spark's watermark advances only between micro-batches, so whether a row counts as late depends on batching. Here every
row carries the running maximum event time, which makes lateness deterministic. On-time rows are pre-aggregated by batch
steps that split hot keys, and only then pass through a `StatefulSegmentStream` to Spark's watermarks, timeouts and
state store.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.plans.ordered import SLICE_COLUMN, KeyedOrder, running_max
from polyloom.plans.workspace import materialize_with_metrics
from polyloom.sources.filesystem import Folder, join_path
from polyloom.sources.records import Schema
from polyloom.sources.table import BatchId
from polyloom.streaming.runner import (
    AVAILABLE_NOW,
    Pacing,
    Sink,
    split_range,
    run_stream,
)
from polyloom.streaming.topics import FileTopic

# Column holding the maximum event time up to and including each row, in microseconds.
MAX_EVENT_TIME = "_newest"


class LogSegment(NamedTuple):
    """Consecutive log rows with a `MAX_EVENT_TIME` column, plus its value before the first row and after the last."""

    rows: DataFrame
    batch: BatchId
    newest_before: int | None
    newest: int


def read_in_order(
    stream: DataFrame,
    path: str,
    position: str,
    ts: str,
    sink: Callable[[LogSegment], object],
    num_segments: int = 1,
    trigger_config: Pacing = AVAILABLE_NOW,
) -> FileTopic:
    """Pass a log to `sink`, ordered and deduplicated by `position`, with each micro-batch split into `num_segments`.

    Open the stream with `trigger_config.unlimited()` unless its files are known to be in order. Deduplication needs no
    per-row state: only the highest position and event time are checkpointed under `path`. Later rows at or before that
    position are redeliveries or out of order. They are published unchanged to the returned topic.
    """
    folder = Folder(stream.sparkSession, path)
    num_segments = int(folder.remember("parts", str(num_segments)))
    skipped_topic = FileTopic(
        stream.sparkSession, folder.path("passed_over"), stream.schema
    )

    def add_max_event_time(df: DataFrame, max_time: int | None) -> DataFrame:
        event_time = F.greatest(F.unix_micros(ts), F.lit(max_time).cast("long"))
        order = KeyedOrder.fit(df, [], [position])
        return order.running(
            df.dropDuplicates([position]), **{MAX_EVENT_TIME: running_max(event_time)}
        ).drop(SLICE_COLUMN)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        last_position, max_time = (
            json.loads(folder.read_text(f"reached/{batch_id.number - 1}"))
            if batch_id.number
            else (None, None)
        )
        is_new = (
            F.lit(True) if last_position is None else F.col(position) > last_position
        )
        new_position = F.when(is_new, F.col(position))
        min_position, max_position, skipped_count = batch_df.agg(
            F.min(new_position), F.max(new_position), F.count_if(~is_new)
        ).first()
        if skipped_count:
            skipped_topic.publish(batch_df.filter(~is_new), batch_id)
        if min_position is not None:
            segment_filters = [
                F.col(position).between(*bounds)
                for bounds in split_range(min_position, max_position, num_segments)
            ]
            max_time_exprs = {
                f"part_{i}": F.max(F.when(in_segment, F.col(MAX_EVENT_TIME)))
                for i, in_segment in enumerate(segment_filters)
            }
            log_df, metrics = materialize_with_metrics(
                add_max_event_time(batch_df.filter(is_new), max_time), **max_time_exprs
            )
            for i, in_segment in enumerate(segment_filters):
                if (segment_max_time := metrics[f"part_{i}"]) is not None:
                    sink(
                        LogSegment(
                            log_df.filter(in_segment),
                            BatchId("log", batch_id.number * num_segments + i),
                            max_time,
                            segment_max_time,
                        )
                    )
                    max_time = segment_max_time
            last_position = max_position
        folder.remember(
            f"reached/{batch_id.number}", json.dumps([last_position, max_time])
        )

    run_stream(stream, folder.path("checkpoint"), process_batch, pacing=trigger_config)
    return skipped_topic


class StatefulSegmentStream:
    """A stateful stream that processes one log segment at a time and passes its output to `sink`.

    Segments are delivered atomically, so the watermark cannot advance past an unprocessed row.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema, sink: Sink):
        self.checkpoint = join_path(path, "checkpoint")
        self._input = FileTopic(spark, join_path(path, "input"), schema)
        self._sink = sink

    def feed(
        self,
        df: DataFrame,
        batch_id: BatchId,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Publish `df` and resume the stateful `transform` until it has emitted everything the new watermark finalizes."""
        if self._input.has_batch(batch_id):
            # If the query stopped between a batch and the state eviction that follows it, only new input triggers it again.
            self._input.publish(df.limit(0))
        self._input.publish(df, batch_id)
        run_stream(
            transform(self._input.subscribe(AVAILABLE_NOW.unlimited())),
            self.checkpoint,
            self._sink,
        )
