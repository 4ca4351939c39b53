"""Tumbling window aggregation that publishes final results once and routes late events to a separate topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.numeric import floor_div
from polyloom.functions.temporal import Duration, to_micros
from polyloom.operators.rollups import Summary, greatest
from polyloom.sources.filesystem import join_path
from polyloom.sources.records import Schema, create_empty_df
from polyloom.streaming.ordered import MAX_EVENT_TIME, StatefulSegmentStream, LogSegment
from polyloom.streaming.topics import FileTopic


class TumblingWindowAggregator:
    """Computes `summary` over tumbling windows of the event-time column `ts`, with state and output under `path`.

    A window closes once any event's time is at least `allowed_lateness` past its end. Its aggregates are then appended
    to the `closed` topic with their `window_start` and evicted from the state store. Events for a window closed by an
    earlier event go unchanged to the `late` topic. State is therefore bounded to one row per open window and key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        ts: str,
        window_duration: Duration,
        allowed_lateness: Duration,
        summary: Summary,
    ):
        self._width = to_micros(window_duration)
        self._grace = to_micros(allowed_lateness)
        self._summary = summary
        self._start = floor_div(F.unix_micros(ts), self._width) * self._width
        self.window_start = F.timestamp_micros(self._start).alias("window_start")
        self._partial = Summary(
            ["window_start", *summary.keys],
            {**summary.measures, "_last_ts": greatest(ts)},
        )
        partials_df = self._partials(create_empty_df(spark, schema))
        self.late = FileTopic(spark, join_path(path, "late"), schema)
        self.closed = FileTopic(
            spark, join_path(path, "closed"), partials_df.drop("_last_ts").schema
        )
        self.relay = StatefulSegmentStream(
            spark, join_path(path, "open"), partials_df.schema, self.closed.publish
        )

    def add(self, segment: LogSegment) -> None:
        """Process the next log segment. Only its partial aggregates per window and key are sent to the stream."""
        is_late = self._start + (self._width + self._grace) <= F.col(MAX_EVENT_TIME)
        self.late.publish(segment.rows.filter(is_late), segment.batch)
        self.relay.feed(
            self._partials(segment.rows.filter(~is_late)), segment.batch, self._finished
        )

    def _partials(self, events_df: DataFrame) -> DataFrame:
        return self._partial.of(events_df.withColumn("window_start", self.window_start))

    def _finished(self, partials_df: DataFrame) -> DataFrame:
        keys = self._summary.keys
        measures = self._summary.measures
        watermarked_df = partials_df.withWatermark(
            "_last_ts", f"{self._grace} microseconds"
        )
        grouped = watermarked_df.groupBy(
            F.window("_last_ts", f"{self._width} microseconds"), *keys
        )
        totals_df = grouped.agg(
            *(measure.merge(name).alias(name) for name, measure in measures.items())
        )
        return totals_df.select(
            F.col("window.start").alias("window_start"), *keys, *measures
        )
