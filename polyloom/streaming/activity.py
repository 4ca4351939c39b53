"""Sessionization and outage detection: periods of activity per key, and the gaps between them.

Spark's `session_window` emits a session only after the watermark has closed it, and then drops late events.
Here sessions are spans that merge in any order, so they can be stored in a `MergedTable`: open sessions are visible
immediately, and a late event can still extend a session or merge two.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.functions.temporal import (
    Duration,
    bucket_number,
    to_micros,
    shift_timestamp,
)


@dataclass(frozen=True)
class Sessions:
    """Groups events into session spans (keys, `first_ts`, `last_ts`, counts) separated by at least `gap`."""

    keys: Sequence[str]
    gap: Duration

    def spans_of(self, events: DataFrame, ts: str, /, **counts: Column) -> DataFrame:
        """Convert each event to a zero-length span. `counts` are its contributions to the session totals."""
        count_columns = {name: count.cast("long") for name, count in counts.items()}
        return events.select(
            *self.keys,
            *alias_columns(first_ts=F.col(ts), last_ts=F.col(ts), **count_columns),
        )

    def merge(self, spans: DataFrame) -> DataFrame:
        """Merge spans that overlap or are less than `gap` apart.

        Spans that start in the same time bucket of width `gap` always merge, so they are pre-aggregated. Each key's
        window partition then has at most one row per bucket, regardless of how many events the key has.
        """
        count_names = [
            name
            for name in spans.columns
            if name not in (*self.keys, "first_ts", "last_ts")
        ]
        aggregates = alias_columns(
            first_ts=F.min("first_ts"),
            last_ts=F.max("last_ts"),
            **{name: F.sum(name) for name in count_names},
        )
        bucketed_df = spans.groupBy(
            *self.keys, bucket_number("first_ts", self.gap)
        ).agg(*aggregates)

        window = Window.partitionBy(*self.keys).orderBy("first_ts")
        active_until = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = F.unix_micros("first_ts") - F.unix_micros(active_until)
        flagged_df = bucketed_df.withColumn(
            "_opens", idle_micros >= to_micros(self.gap)
        )
        sessionized_df = flagged_df.withColumn(
            "_session", F.count_if("_opens").over(window)
        )
        return (
            sessionized_df.groupBy(*self.keys, "_session")
            .agg(*aggregates)
            .drop("_session")
        )


def detect_outages(
    spans: DataFrame, keys: Sequence[str], timeout: Duration
) -> DataFrame:
    """Return the gaps longer than `timeout` that follow merged spans, as `last_seen`, `offline_at` and `back_at`.

    A key's last span is compared with the latest activity across all keys; `back_at` is null in that case.
    """
    gaps = spans.select(
        *keys,
        F.col("last_ts").alias("last_seen"),
        shift_timestamp("last_ts", timeout).alias("offline_at"),
        F.lead("first_ts")
        .over(Window.partitionBy(*keys).orderBy("first_ts"))
        .alias("back_at"),
    )
    return gaps.filter(
        F.coalesce("back_at", spans.agg(F.max("last_ts")).scalar())
        > F.col("offline_at")
    )
