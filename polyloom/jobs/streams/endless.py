"""Streaming jobs that can run indefinitely: each result is emitted once as final, and its state is then evicted."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.functions.numeric import fraction_where, sum_or_zero
from polyloom.functions.temporal import Duration, duration, shift_timestamp
from polyloom.jobs.run import Run
from polyloom.jobs.shop import stream
from polyloom.operators.relational import union_tables
from polyloom.operators.rollups import Summary, counted, sum_measure
from polyloom.streaming.lifetimes import EpisodeTracker
from polyloom.streaming.ordered import LogSegment, read_in_order
from polyloom.streaming.runner import AVAILABLE_NOW, Pacing
from polyloom.streaming.windows import TumblingWindowAggregator


def traffic_closed_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
    batches: int = 2,
    grace: Duration = "3 days",
) -> DataFrame:
    """Emit traffic per device type as each hourly window closes, and store late events separately."""
    run = Run(spark, "traffic_closed_windows", output)
    events = stream(spark, data_dir, "web_events", pacing.unlimited())
    traffic = Summary(
        ["device_type"],
        {"event_count": counted(), "total_duration": sum_measure("duration_sec")},
    )
    windows = TumblingWindowAggregator(
        spark, run.path("hours"), events.schema, "event_time", "1 hour", grace, traffic
    )
    _tail_log(run, events, "event_id", "event_time", windows.add, batches, pacing)

    late_events = windows.late.read().select(
        windows.window_start, "device_type", F.lit(1).alias("late_count")
    )
    totals = (
        sum_or_zero(name).alias(name) for name in (*traffic.measures, "late_count")
    )
    return (
        union_tables([windows.closed.read(), late_events])
        .groupBy("window_start", "device_type")
        .agg(*totals)
    )


def cart_abandonment_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
    batches: int = 2,
    lifetime: Duration = "24 hours",
    delay: Duration = "1 hour",
) -> DataFrame:
    """Emit each cart once, either as purchased or as abandoned after no items are added for `lifetime`."""
    run = Run(spark, "cart_abandonment_stream", output)
    events = stream(spark, data_dir, "web_events", pacing.unlimited())
    carts = EpisodeTracker(spark, run.path("carts"), "long", lifetime, delay)
    cart_key = F.when(
        F.col("event_type").isin("add_to_cart", "purchase"), F.col("user_id")
    )
    sink = partial(
        carts.add,
        key=cart_key,
        position="event_id",
        ts="event_time",
        ends=F.col("event_type") == "purchase",
    )
    clicks = events.select("event_id", "event_time", "user_id", "event_type")
    _tail_log(run, clicks, "event_id", "event_time", sink, batches, pacing)

    closed_carts = carts.closed.read()
    run.report(
        abandoned_percent=closed_carts.agg(
            100 * fraction_where(~F.col("ended"))
        ).first()[0]
    )
    outcome = F.when(F.col("ended"), "purchased").otherwise("abandoned")
    results = closed_carts.select(
        "first_position", "key", "opened_at", "closed_at", "event_count", outcome
    )
    return results.toDF(
        "first_event_id", "user_id", "opened_at", "closed_at", "add_count", "outcome"
    )


def device_offline_notices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
    batches: int = 2,
    timeout: Duration = "90 seconds",
    delay: Duration = "5 minutes",
) -> DataFrame:
    """Emit an offline notice when a device sends no heartbeat for `timeout`, like an MQTT last will message.

    Notices are final: heartbeats more than `delay` behind the latest one are ignored, and state is kept only for
    online devices. Use `missed_heartbeats` for a history that is corrected when late heartbeats arrive.
    """
    run = Run(spark, "device_offline_notices", output)
    device_id = F.regexp_extract("topic", r"\Adevices/([^/]+)/heartbeat\z", 1).alias(
        "device_id"
    )
    messages = stream(spark, data_dir, "broker_messages", pacing.unlimited()).select(
        "message_id", "ts", device_id
    )
    sessions = EpisodeTracker(spark, run.path("online"), "string", timeout, delay)
    sink = partial(
        sessions.add,
        key=F.col("device_id"),
        position="message_id",
        ts="ts",
        ends=F.lit(False),
    )
    _tail_log(
        run,
        messages.filter(F.col("device_id") != ""),
        "message_id",
        "ts",
        sink,
        batches,
        pacing,
    )
    return sessions.closed.read().select(
        *alias_columns(
            device_id=F.col("key"),
            online_since=F.col("opened_at"),
            beat_count=F.col("event_count"),
        ),
        *alias_columns(
            last_seen=shift_timestamp("closed_at", -duration(timeout)),
            offline_at=F.col("closed_at"),
        ),
    )


def _tail_log(
    run: Run,
    log: DataFrame,
    position: str,
    ts: str,
    sink: Callable[[LogSegment], None],
    batches: int,
    pacing: Pacing,
) -> None:
    skipped = read_in_order(log, run.path("log"), position, ts, sink, batches, pacing)
    run.report(passed_over_rows=skipped.read().count())
