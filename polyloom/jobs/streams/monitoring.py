"""Streaming statistics, alerts and sessions. Late rows are aggregated by event time unless a job says otherwise."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.numeric import fraction_where
from polyloom.functions.temporal import (
    Duration,
    duration,
    month_label,
    shift_timestamp,
    utc_date,
)
from polyloom.jobs.run import Run
from polyloom.jobs.shop import stream
from polyloom.operators.rollups import MergedTable
from polyloom.sources.table import BatchId
from polyloom.streaming.activity import Sessions, detect_outages
from polyloom.streaming.aggregates import (
    LiveTable,
    deduplicate,
    exceeds_threshold,
    aggregate_by_window,
)
from polyloom.streaming.routing import matches_filter
from polyloom.streaming.runner import AVAILABLE_NOW, Pacing, run_stream
from polyloom.streaming.topics import FileTopic, decode_payloads, to_messages

SENSOR_MESSAGE_SCHEMA = "device_id string, sensor_type string, value double"
SENSOR_THRESHOLDS = {"temperature": 30, "humidity": 80}
OFFLINE_NOTICE_SCHEMA = "device_id string, last_seen timestamp, offline_at timestamp"


def sensor_stream_analytics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: Pacing = AVAILABLE_NOW,
    thresholds: Mapping[str, float] = SENSOR_THRESHOLDS,
) -> DataFrame:
    """Maintain and publish running statistics per device and sensor type, alerting once if a threshold is exceeded."""
    run = Run(spark, "sensor_stream_analytics", output)
    keys = ["device_id", "sensor_type"]
    messages = stream(spark, data_dir, "broker_messages", trigger).filter(
        F.col("topic") == "sensor-data"
    )
    deduplicated = deduplicate(
        messages.select("message_id", "ts", "payload"), ["message_id"]
    )
    readings = (
        decode_payloads(deduplicated, SENSOR_MESSAGE_SCHEMA)
        .select("ts", "body.*")
        .dropna()
    )
    statistics = readings.groupBy(*keys).agg(
        F.count("*").alias("reading_count"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max("ts").alias("last_ts"),
        exceeds_threshold(F.max("value"), "sensor_type", thresholds).alias("alert"),
    )
    stats_table = LiveTable(run.table("statistics"), statistics.schema, keys)
    updates_topic = FileTopic(spark, run.path("sensor-analytics"))
    alerts_topic = FileTopic(spark, run.path("sensor-alerts"), statistics.schema)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        stats_table.update(batch_df, batch_id)
        updates_topic.publish(
            to_messages(batch_df, "sensor-analytics", "device_id"), batch_id
        )
        alerts_topic.publish_new(batch_df.filter("alert"), keys, batch_id)

    run_stream(statistics, run.path("checkpoint"), process_batch, "update", trigger)
    return stats_table.read()


def app_metrics_stream_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: Pacing = AVAILABLE_NOW,
    allowed_lateness: Duration = "1 day",
    grace_period: Duration = "5 minutes",
    horizon: str | None = None,
) -> DataFrame:
    """Maintain five-minute performance metrics per service and endpoint, and return windows past their grace period.

    Lateness is measured by each record's own ingestion delay, so the result is independent of arrival order. Setting
    `horizon` bounds the streaming state; see `deduplicate`.
    """
    run = Run(spark, "app_metrics_stream_rollup", output)
    on_time_logs = stream(spark, data_dir, "app_logs", trigger).filter(
        F.col("received_at") <= shift_timestamp("ts", allowed_lateness)
    )
    records = on_time_logs.select(
        "log_id", "ts", "service", "endpoint", "duration_ms", "status_code"
    )
    is_server_error = F.col("status_code") >= 500
    windowed_metrics = aggregate_by_window(
        deduplicate(records, ["log_id"], "ts", horizon),
        "ts",
        "5 minutes",
        keys=["service", "endpoint"],
        request_count=F.count("*"),
        avg_response=F.avg("duration_ms"),
        min_response=F.min("duration_ms"),
        max_response=F.max("duration_ms"),
        error_count=F.count_if(is_server_error),
        client_error_count=F.count_if(F.col("status_code").between(400, 499)),
        error_rate=fraction_where(is_server_error),
        last_ts=F.max("ts"),
    ).withColumn("month", month_label(utc_date("window_start")))
    keys = ["month", "window_start", "service", "endpoint"]
    metrics_table = LiveTable(
        run.table("performance", partition_by=["month"]), windowed_metrics.schema, keys
    )
    run_stream(
        windowed_metrics,
        run.path("checkpoint"),
        metrics_table.update,
        "update",
        trigger,
    )

    metrics = metrics_table.settle().read()
    elapsed_windows = metrics.filter(
        shift_timestamp("window_end", grace_period)
        <= metrics.agg(F.max("last_ts")).scalar()
    )
    return elapsed_windows.withColumnRenamed("window_start", "bucket").drop(
        "window_end", "last_ts", "month"
    )


def error_burst_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: Pacing = AVAILABLE_NOW,
    more_than: int = 100,
    horizon: str | None = None,
) -> DataFrame:
    """Count errors in five-minute windows sliding every minute, and alert once per window exceeding `more_than`."""
    run = Run(spark, "error_burst_alerts", output)
    errors = (
        stream(spark, data_dir, "app_logs", trigger)
        .filter(F.col("log_level") == "ERROR")
        .select("log_id", "ts")
    )
    aggregations = {"error_count": F.count("*"), "alert": F.count("*") > more_than}
    windows = aggregate_by_window(
        deduplicate(errors, ["log_id"], "ts", horizon),
        "ts",
        "5 minutes",
        "1 minute",
        **aggregations,
    )
    windows_table = LiveTable(run.table("windows"), windows.schema, ["window_start"])
    alerts_topic = FileTopic(spark, run.path("alerts"), windows.schema)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        windows_table.update(batch_df, batch_id)
        alerts_topic.publish_new(batch_df.filter("alert"), ["window_start"], batch_id)

    run_stream(windows, run.path("checkpoint"), process_batch, "update", trigger)
    return windows_table.read()


def missed_heartbeats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: Pacing = AVAILABLE_NOW,
    timeout: Duration = "90 seconds",
) -> DataFrame:
    """Find when each device went offline and recovered, and publish a notice as soon as an outage is detected.

    Only continuous uptime intervals are stored. A late heartbeat can close a gap that has already been reported.
    """
    run = Run(spark, "missed_heartbeats", output)
    keys = ["device_id"]
    messages = stream(spark, data_dir, "broker_messages", trigger).filter(
        matches_filter("devices/+/heartbeat")
    )
    heartbeats = messages.withColumn(
        "device_id", F.get(F.split("topic", "/"), 1)
    ).filter(F.col("device_id") != "")
    sessionizer = Sessions(keys, duration(timeout) + timedelta.resolution)
    spans = sessionizer.spans_of(heartbeats, "ts")
    uptime = MergedTable(
        run.table("online", sort_by=["last_ts"]).create(spans.schema), sessionizer.merge
    )
    high_watermark = run.table("clock").create("newest timestamp")
    notices_topic = FileTopic(spark, run.path("offline-notices"), OFFLINE_NOTICE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        uptime.merge(batch_df, batch_id)
        # A new outage can only follow a heartbeat in this batch, or one that had not timed out before this batch.
        lookback_range = high_watermark.read().select(
            shift_timestamp("newest", -duration(timeout)), "newest"
        )
        time_ranges = batch_df.select("first_ts", "last_ts").union(lookback_range)
        if (
            earliest_micros := time_ranges.agg(
                F.unix_micros(F.min("first_ts"))
            ).first()[0]
        ) is None:
            return
        since = F.timestamp_micros(F.lit(earliest_micros))
        outages = detect_outages(
            sessionizer.merge(uptime.table.read().filter(F.col("last_ts") >= since)),
            keys,
            timeout,
        )
        notices_topic.publish_new(
            outages, [*keys, "last_seen"], batch_id, among=F.col("last_seen") >= since
        )
        high_watermark.replace(
            time_ranges.agg(F.max("last_ts").alias("newest")), batch_id
        )

    run.report(
        processed=run_stream(
            spans, run.path("checkpoint"), process_batch, pacing=trigger
        )
    )
    return detect_outages(uptime.read(), keys, timeout)


def user_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: Pacing = AVAILABLE_NOW,
    gap: Duration = "30 minutes",
    horizon: str | None = None,
) -> DataFrame:
    """Maintain a table of user sessions, including open ones. Inactivity of at least `gap` starts a new session."""
    run = Run(spark, "user_sessions_stream", output)
    user_events = stream(spark, data_dir, "web_events", trigger).filter(
        F.col("user_id").isNotNull()
    )
    events = user_events.select(
        "event_id",
        "event_time",
        "user_id",
        (F.col("event_type") == "purchase").alias("bought"),
    )
    sessionizer = Sessions(["user_id"], gap)
    deduplicated = deduplicate(events, ["event_id"], "event_time", horizon)
    spans = sessionizer.spans_of(
        deduplicated, "event_time", event_count=F.lit(1), purchase_count=F.col("bought")
    )
    sessions = MergedTable(
        run.table("sessions").create(spans.schema), sessionizer.merge
    )
    run.report(
        processed=run_stream(
            spans, run.path("checkpoint"), sessions.merge, pacing=trigger
        )
    )
    return sessions.read().withColumnsRenamed(
        {"first_ts": "session_start", "last_ts": "session_end"}
    )
