"""Tests for ordered log processing: window finalization and episode expiry across incremental loads and crashes."""

import random
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from polyloom.jobs.registry import get_equivalent_sql
from polyloom.jobs.run import read_report
from polyloom.jobs.streams.endless import traffic_closed_windows
from polyloom.streaming.lifetimes import EpisodeTracker
from polyloom.streaming.ordered import read_in_order
from polyloom.streaming.runner import read_stream
from polyloom.streaming.topics import FileTopic
from tests.jobs.plain_python.watching import compute_closed_episodes
from tests.support.compare import assert_same_rows, utc
from tests.support.shops import append_parquet_file, run_duckdb

EVENT_SCHEMA = "position long, ts timestamp, who long, ends boolean"
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def crash_once_closing(monkeypatch):
    """Return a helper that runs a job and injects a crash right after its stateful stream publishes output."""

    def publish_then_crash(topic, df, batch=None):
        if (
            original_publish(topic, df, batch)
            and batch.source == "stream"
            and "ts" not in df.columns
        ):
            raise RuntimeError("simulated crash")

    def run_with_crash(run_job):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(FileTopic, "publish", publish_then_crash)
            run_job()

    original_publish = FileTopic.publish
    return run_with_crash


def count_state_rows(spark, checkpoint):
    return spark.read.format("statestore").load(checkpoint).count()


def test_windows_are_published_exactly_once_with_bounded_state(
    spark, tmp_path, crash_once_closing
):
    shop_dir = str(tmp_path / "shop")
    output_dir = str(tmp_path / "output")
    rng = random.Random(1)
    hour_offsets = (
        i // 2 - rng.choice([0, 0, 0, 72, 73, 74, 100]) for i in range(1200)
    )
    timestamps = (
        utc("2025-01-01") + timedelta(hours=offset) for offset in hour_offsets
    )
    events = [
        {"event_id": n, "event_time": ts, "duration_sec": n, "referrer": "kept"}
        for n, ts in enumerate(timestamps)
    ]

    append_parquet_file(shop_dir, "web_events", events[:400] * 2)
    traffic_closed_windows(spark, shop_dir, output_dir, batches=1)
    append_parquet_file(shop_dir, "web_events", events[400:])
    crash_once_closing(lambda: traffic_closed_windows(spark, shop_dir, output_dir))
    append_parquet_file(shop_dir, "web_events", events[390:410])
    expected = run_duckdb(shop_dir, get_equivalent_sql(traffic_closed_windows))
    assert_same_rows(traffic_closed_windows(spark, shop_dir, output_dir), expected)

    closed_df, late_df = (
        spark.read.parquet(f"{output_dir}/hours/{name}/*")
        for name in ("closed", "late")
    )
    assert (
        closed_df.count() == closed_df.select("window_start").distinct().count() > 400
    )
    assert (
        late_df.filter("referrer = 'kept'").count()
        == sum(expected["late_count"].to_pylist())
        > 300
    )
    assert count_state_rows(spark, f"{output_dir}/hours/open/checkpoint") <= 73
    assert read_report(spark, output_dir)["passed_over_rows"] == 20


def test_episodes_close_at_exact_boundaries_and_only_open_episodes_retain_state(
    spark, frame, tmp_path, everything_is_hot, crash_once_closing
):
    # Timestamps are microseconds apart, so many events coincide exactly with an expiry or the event-time clock.
    rng = random.Random(2)
    lifetime = 20 * MICROSECOND
    delay = 6 * MICROSECOND
    base_id = 2**60
    timestamps = (
        utc("2025-01-01") + (i // 2 - rng.choice([0, 0, 3, 6, 7])) * MICROSECOND
        for i in range(900)
    )
    keys = (
        rng.choice([base_id, base_id + 1 + i // 60, rng.randrange(30), None])
        for i in range(900)
    )
    events = [
        (base_id + n, *event, rng.random() < 0.15)
        for n, event in enumerate(zip(timestamps, keys, strict=True))
    ]

    def run_tracker():
        tracker = EpisodeTracker(spark, f"{tmp_path}/episodes", "long", lifetime, delay)
        add_events = partial(
            tracker.add,
            key=F.col("who"),
            position="position",
            ts="ts",
            ends=F.col("ends"),
        )
        read_in_order(
            read_stream(spark, f"{tmp_path}/events", EVENT_SCHEMA),
            f"{tmp_path}/log",
            "position",
            "ts",
            add_events,
        )
        return tracker

    frame(EVENT_SCHEMA, *events[:500]).write.parquet(f"{tmp_path}/events/first")
    tracker = run_tracker()
    assert_same_rows(
        tracker.closed.read(), compute_closed_episodes(events[:500], lifetime, delay)
    )
    assert 0 < count_state_rows(spark, tracker.relay.checkpoint) <= 20

    heartbeat = (2 * base_id, utc("2025-01-02"), None, False)
    frame(EVENT_SCHEMA, *events[500:], heartbeat).write.parquet(
        f"{tmp_path}/events/second"
    )
    crash_once_closing(run_tracker)
    tracker = run_tracker()
    assert_same_rows(
        tracker.closed.read(),
        compute_closed_episodes([*events, heartbeat], lifetime, delay),
    )
    assert (
        count_state_rows(spark, tracker.relay.checkpoint)
        == tracker.waiting.read().count()
        == 0
    )
