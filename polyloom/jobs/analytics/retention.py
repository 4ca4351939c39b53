"""Data retention for user activity, with a TTL per event type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.functions.temporal import Duration, TimestampLike, shift_timestamp
from polyloom.jobs.run import Run
from polyloom.jobs.shop import AS_OF, stream
from polyloom.operators.histories import KeyedHistory
from polyloom.streaming.runner import run_in_batches

# A TTL of None means the event never expires.
EVENT_TTLS = {
    "purchase": None,
    "add_to_cart": "30 days",
    "remove_from_cart": "30 days",
    "login": "14 days",
}


def user_activity_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
    ttls: Mapping[str, Duration | None] = EVENT_TTLS,
    default_ttl: Duration = "7 days",
    batches: int = 2,
    compact_after: int = 32,
) -> DataFrame:
    """Store identified users' events by user with a TTL per event type, and summarize each user's unexpired events.

    Subsequent runs ingest only new files; stored events keep their original TTL. Once the history exceeds
    `compact_after` batches, it is compacted and expired events are dropped.
    """
    run = Run(spark, "user_activity_retention", output)
    clicks = stream(spark, data_dir, "web_events").dropna(subset="user_id")
    expires_at = _expiry_time(ttls, default_ttl).alias("expires_at")
    events = clicks.select(
        "user_id", "event_time", "event_id", "event_type", "page_url", expires_at
    )
    name = run.catalog_name("by_user")
    path = run.path("by_user")
    history = KeyedHistory(spark, name, path, events.schema, "user_id", "event_time")
    run.report(
        processed=run_in_batches(
            events, run.path("checkpoint"), history.append, "event_id", batches
        )
    )
    if history.events.batch_count > compact_after:
        run.report(retired_copy=history.compact(as_of))
    return history.summarize(_summarize_live_events, as_of)


def _expiry_time(ttls: Mapping[str, Duration | None], default_ttl: Duration) -> Column:
    expiry = shift_timestamp("event_time", default_ttl)
    for event_type, ttl in ttls.items():
        type_expiry = None if ttl is None else shift_timestamp("event_time", ttl)
        expiry = F.when(F.col("event_type") == event_type, type_expiry).otherwise(
            expiry
        )
    return expiry


def _summarize_live_events(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(
        *alias_columns(
            live_events=F.count("*"), lasting_events=F.count_if(F.isnull("expires_at"))
        ),
        *alias_columns(
            first_time=F.min("event_time"),
            last_time=F.max("event_time"),
            next_expiry=F.min("expires_at"),
        ),
    )
