"""Clickstream reports. Redelivered events are counted only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.numeric import in_sample
from polyloom.functions.temporal import Duration, duration, shift_timestamp, utc_date
from polyloom.jobs.run import Run
from polyloom.jobs.shop import load, deduplicate_deliveries
from polyloom.operators.relational import rename_columns
from polyloom.operators.statistics import compare_variants, funnel, trailing_distinct
from polyloom.operators.timelines import TimelineTable
from polyloom.plans.skew import top_n, top_n_per_key

PURCHASE_STEPS = ("pageview", "click", "add_to_cart", "purchase")


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily event and page view counts, exact distinct users and sessions, and mean duration."""
    derived_cols = [
        utc_date("event_time").alias("event_date"),
        (F.col("event_type") == "pageview").alias("is_view"),
    ]
    events = deduplicate_deliveries(
        load(spark, data_dir, "web_events"),
        "event_id",
        *derived_cols,
        "user_id",
        "session_id",
        "duration_sec",
    )
    # Two distinct counts make Spark expand its input 3x, so pre-aggregate to one row per date, user and session.
    session_stats = events.groupBy("event_date", "user_id", "session_id").agg(
        F.count("*").alias("events"),
        F.count_if("is_view").alias("views"),
        F.sum("duration_sec").alias("seconds"),
        F.count("duration_sec").alias("timed"),
    )
    return session_stats.groupBy("event_date").agg(
        F.sum("events").alias("event_count"),
        F.sum("views").alias("pageview_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
        F.try_divide(F.sum("seconds"), F.sum("timed")).alias("avg_duration"),
    )


def unique_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day and over the trailing 30-day window ending on that day."""
    estimates = trailing_distinct(
        load(spark, data_dir, "web_events"), utc_date("event_time"), "user_id", 30
    )
    return estimates.toDF("event_date", "daily_users", "users_30d")


def top_pages(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the most viewed pages with their distinct visitor counts."""
    events = load(spark, data_dir, "web_events")
    views = events.filter(
        (F.col("event_type") == "pageview") & F.col("page_url").isNotNull()
    )
    views_by_page = deduplicate_deliveries(
        views, "event_id", "page_url", "user_id"
    ).groupBy("page_url")
    counts = views_by_page.agg(
        F.count("*").alias("view_count"),
        F.count_distinct("user_id").alias("visitor_count"),
    )
    return top_n(counts, [F.desc("view_count"), "page_url"], limit, "page_rank").select(
        "page_rank", *counts.columns
    )


def engaged_user_feeds(
    spark: SparkSession, data_dir: str, type_count_threshold: int = 5, limit: int = 10
) -> DataFrame:
    """Return the latest events for each user with more than `type_count_threshold` distinct event types."""
    events = load(spark, data_dir, "web_events").filter(F.col("user_id").isNotNull())
    type_counts = events.groupBy("user_id").agg(
        F.count_distinct("event_type").cast("int").alias("type_count")
    )
    output_cols = ["event_time", "event_type", "page_url"]
    newest_first = [F.desc("event_time"), F.desc("event_id")]
    feeds = top_n_per_key(
        deduplicate_deliveries(events, "event_id", "user_id", *output_cols),
        ["user_id"],
        newest_first,
        limit,
        "feed_position",
    )
    engaged_feeds = feeds.join(
        type_counts.filter(F.col("type_count") > type_count_threshold), "user_id"
    )
    return engaged_feeds.select(
        "user_id", "feed_position", "type_count", "event_id", *output_cols
    )


def conversion_funnel(
    spark: SparkSession,
    data_dir: str,
    steps: Sequence[str] = PURCHASE_STEPS,
    within: Duration = "24 hours",
) -> DataFrame:
    """Count the users who reach each funnel step within the conversion window."""
    return funnel(
        load(spark, data_dir, "web_events"),
        "user_id",
        "event_time",
        "event_type",
        steps,
        within,
    )


def ab_test_comparison(
    spark: SparkSession, data_dir: str, control: str = "control"
) -> DataFrame:
    """Compare each variant with the control on event duration. Each user is one observation, regardless of activity."""
    required_cols = ["ab_variant", "user_id", "duration_sec"]
    events = deduplicate_deliveries(
        load(spark, data_dir, "web_events").dropna(subset=required_cols),
        "event_id",
        *required_cols,
    )
    user_durations = events.groupBy("ab_variant", "user_id").agg(
        F.avg("duration_sec").alias("duration")
    )
    column_mapping = {
        "size": "user_count",
        "mean": "mean_duration",
        "variance": "var_duration",
    }
    return rename_columns(
        compare_variants(user_durations, "ab_variant", "duration", control),
        column_mapping,
    )


def sampled_traffic_estimate(
    spark: SparkSession, data_dir: str, sampling_factor: int = 10
) -> DataFrame:
    """Estimate event counts per country and device from a deterministic 1-in-N sample taken before any shuffle."""
    sample = load(spark, data_dir, "web_events").filter(
        in_sample("event_id", 1 / sampling_factor)
    )
    groups = deduplicate_deliveries(
        sample, "event_id", "country", "device_type"
    ).groupBy("country", "device_type")
    return groups.agg(
        F.count("*").alias("sampled_events"),
        (F.count("*") * sampling_factor).alias("estimated_events"),
    )


def user_activity_range_lookup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    look_back: Duration = "24 hours",
    limit: int = 10,
) -> DataFrame:
    """Store activity by user and time, and look up the user's latest non-pageview events before each logged error."""
    identified_events = load(spark, data_dir, "web_events").filter(
        F.col("user_id").isNotNull()
    )
    events = deduplicate_deliveries(
        identified_events, "event_id", "user_id", "event_time", "event_type", "page_url"
    )
    run = Run(spark, "user_activity_range_lookup", output)
    table = run.save_keyed(
        "activity", events, "user_id", sort_by=["user_id", "event_time", "event_id"]
    )
    activity = TimelineTable(table, "event_time", "event_id")
    errors = load(spark, data_dir, "app_logs").filter(
        F.col("log_level").isin("ERROR", "CRITICAL")
    )
    requests = deduplicate_deliveries(
        errors,
        "log_id",
        "user_id",
        shift_timestamp("ts", -duration(look_back)).alias("since"),
        "ts",
    )
    hits = activity.lookup_many(
        requests, "since", "ts", F.col("event_type") != "pageview", limit
    )
    return hits.select(
        "log_id",
        "hit_position",
        "user_id",
        "event_id",
        "event_time",
        "event_type",
        "page_url",
    )
