"""Rollups that are updated incrementally in batches. A rerun processes only the files added since the last run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.numeric import MONEY_TYPE
from polyloom.functions.temporal import month_label, utc_date, utc_hour
from polyloom.jobs.run import Run
from polyloom.jobs.shop import stream
from polyloom.operators.rollups import (
    MergedTable,
    Summary,
    counted,
    distinct_sketch,
    sum_measure,
)
from polyloom.sources.catalog import Database
from polyloom.sources.table import BatchId
from polyloom.streaming.aggregates import deduplicate
from polyloom.streaming.runner import run_in_batches

PAGE_VIEW_SCHEMA = "event_date date, user_id bigint, page_url string, duration_sec int, country string, month string"


def page_view_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_batches: int = 3,
    database: str = "web_analytics",
) -> DataFrame:
    """Batch-load page views into a table partitioned by month, update per-country totals, and compact both tables."""
    run = Run(spark, "page_view_warehouse_load", output)
    page_views = stream(spark, data_dir, "web_events").filter(
        F.col("event_type") == "pageview"
    )
    event_date = utc_date("event_time").alias("event_date")
    events = deduplicate(
        page_views.select(
            "event_id", event_date, "user_id", "page_url", "duration_sec", "country"
        ),
        ["event_id"],
    )
    warehouse = Database(spark, database, run.path("warehouse"))
    views_table = warehouse.create_table(
        "page_views", PAGE_VIEW_SCHEMA, ["month"], ["event_date", "user_id"]
    )
    country_summary = Summary(
        ["country"],
        {"total_views": counted(), "total_duration": sum_measure("duration_sec")},
    )
    stats_table = MergedTable(
        warehouse.create_table("country_stats", country_summary.of(events).schema),
        country_summary.merge,
    )
    inserted_counts = []

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        inserted_counts.append(
            views_table.append(
                batch_df.drop("event_id").withColumn(
                    "month", month_label("event_date")
                ),
                batch_id,
            )
        )
        stats_table.add(country_summary.of(batch_df), batch_id)

    run_in_batches(
        events, run.path("checkpoint"), process_batch, "event_id", num_batches
    )
    run.report(inserted_per_batch=inserted_counts)

    views_table.compact()
    warehouse.publish("page_views", views_table)
    warehouse.publish("country_stats", stats_table.settle().table)
    run.save(
        "partitions",
        views_table.statistics(
            first_date=F.min("event_date"), last_date=F.max("event_date")
        ),
        "json",
    )
    return stats_table.read().withColumn(
        "avg_duration", F.col("total_duration") / F.col("total_views")
    )


def daily_sales_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Incrementally aggregate orders into stored totals per day, country and payment method."""
    sale_date = utc_date("order_time")
    orders = stream(spark, data_dir, "shop_orders").withColumns(
        {"sale_date": sale_date, "month": month_label(sale_date)}
    )
    daily_summary = Summary(
        ["month", "sale_date", "country", "payment_method"],
        {
            "order_count": counted(),
            "total_quantity": sum_measure("quantity"),
            "total_revenue": sum_measure("total"),
        },
    )
    totals = _merge_into_summary(
        Run(spark, "daily_sales_rollup", output),
        daily_summary,
        orders,
        "order_id",
        num_batches,
    )
    return totals.withColumn("total_revenue", F.col("total_revenue").cast(MONEY_TYPE))


def hourly_event_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Incrementally aggregate events into stored hourly statistics with approximate distinct users and sessions."""
    keys = ["event_date", "event_hour", "country", "event_type"]
    time_columns = {
        "event_date": utc_date("event_time"),
        "event_hour": utc_hour("event_time"),
    }
    dated_events = stream(spark, data_dir, "web_events").withColumns(time_columns)
    events = deduplicate(
        dated_events.select("event_id", *keys, "user_id", "session_id", "duration_sec"),
        ["event_id"],
    )
    measures = {
        "event_count": counted(),
        "users": distinct_sketch("user_id"),
        # Add a prefix because HLL sketches ignore the empty string, which is a valid session id.
        "sessions": distinct_sketch(F.concat(F.lit("s"), "session_id")),
        "duration_sum": sum_measure("duration_sec"),
        "duration_count": counted("duration_sec"),
    }
    run = Run(spark, "hourly_event_rollup", output)
    hourly_summary = Summary(["month", *keys], measures)
    return _merge_into_summary(
        run,
        hourly_summary,
        events.withColumn("month", month_label("event_date")),
        "event_id",
        num_batches,
    ).select(
        *keys,
        "event_count",
        F.hll_sketch_estimate("users").alias("unique_users"),
        F.hll_sketch_estimate("sessions").alias("unique_sessions"),
        F.try_divide("duration_sum", "duration_count").alias("avg_duration"),
    )


def _merge_into_summary(
    run: Run, summary: Summary, df: DataFrame, key: str, num_batches: int
) -> DataFrame:
    summary_table = MergedTable(
        run.table("summary", partition_by=["month"]).create(summary.of(df).schema),
        summary.merge,
    )
    run_in_batches(
        df,
        run.path("checkpoint"),
        lambda batch_df, batch_id: summary_table.add(summary.of(batch_df), batch_id),
        key,
        num_batches,
    )
    return summary_table.settle().read().drop("month")
