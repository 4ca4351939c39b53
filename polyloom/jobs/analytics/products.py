"""Product conversion metrics, computed from copies of the events and orders bucketed by product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.jobs.run import Run
from polyloom.jobs.shop import load, stream
from polyloom.operators.relational import union_tables
from polyloom.sources.keyed import KeyedTable, apply_per_key
from polyloom.streaming.runner import run_in_batches

_PRODUCT_PAGE_PATTERN = r"\A/p/(0|-?[1-9][0-9]*)(?:[?#]|\z)"


def product_view_conversion(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Store events and orders bucketed by product, and compute each product's view-to-order conversion rate.

    Subsequent runs ingest only new files. The report reads both tables bucket by bucket, reusing their storage layout.
    """
    run = Run(spark, "product_view_conversion", output)

    def ingest_keyed_table(name: str, df: DataFrame, arrival_col: str) -> KeyedTable:
        table = run.keyed_table(
            name, df.schema, "product_id", sort_by=["product_id", "user_id"]
        )
        run_in_batches(
            df.dropna(subset="product_id"),
            run.path("checkpoints", name),
            table.append,
            arrival_col,
            batches,
        )
        return table

    product_id = (
        F.regexp_extract("page_url", _PRODUCT_PAGE_PATTERN, 1)
        .try_cast("long")
        .alias("product_id")
    )
    events = stream(spark, data_dir, "web_events").select(
        product_id, "user_id", "event_id", "event_time", "event_type"
    )
    events_table = ingest_keyed_table("events_by_product", events, "event_id")
    orders_table = ingest_keyed_table(
        "orders_by_product", stream(spark, data_dir, "shop_orders"), "order_id"
    )
    products = load(spark, data_dir, "products").select("product_id")
    counts = products.join(
        apply_per_key(view_and_order_counts, events_table, orders_table),
        "product_id",
        "left",
    ).fillna(0)
    return counts.withColumn(
        "conversion", F.try_divide("converted_count", "viewer_count")
    )


def view_and_order_counts(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Count each product's views, viewers, orders, and viewers who ordered at or after their first view.

    Redelivered events are deduplicated. To mitigate skew from hot products, rows are shuffled by event, then by user.
    """
    group_keys = ["product_id", "user_id"]
    views = (
        events.filter(F.col("event_type") == "pageview")
        .select(*group_keys, "event_id", "event_time")
        .distinct()
    )
    views_and_orders = union_tables([views, orders.select(*group_keys, "order_time")])
    first_view_time = F.min("event_time")
    last_order_time = F.max("order_time")
    user_stats = views_and_orders.groupBy(*group_keys).agg(
        *alias_columns(
            views=F.count("event_id"),
            orders=F.count("order_time"),
            converted=last_order_time >= first_view_time,
        )
    )
    has_user_id = F.col("user_id").isNotNull()
    return user_stats.groupBy("product_id").agg(
        *alias_columns(
            view_count=F.sum("views"),
            viewer_count=F.count_if(has_user_id & (F.col("views") > 0)),
        ),
        *alias_columns(
            order_count=F.sum("orders"),
            converted_count=F.count_if(has_user_id & F.col("converted")),
        ),
    )
