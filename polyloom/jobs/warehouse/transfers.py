"""Transfer orders, customers and events between tables, document collections, SQL databases and the data lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.numeric import MONEY_TYPE, sum_or_zero
from polyloom.functions.temporal import (
    TimestampLike,
    floor_timestamp,
    in_period,
    moment,
    month_label,
    utc_date,
)
from polyloom.jobs.run import Run
from polyloom.jobs.shop import load
from polyloom.operators.relational import enrich, rename_columns
from polyloom.sources.catalog import StagingDatabase
from polyloom.sources.jdbc import SqlDatabase
from polyloom.sources.table import Table

JDBC_URL_SETTING = "spark.polyloom.jdbc.url"
FACT_COLUMNS = (
    "order_id",
    "order_time",
    "user_id",
    "product_id",
    "quantity",
    "total",
    "status",
)
# Gzip files are not splittable, so cap the number of rows per file.
EXPORT_FILE_ROWS = 2_000_000
# The second cutoff is repeated to simulate a retry after an interrupted run.
LOAD_CUTOFFS = (
    "2025-01-01T00:00",
    "2025-01-31T22:00",
    "2025-01-31T22:00",
    "2025-01-31T23:00",
)


def orders_to_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: TimestampLike = "2025-01-02",
    price_threshold: float = 100,
) -> DataFrame:
    """Save recent orders with a total price above `price_threshold` as JSON documents, and return the collection."""
    recent_orders = load(spark, data_dir, "shop_orders").filter(
        F.col("order_time") >= moment(since)
    )
    orders = recent_orders.select(
        "order_id", "order_time", "user_id", "product_id", "quantity", "price", "status"
    )
    priced_orders = orders.withColumn(
        "total_price", (F.col("quantity") * F.col("price")).cast(MONEY_TYPE)
    )
    documents = rename_columns(
        priced_orders.filter(F.col("total_price") > price_threshold),
        {"order_id": "doc_id"},
    )
    return Run(spark, "orders_to_documents", output).save(
        "processed_orders", documents, "json"
    )


def orders_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[TimestampLike] = LOAD_CUTOFFS,
    since: str | None = None,
) -> DataFrame:
    """Append to the month-partitioned order fact table per cutoff and return it. Overlapping runs add no duplicates."""
    run = Run(spark, "orders_incremental_load", output)
    orders = load(spark, data_dir, "shop_orders")
    fact_table = run.table("order_facts", partition_by=["month"])
    run.report(
        inserted_per_run=[
            load_new_orders(orders, fact_table, cutoff, since) for cutoff in cutoffs
        ]
    )
    return fact_table.read().drop("month")


def load_new_orders(
    source: DataFrame,
    target: Table,
    cutoff: TimestampLike,
    since: TimestampLike | None = None,
) -> int:
    """Append orders before `cutoff` that are missing from the target, and return the number of rows inserted.

    Orders can arrive days late, so new ones are found by an anti join on id rather than by the previous cutoff. Pass
    `since` when earlier orders are known to be fully loaded, to avoid scanning older data in either table.
    """
    period_filter = in_period("order_time", since, cutoff)
    orders = source.filter(period_filter).select(
        *FACT_COLUMNS,
        F.lit(moment(cutoff)).alias("loaded_by"),
        month_label(utc_date("order_time")).alias("month"),
    )
    return target.append(
        orders.join(
            target.create(orders.schema).read().filter(period_filter),
            "order_id",
            "left_anti",
        )
    )


def sql_database_load_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load customers and orders into a SQL database, then export its completed orders as CSV.

    The job overwrites the tables staged_customers and staged_orders in the database at `url`, which defaults to
    `spark.polyloom.jdbc.url`. If neither is set, a local session uses an embedded database in the output directory.
    """
    run = Run(spark, "sql_database_load_export", output)
    url = url or spark.conf.get(JDBC_URL_SETTING, None)
    database = (
        SqlDatabase(url, properties or {})
        if url
        else SqlDatabase.embedded(spark, run.path("database"))
    )

    customers = load(spark, data_dir, "user_profiles").select(
        "user_id", "full_name", "email"
    )
    # JDBC passes timestamps as local wall-clock time, which is ambiguous when daylight saving time ends.
    order_micros = F.unix_micros("order_time").alias("order_micros")
    orders = load(spark, data_dir, "shop_orders").select(
        "order_id", order_micros, "user_id", "total", "status"
    )
    run.report(
        inserted_customers=database.write(customers, "staged_customers", "overwrite"),
        inserted_orders=database.write(orders, "staged_orders", "overwrite"),
    )

    # Database collations may ignore case or trailing spaces, so push the filter down and recheck it exactly in Spark.
    pushdown_query = f"SELECT * FROM staged_orders WHERE {database.quote(spark, 'status')} LIKE 'completed'"
    completed_orders = database.read(spark, pushdown_query, "order_id").filter(
        F.col("status").cast("binary") == b"completed"
    )
    joined = enrich(
        completed_orders,
        database.read(spark, "SELECT * FROM staged_customers", "user_id"),
        ["user_id"],
        "inner",
    )
    order_time = F.timestamp_micros("order_micros").alias("order_time")
    export_df = joined.select(
        "order_id", "full_name", "email", order_time, "total"
    ).distinct()
    return run.save("exports/completed_orders", export_df, "csv")


def daily_event_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Export all events (or re-export one `day`) to daily gzip CSV, copy to Parquet, and summarize the copy by day."""
    run = Run(spark, "daily_event_export", output)
    events = load(spark, data_dir, "web_events")
    partitions, partition_filter = None, F.lit(True)
    if day:
        start = floor_timestamp(day, "1 day")
        events = events.filter(
            in_period("event_time", start, start + timedelta(days=1))
        )
        partitions = [f"event_date={start.date()}"]
        partition_filter = F.col("event_date") == start.date()

    dated_events = events.distinct().withColumn("event_date", utc_date("event_time"))
    csv_options = {"compression": "gzip", "maxRecordsPerFile": str(EXPORT_FILE_ROWS)}
    csv_export = run.export(
        "lake/csv", "csv", partition_by=["event_date"], **csv_options
    )
    parquet_export = run.export(
        "lake/parquet", partition_by=["event_date"], gather=False
    )
    run.report(exported_rows=csv_export.replace(dated_events, partitions))
    run.report(
        copied_rows=parquet_export.replace(
            csv_export.read(dated_events.schema).filter(partition_filter), partitions
        )
    )
    events_by_day = parquet_export.read(dated_events.schema).groupBy("event_date")
    return events_by_day.agg(
        F.count("*").alias("event_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        sum_or_zero("duration_sec").alias("total_duration"),
        sum_or_zero(F.octet_length("page_url")).alias("url_bytes"),
        sum_or_zero(F.octet_length("search_text")).alias("search_bytes"),
        F.count_if(F.col("referrer").isNull()).alias("null_referrers"),
        F.count_if(F.col("referrer") == "").alias("empty_referrers"),
    )


def warehouse_table_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = "shop_warehouse",
) -> DataFrame:
    """Load the warehouse through a staging table, truncate or drop unneeded tables, and describe those that remain."""
    warehouse = StagingDatabase(
        spark,
        database,
        Run(spark, "warehouse_table_lifecycle", output).new_folder("warehouse"),
    )
    order_date = utc_date("order_time")
    order_month = (F.year(order_date) * 100 + F.month(order_date)).alias("order_month")
    orders = load(spark, data_dir, "shop_orders").select(
        "order_id", "order_time", "user_id", "total", order_month
    )
    sources = {
        "orders_staging": orders,
        "users": load(spark, data_dir, "user_profiles").select(
            "user_id", "username", "country"
        ),
        "old_products": load(spark, data_dir, "products").select(
            "product_id", "product_name"
        ),
    }
    for table_name, df in sources.items():
        warehouse.create_table(table_name, df.schema)
        warehouse.insert(table_name, df)
    warehouse.create_table("orders", orders.schema, partition_by=["order_month"])
    warehouse.insert(
        "orders", warehouse.read("orders_staging").hint("rebalance", "order_month")
    )
    warehouse.truncate_table("orders_staging")
    warehouse.drop_table("old_products")
    return warehouse.describe()
