"""Table schemas and readers for the shop dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.session import configure
from polyloom.sources.filesystem import join_path
from polyloom.streaming.runner import AVAILABLE_NOW, Pacing, read_stream

# Default "now" for jobs, fixed so that results never depend on the system clock.
AS_OF = "2025-02-01T00:00:00Z"

SCHEMAS = {
    "user_profiles": """
        user_id bigint, username string, full_name string, email string, age int, status string, country string,
        created_at timestamp, address struct<street string, city string, lat double, lon double>,
        tags array<string>, prefs map<string,string>, extra string, dn string, logins_30d int, support_tickets int,
        revenue decimal(10,2), churned boolean""",
    "products": """
        product_id bigint, product_name string, description string, category string, brand string,
        price decimal(10,2), stock int, rating double, tags array<string>, specs string, created_at timestamp""",
    "product_writes": """
        seq bigint, ts timestamp, op string, product_id bigint, upsert boolean, set_fields array<string>,
        product_name string, category string, price decimal(10,2), stock int, reviews_count int""",
    "shop_orders": """
        order_id bigint, order_time timestamp, user_id bigint, product_id bigint, quantity int, price decimal(10,2),
        total decimal(10,2), country string, payment_method string, status string""",
    "web_events": """
        event_id bigint, event_time timestamp, user_id bigint, session_id string, event_type string,
        page_url string, referrer string, country string, device_type string, duration_sec int, ab_variant string,
        search_text string""",
    "app_logs": """
        log_id bigint, ts timestamp, received_at timestamp, log_level string, service string, hostname string,
        endpoint string, message string, trace_id string, user_id bigint, duration_ms int, status_code int,
        error_type string, auth_token string""",
    "sensor_data": """
        reading_id bigint, ts timestamp, received_at timestamp, sensor_id bigint, temperature double,
        humidity double, pressure double, site string, latitude double, longitude double""",
    "metric_samples": """
        sample_id bigint, ts timestamp, metric_name string, tags map<string,string>, op string, val double""",
    "graph_edges": """
        edge_id bigint, rel_type string, src_label string, src_id bigint, dst_label string, dst_id bigint,
        since int, rating int, skill_level string""",
    "kv_commands": """
        seq bigint, ts timestamp, command string, kv_key string, kv_field string, val string, expected string,
        amount bigint, score double, ttl_sec int""",
    "broker_messages": """
        message_id bigint, ts timestamp, exchange_name string, topic string, msg_key string, payload string,
        headers map<string,string>, retain boolean""",
    "stored_objects": """
        version_id bigint, bucket_name string, object_key string, last_modified timestamp, storage_class string,
        size_bytes bigint, is_delete_marker boolean, content binary""",
    "secret_calls": """
        seq bigint, ts timestamp, op string, secret_path string, user_id bigint, versions array<int>,
        read_version int, secret_data string""",
    "directory_groups": "group_id bigint, group_name string, dn string, description string, members array<string>",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the Parquet file or folder `<table>.parquet`."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[table])
        .parquet(join_path(data_dir, f"{table}.parquet"))
    )


def stream(
    spark: SparkSession, data_dir: str, table: str, pacing: Pacing = AVAILABLE_NOW
) -> DataFrame:
    """Read a table's Parquet files as a streaming DataFrame."""
    return read_stream(
        configure(spark),
        join_path(data_dir, f"{table}.parquet"),
        SCHEMAS[table],
        pacing,
    )


def bucket(spark: SparkSession, data_dir: str, *bucket_names: str) -> DataFrame:
    """Return all stored object versions in the given buckets."""
    return load(spark, data_dir, "stored_objects").filter(
        F.col("bucket_name").isin(*bucket_names)
    )


def deduplicate_deliveries(
    df: DataFrame, id_column: str, *columns: Column | str
) -> DataFrame:
    """Select the ID and `columns` and deduplicate. Redeliveries are exact copies, so other columns need no shuffle."""
    return df.select(id_column, *columns).distinct()
