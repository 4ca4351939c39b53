"""Jobs that publish, route, store and handle broker messages. Redelivered messages are deduplicated."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import null_as_false
from polyloom.functions.numeric import sum_or_zero
from polyloom.functions.temporal import utc_date
from polyloom.functions.variants import parse_object
from polyloom.jobs.run import Run
from polyloom.jobs.shop import load, stream
from polyloom.operators.handlers import Handler, Record, map_rows
from polyloom.operators.membership import MembershipStore
from polyloom.operators.relational import union_tables, semi_join
from polyloom.operators.rollups import MergedTable
from polyloom.plans.skew import earliest, latest_per_key, with_group_totals
from polyloom.plans.workspace import materialize_with_metrics
from polyloom.sources.filesystem import join_path
from polyloom.sources.records import Schema, from_records
from polyloom.sources.table import BatchId, Table
from polyloom.streaming.aggregates import deduplicate
from polyloom.streaming.routing import (
    BINDING_SCHEMA,
    route_by_topic_filter,
    route_messages,
)
from polyloom.streaming.runner import AVAILABLE_NOW, Pacing, run_stream
from polyloom.streaming.topics import FileTopic, decode_payloads, to_messages

ORDER_MESSAGE_SCHEMA = "order_id string, total decimal(10,2), items array<variant>"
STORED_ORDER_SCHEMA = "message_id bigint, order_id string, total decimal(10,2), item_count int, raw_payload string"
FAILED_ORDER_SCHEMA = "message_id bigint, outcome string, raw_payload string"
PAYLOAD_SHAPE_SCHEMA = "value_count int, nesting_depth int"

BINDINGS = (
    ("app_events", "topic", "events.*", None, "simple_events"),
    ("app_events", "topic", "events.#", None, "audit"),
    ("app_events", "topic", "customers.*", None, "audit"),
    ("app_events", "topic", "#.critical", None, "pager"),
    ("app_events", "topic", "events.critical", None, "pager"),
    ("tasks", "direct", "email", None, "mailer"),
    ("notifications", "fanout", None, None, "push"),
    ("notifications", "fanout", None, None, "audit"),
    ("logs", "headers", None, {"level": "error"}, "error_logs"),
)
DEVICE_FILTERS = ("sensors/+/temperature", "home/#", "home/+/status", "alerts/+")


def user_sync_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each active user once as a keyed JSON message, then consume the topic and return the decoded messages."""
    run = Run(spark, "user_sync_publish", output)
    active_users = load(spark, data_dir, "user_profiles").filter(
        F.col("status") == "active"
    )
    users = active_users.select(
        "user_id", "username", "full_name", "email", "age", "tags"
    )
    topic = FileTopic(spark, run.path("user-sync"))
    messages = to_messages(users, "user-sync", F.concat(F.lit("user_"), "user_id"))
    run.report(published=topic.publish_new(messages, ["msg_key"]))
    decoded = decode_payloads(topic.subscribe(), users.schema).select(
        "msg_key", "topic", "payload", "body.*"
    )
    return _append_to_table(run, "consumed", decoded, AVAILABLE_NOW)


def order_stream_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Insert valid order messages into a table and send the rest to a dead-letter topic with the rejection reason.

    Orders are deduplicated by keeping the valid message with the lowest ID. If it arrives late, it replaces the
    stored message, which is then rejected as a duplicate, so the result is independent of batch boundaries.
    Previously seen order IDs are read only when a Bloom filter cannot rule out a duplicate.
    """
    run = Run(spark, "order_stream_load", output)
    messages = stream(spark, data_dir, "broker_messages", pacing).filter(
        F.col("topic") == "orders"
    )
    validated = _validate_orders(
        deduplicate(messages.select("message_id", "payload"), ["message_id"])
    )
    table = run.table("orders").create(STORED_ORDER_SCHEMA)
    orders = MergedTable(table, lambda df: earliest(df, ["order_id"], ["message_id"]))
    dead_letter_topic = FileTopic(spark, run.path("failed-orders"), FAILED_ORDER_SCHEMA)
    seen_orders = MembershipStore(
        spark, run.path("order_ids"), "order_id string, message_id bigint", "order_id"
    )

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        accepted, rejected = _route_orders(batch_df, seen_orders, table.read())
        dead_letter_topic.publish(rejected, batch_id)
        orders.add(accepted, batch_id)
        # Update the seen order IDs last so that a batch retried before this point is routed the same way.
        seen_orders.add(accepted, batch_id)

    run.report(
        processed=run_stream(
            validated, run.path("checkpoint"), write_batch, pacing=pacing
        )
    )
    stored = orders.read().select(
        "message_id",
        F.lit("inserted").alias("outcome"),
        "order_id",
        "total",
        "item_count",
    )
    return union_tables([stored, dead_letter_topic.read()])


def message_stream_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Archive each message once, regardless of payload, and return archive statistics per topic and day."""
    messages = deduplicate(
        stream(spark, data_dir, "broker_messages", pacing), ["message_id"]
    )
    run = Run(spark, "message_stream_archive", output)
    messages_with_date = messages.withColumn("message_date", utc_date("ts"))
    archive = _append_to_table(
        run, "messages", messages_with_date, pacing, partition_by=["message_date"]
    )
    return archive.groupBy("topic", "message_date").agg(
        F.count("*").alias("message_count"),
        F.count(parse_object("payload")).alias("json_count"),
        sum_or_zero(F.octet_length("payload")).alias("payload_bytes"),
        F.min("message_id").alias("first_id"),
        F.max("message_id").alias("last_id"),
    )


def exchange_routing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
    bindings: DataFrame | None = None,
) -> DataFrame:
    """Route messages to one partition per queue using `bindings`. Unroutable messages are kept with a null queue."""
    messages = stream(spark, data_dir, "broker_messages", pacing).filter(
        F.col("exchange_name").isNotNull()
    )
    bindings = (
        from_records(spark, BINDINGS, BINDING_SCHEMA) if bindings is None else bindings
    )
    deliveries = route_messages(deduplicate(messages, ["message_id"]), bindings)
    queues = _append_to_table(
        Run(spark, "exchange_routing", output),
        "queues",
        deliveries,
        pacing,
        ["queue_name"],
    )
    return queues.select("message_id", "queue_name", "exchange_name", "topic")


def topic_filter_subscriptions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
    filters: Sequence[str] = DEVICE_FILTERS,
) -> DataFrame:
    """Deliver device messages to every subscription whose filter matches their topic."""
    messages = stream(spark, data_dir, "broker_messages", pacing).filter(
        F.col("exchange_name").isNull()
    )
    second_level = F.get(F.split("topic", "/"), 1).alias("second_level")
    matches = route_by_topic_filter(messages, filters).select(
        "topic_filter", "message_id", "topic", second_level, "payload"
    )
    deliveries = deduplicate(matches, ["topic_filter", "message_id"])
    return _append_to_table(
        Run(spark, "topic_filter_subscriptions", output),
        "deliveries",
        deliveries,
        pacing,
    )


def retained_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Keep the latest retained message per topic. An empty payload clears the topic and is stored as a tombstone."""
    run = Run(spark, "retained_messages", output)
    retained = stream(spark, data_dir, "broker_messages", pacing).filter("retain")
    messages = retained.select("topic", "message_id", "ts", "payload")
    latest_table = _latest_per_topic_table(
        run.table("retained").create(messages.schema)
    )
    run.report(
        processed=run_stream(
            messages, run.path("checkpoint"), latest_table.merge, pacing=pacing
        )
    )
    return read_retained(spark, run.path())


def read_retained(spark: SparkSession, output: str) -> DataFrame:
    """Read the current messages from the output of `retained_messages`. Safe to call while that job is running."""
    return (
        _latest_per_topic_table(Table(spark, join_path(output, "retained")))
        .read()
        .filter(F.col("payload") != "")
    )


def payload_shape(message: Record) -> Record:
    """Return the scalar value count and nesting depth of a JSON payload. Serves as an example handler."""

    def get_count_and_depth(value: object) -> tuple[int, int]:
        if not isinstance(value, dict | list):
            return 1, 0
        child_stats = [
            get_count_and_depth(child)
            for child in (value.values() if isinstance(value, dict) else value)
        ]
        return sum(count for count, _ in child_stats), 1 + max(
            (depth for _, depth in child_stats), default=0
        )

    value_count, nesting_depth = get_count_and_depth(json.loads(message["payload"]))
    return {"value_count": value_count, "nesting_depth": nesting_depth}


def custom_message_handler(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
    handler: Handler = payload_shape,
    schema: Schema = PAYLOAD_SHAPE_SCHEMA,
) -> DataFrame:
    """Apply a Python handler to each message. Failed messages go to their own partition with the error and payload."""
    messages = deduplicate(
        stream(spark, data_dir, "broker_messages", pacing), ["message_id"]
    )
    has_error = F.col("error").isNotNull()
    results = map_rows(
        messages, handler, schema, keep=["message_id", "topic", "payload"]
    ).withColumns(
        {
            "payload": F.when(has_error, F.col("payload")),
            "outcome": F.when(has_error, "failed").otherwise("handled"),
        }
    )
    return _append_to_table(
        Run(spark, "custom_message_handler", output),
        "results",
        results,
        pacing,
        ["outcome"],
    )


def _latest_per_topic_table(table: Table) -> MergedTable:
    return MergedTable(
        table, lambda messages: latest_per_key(messages, ["topic"], ["message_id"])
    )


def _validate_orders(messages: DataFrame) -> DataFrame:
    rejection_reason = (
        F.when(F.col("body").isNull(), "bad_json")
        .when(~null_as_false(F.col("body.order_id") != ""), "no_order_id")
        .when(F.col("body.total").isNull(), "bad_total")
    )
    return decode_payloads(messages, ORDER_MESSAGE_SCHEMA).select(
        "message_id",
        rejection_reason.alias("fault"),
        "body.order_id",
        "body.total",
        F.coalesce(F.array_size("body.items"), F.lit(0)).alias("item_count"),
        F.col("payload").alias("raw_payload"),
    )


def _route_orders(
    batch_df: DataFrame, seen_orders: MembershipStore, stored: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the messages to insert and the rejected ones with their `outcome`, including superseded stored rows."""
    valid = batch_df.filter(F.col("fault").isNull()).drop("fault")
    existing = (
        seen_orders.find(valid)
        .groupBy("order_id")
        .agg(F.min("message_id").alias("message_id"))
    )
    candidates = with_group_totals(
        union_tables([valid, existing]), ["order_id"], winner=F.min("message_id")
    )
    is_new = F.col("raw_payload").isNotNull()
    is_duplicate = F.col("message_id") != F.col("winner")
    candidates, metrics = materialize_with_metrics(
        candidates, displaced=F.count_if(is_duplicate & ~is_new)
    )
    duplicates = candidates.filter(is_duplicate & is_new).select(*stored.columns)
    if metrics["displaced"]:
        duplicates = duplicates.union(
            semi_join(stored, candidates.filter(is_duplicate & ~is_new), ["message_id"])
        )
    rejected = union_tables(
        [
            batch_df.dropna(subset="fault"),
            duplicates.withColumn("fault", F.lit("duplicate")),
        ]
    )
    return candidates.filter(~is_duplicate & is_new).drop(
        "winner"
    ), rejected.withColumnRenamed("fault", "outcome")


def _append_to_table(
    run: Run, name: str, df: DataFrame, pacing: Pacing, partition_by: Sequence[str] = ()
) -> DataFrame:
    table = run.table(name, partition_by=partition_by).create(df.schema)
    run.report(
        processed=run_stream(df, run.path("checkpoint"), table.append, pacing=pacing)
    )
    return table.read()
