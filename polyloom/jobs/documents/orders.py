"""Queries on the nested item arrays of order documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.nested import any_element, contains_all, has_size
from polyloom.jobs.shop import load, deduplicate_deliveries
from polyloom.operators.documents import drop_fields, keep_fields
from polyloom.plans.workspace import materialize
from polyloom.streaming.topics import decode_payloads

ORDER_SCHEMA = """
    order_id string, customer struct<name string, email string>, shipping_address struct<city string, country string>,
    items array<struct<product string, quantity int, price double>>"""


def order_document_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with multiple units of an expensive item, exactly three items, or both best sellers; omit private fields."""
    messages = load(spark, data_dir, "broker_messages").filter(
        F.col("topic") == "orders"
    )
    decoded = decode_payloads(
        deduplicate_deliveries(messages, "message_id", "payload"), ORDER_SCHEMA
    )
    orders = materialize(decoded.dropna(subset="body").select("message_id", "body.*"))

    products = orders.select(
        F.explode(F.array_distinct("items.product")).alias("product")
    ).dropna()
    best_sellers = (
        products.groupBy("product").count().orderBy(F.desc("count"), "product").take(2)
    )
    predicates = {
        "same_item": any_element(
            "items", lambda item: (item["quantity"] >= 2) & (item["price"] > 100)
        ),
        "three_items": has_size("items", 3),
        "all_products": contains_all(
            "items.product", (row.product for row in best_sellers)
        )
        & (len(best_sellers) == 2),
    }
    matched_searches = F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in predicates.items()))
    )
    hits = drop_fields(
        orders.withColumn("search_name", F.explode(matched_searches)), "items.price"
    )
    return keep_fields(
        hits,
        "search_name",
        "message_id",
        "order_id",
        "customer.name",
        "shipping_address.country",
        "items",
    )
