"""Ingestion jobs for external feeds: recorded API pages, exported JSON documents and XML inventories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.numeric import sum_money, sum_money_or_zero, sum_or_zero
from polyloom.functions.temporal import TimestampLike, moment
from polyloom.functions.text import utf8_text
from polyloom.functions.variants import conform_to_schema
from polyloom.functions.xml import (
    XPathExtraction,
    extract_xml,
    xml_count,
    xml_text,
    xml_texts,
)
from polyloom.jobs.run import Run
from polyloom.jobs.shop import bucket, load
from polyloom.operators.changes import upsert_records
from polyloom.operators.documents import unwind
from polyloom.operators.relational import diff, enrich, semi_join
from polyloom.plans.skew import latest_per_key
from polyloom.plans.workspace import materialize, materialize_with_metrics
from polyloom.sources.blobs import (
    get_valid_records,
    read_json_documents,
    get_rejected_records,
    rejection_counts,
    read_xml_records,
)
from polyloom.sources.rest import extract_paged_records, parse_response_bodies
from polyloom.sources.workbooks import write_workbooks

API_USER_SCHEMA = "id bigint, username string, status string"
API_PRODUCT_SCHEMA = "id bigint, name string, category string"
ORDER_DOCUMENT_SCHEMA = """
    order_id string, customer struct<name string, email string>,
    items array<struct<product string, quantity bigint, price decimal(10,2)>>, total decimal(10,2), status string,
    order_date timestamp, shipping_address struct<city string, country string>"""
INVENTORY_SCHEMA = (
    "sku string, product string, category string, unit_price decimal(10,2), stock int"
)
FEED_PATHS = {
    "item_count": xml_count("/*/item"),
    "first_product": xml_text("/*/item[1]/product[1]"),
    "low_stock_skus": xml_texts("/*/item[stock[1] < 10]/@sku"),
    "eur_item_count": xml_count(
        "/*/item[normalize-space(pricing[1]/unit_price[1]/@currency) = 'EUR']"
    ),
}

_RECORDED_PAGE_PATTERN = r"(?s)\A(.+)/([1-9][0-9]{0,8})\.json\z"


def api_active_users_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest active users from the recorded pages of each user endpoint, flagging endpoints that failed."""
    run = Run(spark, "api_active_users_ingest", output)
    responses = bucket(spark, data_dir, "api-users").filter(
        F.col("object_key").rlike(_RECORDED_PAGE_PATTERN)
    )
    pages = latest_per_key(
        responses.select("object_key", "version_id", "content"),
        ["object_key"],
        ["version_id"],
    ).select(
        F.regexp_extract("object_key", _RECORDED_PAGE_PATTERN, 1).alias("endpoint"),
        F.regexp_extract("object_key", _RECORDED_PAGE_PATTERN, 2)
        .try_cast("int")
        .alias("page"),
        utf8_text("content").alias("body"),
    )
    records, endpoint_status = extract_paged_records(pages)
    run.save(
        "failed_endpoints",
        endpoint_status.filter(~F.col("complete")).select("endpoint", "last_page"),
        "json",
    )
    users = records.withColumn(
        "user", conform_to_schema("record", API_USER_SCHEMA)
    ).filter(F.col("user.status") == "active")
    active_users = users.select(
        "endpoint", "page", "record_no", "user.id", "user.username", "complete"
    )
    return run.save(
        "active_users", active_users.withColumnRenamed("id", "user_id"), "json"
    )


def multi_source_category_revenue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: TimestampLike = "2025-01-02",
) -> DataFrame:
    """Report revenue per category from the orders table, the customer documents and the product API."""
    run = Run(spark, "multi_source_category_revenue", output)
    with run.step("extract"):
        orders = load(spark, data_dir, "shop_orders").filter(
            F.col("order_time") >= moment(since)
        )
        customers = load(spark, data_dir, "user_profiles")
        products = materialize(
            bucket(spark, data_dir, "api-products").transform(products_in_pages)
        )
    with run.step("transform"):
        report = materialize(orders.transform(revenue_by_category, customers, products))
    with run.step("load"):
        write_workbooks(
            report, run.new_folder("reports"), [F.desc("revenue"), "category"]
        )
    return report


def catalog_api_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that differ between the API and the product table, or exist in only one of them."""
    api_products = products_in_pages(bucket(spark, data_dir, "api-products"))
    changes = diff(
        load(spark, data_dir, "products").select(*api_products.columns),
        api_products,
        ["product_id"],
    )
    flattened = changes.select("product_id", "change_type", "old.*", "new.*")
    return flattened.toDF(
        "product_id",
        "change_type",
        "table_name",
        "table_category",
        "api_name",
        "api_category",
    )


def products_in_pages(pages: DataFrame) -> DataFrame:
    """Extract `product_id`, `product_name` and `category` from API pages, keeping the latest entry per product."""
    parsed = parse_response_bodies(
        pages.select("version_id", utf8_text("content").alias("body"))
    )
    entries = parsed.select("version_id", F.posexplode("items").alias("place", "entry"))
    typed_entries = entries.withColumn(
        "entry", conform_to_schema("entry", API_PRODUCT_SCHEMA)
    )
    valid_entries = typed_entries.select("entry.*", "version_id", "place").dropna(
        subset="id"
    )
    latest_entries = latest_per_key(valid_entries, ["id"], ["version_id", "place"])
    return latest_entries.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category"
    )


def revenue_by_category(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute order count, customer count and revenue per category for orders with a matching customer and product."""
    matched_orders = enrich(
        semi_join(orders, customers, ["user_id"]), products, ["product_id"], "inner"
    )
    return matched_orders.groupBy("category").agg(
        F.count("*").alias("order_count"),
        F.count_distinct("user_id").alias("customer_count"),
        sum_money(F.col("price") * F.col("quantity")).alias("revenue"),
    )


def json_order_import_unwind(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import JSON order exports and aggregate line items per product, excluding cancelled orders from the totals."""
    run = Run(spark, "json_order_import_unwind", output)
    documents = read_json_documents(
        bucket(spark, data_dir, "order-exports"),
        ORDER_DOCUMENT_SCHEMA,
        keep=["object_key"],
    )
    documents, counts = materialize_with_metrics(documents, **rejection_counts())
    run.report(**counts)
    run.save("rejects", get_rejected_records(documents, "object_key"))
    orders = run.save("orders", get_valid_records(documents))
    line_items = unwind(
        orders.filter(~F.col("status").eqNullSafe("cancelled")), "items"
    ).select("items.*")
    return line_items.groupBy("product").agg(
        F.count("*").alias("line_count"),
        sum_or_zero("quantity").alias("total_qty"),
        sum_money_or_zero(F.col("quantity") * F.col("price")).alias("revenue"),
    )


def xml_inventory_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert XML inventory feeds in version order, inserting new SKUs and updating only `stock` for existing ones."""
    run = Run(spark, "xml_inventory_upsert", output)
    field_paths = {"sku": "@sku", "unit_price": "pricing/unit_price"}
    feeds = bucket(spark, data_dir, "inventory-feeds")
    items = materialize(
        read_xml_records(
            feeds,
            "item",
            INVENTORY_SCHEMA,
            field_paths,
            keep=["version_id", "object_key"],
        )
    )
    run.save("rejects", get_rejected_records(items, "version_id", "object_key"))
    records = get_valid_records(items).drop("object_key").dropna(subset="sku")
    return run.save(
        "inventory",
        upsert_records(records, ["sku"], ["version_id", "record_no"], update=["stock"]),
    )


def xml_feed_extract(
    spark: SparkSession,
    data_dir: str,
    paths: Mapping[str, XPathExtraction] = FEED_PATHS,
) -> DataFrame:
    """Extract values from each inventory feed by XPath, reporting the parse error for malformed feeds."""
    feeds = (
        bucket(spark, data_dir, "inventory-feeds")
        .select("version_id", "object_key", "content")
        .dropna()
    )
    return extract_xml(feeds, "content", paths)
