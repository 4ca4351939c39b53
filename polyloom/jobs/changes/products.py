"""Jobs that apply and publish changes to the product table."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.functions.nested import contains
from polyloom.functions.temporal import utc_date
from polyloom.jobs.run import Run
from polyloom.jobs.shop import load, stream
from polyloom.operators.changes import (
    bulk_write,
    change_feed,
    delete_where,
    reserve_stock,
    snapshot_changes,
    upsert,
)
from polyloom.operators.documents import patch
from polyloom.operators.keyed_views import KeyedView
from polyloom.operators.relational import union_tables, anti_join
from polyloom.operators.rollups import MergedTable
from polyloom.plans.skew import earliest, latest_per_key
from polyloom.plans.workspace import materialize
from polyloom.session import parallelism
from polyloom.sources.table import BatchId
from polyloom.streaming.runner import AVAILABLE_NOW, Pacing, run_in_batches, run_stream
from polyloom.streaming.topics import UpsertTopic, RetractionTopic
from polyloom.streaming.views import IncrementalAggregates, to_weighted_rows

VALUE_COLUMNS = ["product_name", "category", "price", "stock"]
FULL_ROW_OPS = ("insert", "replace", "delete")


def product_bulk_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply logged inserts, updates, replacements and deletes in order to create a new product table snapshot."""
    run = Run(spark, "product_bulk_write", output)
    products = load(spark, data_dir, "products").select("product_id", *VALUE_COLUMNS)
    snapshot = run.export("products")
    snapshot.replace(products)
    writes = load(spark, data_dir, "product_writes")
    result = bulk_write(
        snapshot.read(products.schema),
        writes,
        "product_id",
        [*VALUE_COLUMNS, "reviews_count"],
    )
    snapshot.replace(result.snapshot)
    run.report(**result.counts, old_snapshot=snapshot.replaced_path)
    return snapshot.read(result.snapshot.schema)


def product_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert a stream of full-row writes, which may arrive out of order, into the product table.

    Deletes are retained as tombstones, so a late-arriving older write cannot restore a deleted product.
    """
    run = Run(spark, "product_upsert_stream", output)
    writes = _select_full_row_writes(
        stream(spark, data_dir, "product_writes", trigger)
    ).drop("ts")
    table = run.table("products").create(writes.schema)
    merged_table = MergedTable(
        table, lambda df: latest_per_key(df, ["product_id"], ["seq"])
    )
    merged_table.add(_load_initial_snapshot(spark, data_dir), BatchId("first snapshot"))
    run.report(
        processed=run_stream(
            writes, run.path("checkpoint"), merged_table.merge, pacing=trigger
        )
    )
    return (
        merged_table.read()
        .filter("present")
        .select("product_id", *VALUE_COLUMNS, F.col("seq").alias("last_seq"))
    )


def stocked_products_by_category(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = 2,
    compact_after: int = 32,
) -> DataFrame:
    """Incrementally maintain a materialized view of in-stock products, keyed by category, from the write stream.

    Subsequent runs read only new files. The view is compacted once it exceeds `compact_after` batches.
    """
    run = Run(spark, "stocked_products_by_category", output)
    columns = ["product_id", *VALUE_COLUMNS, "seq"]
    writes = _select_full_row_writes(stream(spark, data_dir, "product_writes"))
    name = run.catalog_name("by_category")
    path = run.path("by_category")
    schema = writes.select(*columns).schema
    view = KeyedView(
        spark,
        name,
        path,
        schema,
        "category",
        "product_id",
        "seq",
        where=F.col("stock") > 0,
    )
    if not view.places.batch_count:
        view.apply(
            _load_initial_snapshot(spark, data_dir).withColumn("seq", F.lit(None)),
            BatchId("first snapshot"),
        )
    run.report(
        processed=run_in_batches(
            writes, run.path("checkpoint"), view.apply, "seq", batches
        )
    )
    if view.places.batch_count > compact_after:
        run.report(retired_copy=view.compact())
    return view.read().withColumnRenamed("seq", "last_seq")


def product_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the differences between consecutive daily product snapshots as a change feed for streaming consumers.

    If later writes modify or revert a day's published changes, a correction is appended.
    """
    run = Run(spark, "product_change_feed", output)
    changes = change_feed(
        _build_daily_states(spark, data_dir),
        ["product_id"],
        "change_date",
        VALUE_COLUMNS,
        "present",
    )
    feed = UpsertTopic(
        spark,
        run.path("product-changes"),
        changes.schema,
        ["change_date", "product_id"],
    )
    run.report(published=feed.revise(changes))
    return feed.read()


def category_totals_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Publish daily product changes with old and new values, and consume them to maintain stock totals per category.

    Totals are seeded from the initial snapshot, then updated only from the feed, including corrections to earlier days.
    """
    run = Run(spark, "category_totals_stream", output)
    value_cols = ["category", "price", "stock"]
    changes = snapshot_changes(
        _build_daily_states(spark, data_dir),
        ["product_id"],
        "change_date",
        value_cols,
        "present",
    )
    feed = RetractionTopic(spark, run.path("product-changes"), changes.schema)
    run.report(published=feed.revise(changes, ["product_id"]))

    def build_deltas(
        products: DataFrame, weight: Column, entered: Column, exited: Column
    ) -> DataFrame:
        stock_metrics = alias_columns(
            total_stock=F.col("stock").cast("long"),
            stock_value=F.col("price") * F.col("stock"),
        )
        transitions = alias_columns(
            entered_count=entered.cast("int"), left_count=exited.cast("int")
        )
        return products.select(
            "category",
            weight.alias("weight"),
            F.col("price").alias("max_price"),
            *stock_metrics,
            *transitions,
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        old = F.col("old")
        new = F.col("new")
        is_new = F.col("is_new")
        category_changed = (
            old.isNull() | new.isNull() | ~old["category"].eqNullSafe(new["category"])
        )
        # The retracted row has a negative weight, so use -1 to make its weighted exit count +1.
        exited = -(category_changed & ~is_new).cast("int")
        totals.apply(
            build_deltas(
                to_weighted_rows(batch_df).select("*", "row.*"),
                F.col("weight"),
                category_changed & is_new,
                exited,
            ),
            batch_id,
        )

    initial_deltas = build_deltas(
        _load_initial_snapshot(spark, data_dir), F.lit(1), F.lit(0), F.lit(0)
    )
    stock_cols = ["total_stock", "stock_value"]
    transition_cols = ["entered_count", "left_count"]
    totals = IncrementalAggregates(
        run.path("categories"),
        initial_deltas,
        ["category"],
        [*stock_cols, *transition_cols],
        "max_price",
    )
    totals.apply(initial_deltas, BatchId("first snapshot", -1))
    trigger = Pacing(files_per_batch=math.ceil(parallelism(spark) / batches))
    run.report(
        processed=run_stream(
            feed.log.subscribe(trigger), run.path("checkpoint"), process_batch
        )
    )

    seen_categories = (
        totals.read()
        .withColumnRenamed("row_count", "product_count")
        .filter("product_count + left_count > 0")
    )
    return seen_categories.select(
        "category", "product_count", *stock_cols, "max_price", *transition_cols
    )


def product_update_delete_by_query(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    price_factor: str = "1.10",
) -> DataFrame:
    """Multiply all prices by `price_factor`, then delete sold-out products and those with a delete in the write log."""
    run = Run(spark, "product_update_delete_by_query", output)
    products = load(spark, data_dir, "products")
    is_sold_out = F.col("stock") == 0
    repriced = products.withColumn(
        "price", (F.col("price") * Decimal(price_factor)).cast("decimal(12,2)")
    )
    deletes = load(spark, data_dir, "product_writes").filter(F.col("op") == "delete")
    table = run.export("products")
    remaining_count = table.replace(
        anti_join(delete_where(repriced, is_sold_out), deletes, ["product_id"])
    )
    total_count, priced_count, sold_out_count = products.agg(
        F.count("*"), F.count("price"), F.count_if(is_sold_out)
    ).first()
    run.report(
        updated=priced_count,
        deleted_sold_out=sold_out_count,
        deleted_by_id=total_count - sold_out_count - remaining_count,
    )
    return table.read().select("product_id", *VALUE_COLUMNS)


def product_patch_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Patch each product with the latest non-null update to each field. Nulls never overwrite existing values."""
    updates = load(spark, data_dir, "product_writes").filter(F.col("op") == "update")
    is_set_by_field = {
        name: contains("set_fields", name) & F.col(name).isNotNull()
        for name in VALUE_COLUMNS
    }
    latest_values = (
        F.max_by(name, F.when(is_set, F.col("seq"))).alias(name)
        for name, is_set in is_set_by_field.items()
    )
    patched = patch(
        load(spark, data_dir, "products"),
        updates.groupBy("product_id").agg(*latest_values),
        ["product_id"],
    )
    return (
        Run(spark, "product_patch_merge", output)
        .save("products", patched)
        .select("product_id", *VALUE_COLUMNS)
    )


def product_insert_if_absent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the earliest insert for each product missing from the table, leaving existing products unchanged."""
    inserts = load(spark, data_dir, "product_writes").filter(F.col("op") == "insert")
    first_inserts = earliest(
        inserts.select("product_id", *VALUE_COLUMNS, "seq"), ["product_id"], ["seq"]
    ).drop("seq")
    merged = upsert(
        load(spark, data_dir, "products"), first_inserts, ["product_id"], update=[]
    )
    stored = Run(spark, "product_insert_if_absent", output).save("products", merged)
    return stored.select(
        "product_id", *VALUE_COLUMNS, F.col("applied").alias("inserted")
    )


def order_stock_reservation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reserve stock for pending orders chronologically, and save the product table with the remaining stock."""
    products = load(spark, data_dir, "products")
    pending_orders = load(spark, data_dir, "shop_orders").filter(
        F.col("status") == "pending"
    )
    requests = pending_orders.select("order_id", "order_time", "product_id", "quantity")
    outcomes = materialize(
        reserve_stock(requests, products, "product_id", ["order_time", "order_id"])
    )
    remaining_stock = (
        outcomes.filter(F.col("outcome") == "reserved")
        .groupBy("product_id")
        .agg(F.min("stock_after").alias("stock"))
    )
    updated_products = upsert(
        products, remaining_stock, ["product_id"], insert=False
    ).drop("applied")
    Run(spark, "order_stock_reservation", output).save("products", updated_products)
    return outcomes.drop("order_time")


def _build_daily_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full-row write per product and `change_date`, plus the initial snapshot with a null date."""
    writes = _select_full_row_writes(
        load(spark, data_dir, "product_writes")
    ).withColumn("change_date", utc_date("ts"))
    daily_states = latest_per_key(
        writes.drop("ts"), ["change_date", "product_id"], ["seq"]
    )
    return union_tables([daily_states, _load_initial_snapshot(spark, data_dir)])


def _load_initial_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "products").select(
        "product_id", *VALUE_COLUMNS, F.lit(True).alias("present")
    )


def _select_full_row_writes(writes: DataFrame) -> DataFrame:
    full_row_writes = writes.filter(F.col("op").isin(*FULL_ROW_OPS))
    return full_row_writes.select(
        "product_id",
        *VALUE_COLUMNS,
        (F.col("op") != "delete").alias("present"),
        "seq",
        "ts",
    )
