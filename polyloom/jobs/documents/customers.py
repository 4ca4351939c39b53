"""Queries and updates on customer documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import evaluate_once, null_as_false
from polyloom.functions.nested import (
    add_to_set,
    contains_any,
    map_put,
    map_remove,
    remove_all,
    sorted_entries,
)
from polyloom.functions.numeric import sum_or_zero
from polyloom.functions.variants import (
    get_number,
    get_string,
    has_field,
    json_type,
    parse_object,
)
from polyloom.jobs.files.spreadsheets import CUSTOMER_SCHEMA
from polyloom.jobs.run import Run
from polyloom.jobs.shop import bucket, load
from polyloom.operators.directory import resolve_group_members, in_scope, scope_counts
from polyloom.operators.documents import top_items_by_tags, update_many, bulk_upsert
from polyloom.operators.relational import enrich, nest_children
from polyloom.plans.workspace import materialize, materialize_with_metrics
from polyloom.sources.blobs import get_valid_records, read_csv_records


def document_find(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers aged 25 to 40 who are tagged python or gaming and are neither suspended nor on the free tier."""
    in_audience = F.col("age").between(25, 40) & contains_any(
        "tags", ["python", "gaming"]
    )
    users = load(spark, data_dir, "user_profiles").filter(
        in_audience & ~null_as_false(F.col("status") == "suspended")
    )
    extra = evaluate_once(parse_object("extra"))
    parsed = users.select(
        "user_id", "username", "address.city", "tags", "extra"
    ).withColumn("extra", extra)
    return parsed.filter(
        ~null_as_false(get_string("extra", "$.profile.tier") == "free")
    ).select(
        "user_id",
        "username",
        "city",
        F.array_size("tags").alias("tag_count"),
        has_field("extra", "$.phone").alias("has_phone"),
        json_type("extra", "$.credits").alias("credits_type"),
        get_number("extra", "$.credits").alias("credits"),
    )


def document_update_many(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mark inactive customers as dormant: increment their ticket count, clear their street, retag and unsubscribe them."""
    run = Run(spark, "document_update_many", output)
    field_updates = {
        "support_tickets": F.coalesce("support_tickets", F.lit(0)) + 1,
        "address.street": F.lit(None).cast("string"),
        "tags": add_to_set(remove_all("tags", "sale"), "dormant"),
        "prefs": map_put(map_remove("prefs", "legacy"), "newsletter", "no"),
    }
    updated = update_many(
        load(spark, data_dir, "user_profiles"),
        F.col("status") == "inactive",
        field_updates,
    )
    updated, counts = materialize_with_metrics(
        updated, matched=F.count_if("matched"), modified=F.count_if("modified")
    )
    run.report(**counts)
    run.save("user_profiles", updated.drop("matched", "modified"))
    preferences = sorted_entries("prefs").alias("pref_entries")
    return updated.select(
        "user_id",
        "matched",
        "support_tickets",
        "address.street",
        "address.city",
        "tags",
        preferences,
    )


def customer_update_one(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each customer CSV record by email: set age and country on one matching customer, or insert a new one."""
    run = Run(spark, "customer_update_one", output)
    order_by = ["version_id", "record_no"]
    fields = ["age", "country"]
    records = read_csv_records(
        bucket(spark, data_dir, "raw-customers"),
        CUSTOMER_SCHEMA,
        ["version_id"],
        numbered=True,
    )
    updates = materialize(
        get_valid_records(records)
        .select("email", *order_by, *fields)
        .dropna(subset="email")
    )
    updated, counts = materialize_with_metrics(
        bulk_upsert(
            load(spark, data_dir, "user_profiles"),
            "user_id",
            updates,
            "email",
            order_by,
            fields,
        ),
        matched=sum_or_zero("matched_count"),
        modified=sum_or_zero("modified_count"),
        upserted=F.count_if("upserted"),
    )
    run.report(**counts)
    run.save(
        "user_profiles", updated.drop("upserted", "matched_count", "modified_count")
    )
    return updated.select(
        "user_id", "email", "username", *fields, "matched_count", "modified_count"
    )


def user_interest_feed(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """For each customer, return the newest products tagged with any of their interests."""
    output_cols = ["product_id", "product_name", "created_at"]
    products = load(spark, data_dir, "products").select(*output_cols, "tags")
    newest_first = [F.desc_nulls_last("created_at"), F.asc("product_id")]
    feed = top_items_by_tags(
        load(spark, data_dir, "user_profiles"),
        "user_id",
        products,
        "tags",
        newest_first,
        limit,
    )
    return feed.select(
        "user_id", F.col("rank").alias("feed_position"), *output_cols, "shared_tags"
    )


def user_orders_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every customer as a JSON document that lists their pending orders, oldest first."""
    pending_orders = load(spark, data_dir, "shop_orders").filter(
        F.col("status") == "pending"
    )
    enriched_orders = enrich(
        pending_orders,
        load(spark, data_dir, "products").select("product_id", "product_name"),
        ["product_id"],
    )
    users = load(spark, data_dir, "user_profiles").select("user_id", "username")
    fields = ["order_id", "product_name", "quantity", "total"]
    nested = nest_children(
        users,
        enriched_orders,
        ["user_id"],
        "pending_orders",
        fields,
        order=["order_time", "order_id"],
    )
    documents = nested.select(
        *users.columns,
        F.array_size("pending_orders").alias("order_count"),
        "pending_orders",
    )
    return Run(spark, "user_orders_lookup", output).save("customers", documents, "json")


def directory_scope_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries in the base, one-level and subtree search scopes of each customer directory node."""
    return scope_counts(load(spark, data_dir, "user_profiles"), "dn")


def directory_search(
    spark: SparkSession,
    data_dir: str,
    base: str = "ou=Sales,ou=people,dc=example,dc=test",
    scope: str = "subtree",
) -> DataFrame:
    """Return the customers within the given directory search scope of the `base` DN."""
    return (
        load(spark, data_dir, "user_profiles")
        .filter(in_scope("dn", base, scope))
        .select("user_id", "username", "dn")
    )


def directory_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each group's members with their directory entries, including empty groups and unmatched member names."""
    groups = load(spark, data_dir, "directory_groups").select(
        "group_id", "group_name", "members"
    )
    accounts = load(spark, data_dir, "user_profiles").select(
        "username", "user_id", F.col("dn").alias("member_dn")
    )
    members = resolve_group_members(groups, "members", accounts, "username", "user_id")
    return members.select(
        "group_id", "group_name", "member_name", "user_id", "member_dn", "member_count"
    )
