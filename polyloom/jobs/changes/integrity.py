"""Deduplication by key and constraint validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.jobs.run import Run
from polyloom.jobs.shop import load, deduplicate_deliveries
from polyloom.operators import constraints
from polyloom.operators.changes import collapse_signed
from polyloom.plans.skew import earliest


def cart_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items remaining in each cart after netting additions against removals."""
    events = load(spark, data_dir, "web_events").filter(
        F.col("event_type").isin("add_to_cart", "remove_from_cart")
    )
    key_cols = ["user_id", "page_url"]
    sign = F.when(F.col("event_type") == "add_to_cart", 1).otherwise(-1)
    cart_changes = deduplicate_deliveries(
        events.dropna(subset=key_cols),
        "event_id",
        *key_cols,
        "event_time",
        sign.alias("sign"),
    )
    return collapse_signed(
        cart_changes, key_cols, F.col("sign"), ["event_time", "event_id"]
    ).select(
        *key_cols,
        F.col("balance").alias("quantity"),
        F.col("event_id").alias("last_event_id"),
        F.col("event_time").alias("last_added_at"),
    )


def users_by_email(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the customer with the lowest ID for each email in a table keyed by email for lookups and joins."""
    users = load(spark, data_dir, "user_profiles").filter(F.col("email").isNotNull())
    profiles = users.select(
        "email", "user_id", "username", "full_name", "age", "created_at"
    )
    deduplicated = earliest(profiles, ["email"], ["user_id"], user_count=F.count("*"))
    return (
        Run(spark, "users_by_email", output)
        .save_keyed("users_by_email", deduplicated, "email", skewed=False)
        .read()
    )


def constraint_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store all not-null, unique and foreign key constraint violations in users, products and orders."""
    run = Run(spark, "constraint_violations", output)
    users, products, orders = (
        load(spark, data_dir, name)
        for name in ("user_profiles", "products", "shop_orders")
    )
    rules = {
        "email_not_null": constraints.find_null_violations(users, "user_id", "email"),
        "email_unique": constraints.unique(users, "user_id", "email"),
        "product_name_unique": constraints.unique(
            products, "product_id", "product_name"
        ),
        "order_user_exists": constraints.find_foreign_key_violations(
            orders, "order_id", "user_id", users
        ),
        "order_product_exists": constraints.find_foreign_key_violations(
            orders, "order_id", "product_id", products
        ),
    }
    violations = run.save("violations", constraints.violations(rules))
    run.report(
        violations_per_rule=dict.fromkeys(rules, 0)
        | dict(violations.groupBy("rule_name").count().collect())
    )
    return violations
