"""Tests for tables bucketed by key: appends, lookups and shuffle-free joins."""

import pytest
from pyspark.sql import functions as F

from polyloom.jobs.analytics.products import product_view_conversion
from polyloom.session import session_settings
from polyloom.sources.keyed import KeyedTable, apply_per_key
from polyloom.sources.table import BatchId
from tests.support.compare import assert_same_rows
from tests.support.plans import get_query_plan, count_shuffles

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def table(spark, tmp_path):
    def open_table(name, **options):
        return KeyedTable(
            spark,
            f"keyed_{name}",
            str(tmp_path / name),
            f"key long, {name} long",
            "key",
            **options,
        )

    return open_table


def test_append_is_idempotent_and_keeps_existing_files_after_catalog_drop(
    spark, frame, table, tmp_path
):
    original = table("item", buckets=4).append(
        frame("item int, key int", (10, 1), (20, 2), (30, None)), BatchId("a/b", 0)
    )
    original_files = set(tmp_path.rglob("*.parquet"))
    original.append(frame("item int, key int", (99, 9)), BatchId("a/b", 0))
    spark.sql("DROP TABLE keyed_item")
    reopened = table("item", buckets=7).append(
        frame("item int, key int", (11, 1)), BatchId("a/b", 1)
    )
    reopened.append(frame("item int, key int"), BatchId("empty"))
    assert reopened.buckets == 4 and original_files < set(tmp_path.rglob("*.parquet"))
    assert_same_rows(reopened.read(), [(1, 10), (1, 11), (2, 20)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "item")).select("key", "item"),
        reopened.read(),
    )
    assert_same_rows(reopened.lookup(1), [(1, 10), (1, 11)])
    assert (
        len(reopened.lookup(1).inputFiles())
        == 2
        < len(list(tmp_path.rglob("*.parquet")))
    )


def test_bucketed_join_avoids_shuffle_and_isolates_hot_keys(
    spark, table, everything_is_hot
):
    clicks = spark.range(3000).selectExpr(
        "IF(id < 1500 AND id % 2 = 0, 7, id % 100) AS key", "id AS click"
    )
    orders = spark.range(200).selectExpr("id % 150 AS key", "id AS bought")
    clicks_table = table("click")
    orders_table = table("bought").append(orders)
    for batch_number, predicate in enumerate(["click < 1500", "click >= 1500"]):
        clicks_table.append(clicks.filter(predicate), BatchId("half", batch_number))

    def join_and_sum(left_df, right_df):
        return (
            left_df.join(right_df, "key")
            .groupBy("key")
            .agg(F.sum(F.col("click") + F.col("bought")).alias("total"))
        )

    with session_settings(spark, NO_BROADCAST_CONFIG):
        assert (
            count_shuffles(
                join_and_sum(spark.table("keyed_click"), spark.table("keyed_bought"))
            )
            == 0
        )
        assert_same_rows(
            apply_per_key(join_and_sum, clicks_table, orders_table),
            join_and_sum(clicks, orders),
        )
    other_keys_df = clicks_table.without(7)
    hot_key_df = clicks_table.lookup(7)
    assert clicks_table.heavy_keys() == {"7"} and (
        other_keys_df.count(),
        hot_key_df.count(),
    ) == (2220, 780)


def test_conversion_report_shuffles_only_product_table(spark, sample_shop):
    with session_settings(spark, NO_BROADCAST_CONFIG):
        report = product_view_conversion(spark, sample_shop)
        assert (
            count_shuffles(report) == 1
            and get_query_plan(report).count("Bucketed: true") == 2
        )
