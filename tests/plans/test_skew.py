"""Tests for joins and per-key row selection on skewed data."""

from pyspark.sql import functions as F

from polyloom.plans.skew import (
    join_lookup,
    explode_range,
    latest_per_key,
    tiled_join,
    top_n_per_key,
    with_group_totals,
)
from polyloom.session import session_settings
from tests.support.compare import assert_same_rows
from tests.support.plans import get_query_plan

SKEW_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": 32,
}


def test_group_totals_use_aqe_skew_join_for_hot_key(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS value"
    )
    with session_settings(spark, SKEW_JOIN_CONFIG):
        totals = with_group_totals(df, ["key"], size=F.count("*"))
        assert totals.toArrow().num_rows == 90_000
        assert "skew=true" in get_query_plan(totals)


def test_join_lookup_is_null_safe(frame):
    joined_df = join_lookup(
        frame("key int", (None,), (1,)),
        frame("key int, name string", (None, "none")),
        ["key"],
    )
    assert_same_rows(joined_df, [(None, "none"), (1, None)])


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    plan = get_query_plan(
        top_n_per_key(
            spark.range(100).withColumn("key", F.col("id") % 3), ["key"], ["id"], 2
        )
    )
    assert plan.index("Exchange") < plan.index("Partial")


def test_latest_per_key_preserves_nulls_in_latest_row(frame):
    df = frame(
        "key int, seq int, value string",
        (1, 1, "old"),
        (1, 2, None),
        (1, None, "oldest"),
    )
    assert_same_rows(
        latest_per_key(df, ["key"], ["seq"], versions=F.count("*")), [(1, 2, None, 3)]
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(120).selectExpr("nullif(least(id, 2), 0) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = tiled_join(left_df, right_df, "key", tile_rows=10)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 118 * 118 / 3
    )


def test_explode_range_expands_long_ranges_and_skips_empty_ranges(frame):
    ranges = frame("first long, last long", (-3, 9000), (5, 4), (None, 1))
    assert_same_rows(
        explode_range(ranges, "first", "last", "n").select("n"),
        [(n,) for n in range(-3, 9001)],
    )
