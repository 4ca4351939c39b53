"""Tests that hub candidate pruning matches the top-k of the full matrix product while scoring far fewer pairs."""

import random

import pytest
from pyspark.sql import functions as F

from polyloom.plans import products
from polyloom.plans.products import candidate_scores
from polyloom.plans.skew import top_n_per_key
from tests.support.compare import assert_same_rows
from tests.support.plans import get_max_partition_size


@pytest.mark.usefixtures("everything_is_hot")
@pytest.mark.parametrize("boosts", [{}, {"b": 3, "c": 7}])
def test_top_k_candidates_match_full_product(frame, boosts):
    rng = random.Random(5)
    fanout = {"a": 600, "b": 400, "c": 300} | {f"light {i}": 2 for i in range(200)}
    entries = [
        (via, dst, rng.randint(1, 3))
        for via, size in fanout.items()
        for dst in rng.sample(range(900), size)
    ]
    entries = [(via, dst, value * boosts.get(via, 1)) for via, dst, value in entries]
    weight_rows = [
        (src, via, rng.randint(1, 2))
        for src in range(150)
        for via in [
            *rng.sample("abc", rng.randint(0, 3)),
            *rng.sample(list(fanout)[3:], 2),
        ]
    ]
    weights = frame("src int, via string, weight int", *weight_rows)
    lists = frame("via string, dst int, value int", *entries)
    exact = (
        weights.join(lists, "via")
        .groupBy("src", "dst")
        .agg(F.sum(F.col("weight") * F.col("value")).alias("score"))
    )

    candidates = candidate_scores(
        weights, lists, weights.select("src", F.lit(3).alias("depth")).distinct()
    )
    assert_same_rows(
        *(
            top_n_per_key(scores, ["src"], [F.desc("score"), "dst"], 3)
            for scores in (candidates, exact)
        )
    )
    assert candidates.count() < exact.count() / 10


@pytest.mark.usefixtures("everything_is_hot")
def test_source_depth_can_exceed_map_side_limit(spark):
    weights = spark.range(3).selectExpr("id AS src", "0 AS via", "1 AS weight")
    lists = spark.range(3000).selectExpr("0 AS via", "id AS dst", "id + 1 AS value")
    candidates = candidate_scores(
        weights, lists, weights.selectExpr("src", "1 + src * 600 AS depth")
    )
    candidate_stats = candidates.groupBy("src").agg(F.count("*"), F.min("score"))
    assert_same_rows(candidate_stats, [(0, 1, 3000), (1, 601, 2400), (2, 1201, 1800)])


@pytest.mark.usefixtures("everything_is_hot")
def test_hub_below_top_k_threshold_contributes_scores_but_no_candidates(spark):
    sources = spark.range(50).withColumnRenamed("id", "src")
    weights = sources.selectExpr("src", "-1 AS via", "1 + src AS weight").union(
        sources.selectExpr("src", "src", "1")
    )
    lists = spark.range(1000).selectExpr("-1 AS via", "id AS dst", "1 AS value")
    lists = lists.union(sources.selectExpr("src", "src", "100"))
    candidates = candidate_scores(
        weights, lists, sources.selectExpr("src", "1 AS depth")
    )
    assert_same_rows(candidates, [(src, src, 101 + src) for src in range(50)])


@pytest.mark.usefixtures("everything_is_hot")
def test_entries_scanned_per_chain_do_not_grow_with_hub_size(spark, monkeypatch):
    scanned_entries = []
    original_entries_worth = products._TieredHubLists.entries_worth

    def spy_entries_worth(hub_lists, demands):
        scanned_entries.append(original_entries_worth(hub_lists, demands))
        return scanned_entries[-1]

    # Build three independent groups of increasing size. Each source links to two of its group's twelve hubs.
    monkeypatch.setattr(products._TieredHubLists, "entries_worth", spy_entries_worth)
    items = (
        spark.range(16_000)
        .selectExpr("id", "explode(array(1000, 4000, 16000)) AS size")
        .filter("id < size")
    )
    lists = items.selectExpr(
        "explode(sequence(size, size + 11)) AS via", "id AS dst", "size"
    )
    lists = lists.selectExpr(
        "via", "dst", "1 + (4 + pmod(hash(via, dst), 4)) * size DIV (1 + dst) AS value"
    )
    hub_pair_expr = "explode(array(size + id % 6, size + 6 + id DIV 6 % 6)) AS via"
    weights = items.filter("id < size / 10").selectExpr(
        "size + id AS src", hub_pair_expr, "1 AS weight"
    )
    candidate_scores(weights, lists, weights.selectExpr("src", "3 AS depth").distinct())
    counts_by_group = dict(
        scanned_entries[-1].groupBy(F.expr("via DIV 1000")).count().collect()
    )
    assert (
        len(scanned_entries) == 2
        and len(counts_by_group) == 3
        and max(counts_by_group.values()) < 36 * 10
    )


@pytest.mark.usefixtures("everything_is_hot")
def test_unpruned_pairs_are_aggregated_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(products, "TASK_ROWS", 200)
    sources = spark.range(50).withColumnRenamed("id", "src")
    weights = sources.selectExpr("src", "explode(array(-1, src)) AS via", "1 AS weight")
    lists = spark.range(5000).selectExpr(
        "explode(array(-1, id DIV 100)) AS via", "id AS dst", "1 + id AS value"
    )
    candidates = candidate_scores(
        weights, lists, sources.selectExpr("src", "1 AS depth")
    )
    non_hub_candidates = [(dst // 100, dst, 2 + 2 * dst) for dst in range(5000)]
    assert_same_rows(
        candidates, [*non_hub_candidates, *((src, 4999, 5000) for src in range(49))]
    )
    assert get_max_partition_size(candidates) < 300


def test_only_skewed_sources_are_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(products, "TASK_ROWS", 1000)
    hot_src = 100 * spark.sparkContext.defaultParallelism
    weights = spark.range(hot_src + 1).selectExpr(
        "id AS src", "id AS via", "1 AS weight"
    )
    lists = spark.range(20 * hot_src).selectExpr(
        f"least(id DIV 10, {hot_src}) AS via", "id AS dst", "1 AS value"
    )
    candidates = candidate_scores(
        weights, lists, weights.selectExpr("src", "1 AS depth")
    )
    assert_same_rows(
        candidates, [(min(dst // 10, hot_src), dst, 1) for dst in range(20 * hot_src)]
    )
    partitions_per_source = (
        candidates.select("src", F.spark_partition_id())
        .distinct()
        .groupBy("src")
        .count()
    )
    assert_same_rows(
        partitions_per_source.filter("count > 1").select("src"), [(hot_src,)]
    )
    assert get_max_partition_size(candidates) < 1500


def test_bounded_join_limits_partition_size(spark, frame, monkeypatch):
    monkeypatch.setattr(products, "TASK_ROWS", 400)
    hot_key_size = 10 * spark.sparkContext.defaultParallelism
    sizes_by_key = {
        None: (hot_key_size, 30),
        -1: (30, hot_key_size),
        -2: (900, 1),
        -3: (0, 50),
        -4: (50, 0),
    }
    sizes_by_key |= dict.fromkeys(range(200), (2, 3))
    left = [
        (key, i // 2)
        for key, (num_rows, _) in sizes_by_key.items()
        for i in range(num_rows)
    ]
    right = [
        (key, i) for key, (_, num_rows) in sizes_by_key.items() for i in range(num_rows)
    ]
    expected = [(key, a, b) for key, a in left for b in range(sizes_by_key[key][1])]
    joined_df = products.bounded_join(
        frame("k int, a int", *left), frame("k int, b int", *right), "k", len(expected)
    )
    assert_same_rows(joined_df.select("k", "a", "b"), expected)
    assert get_max_partition_size(joined_df) < 3 * 400


def test_bounded_join_limits_partition_size_when_join_key_types_differ(
    spark, monkeypatch
):
    monkeypatch.setattr(products, "TASK_ROWS", 400)
    num_keys = 1000 * spark.sparkContext.defaultParallelism
    left_df = spark.range(num_keys).selectExpr("int(id) AS k")
    right_df = spark.range(num_keys).selectExpr("id AS k")
    joined_df = products.bounded_join(left_df, right_df, "k", num_keys)
    assert_same_rows(joined_df, right_df)
    assert get_max_partition_size(joined_df) < 600
