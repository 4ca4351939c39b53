"""Multi-source reachability: each node's nearest seed and the number of seeds that reach it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.functions.nested import contains
from polyloom.operators.graph.traversal import within_hops
from polyloom.plans.products import get_hub_size
from polyloom.plans.skew import join_lookup, top_n_per_key
from polyloom.plans.workspace import materialize

_MAX_HUBS = 8


def seed_reach(links: DataFrame, seeds: DataFrame, max_hops: int) -> DataFrame:
    """Return `hops`, `nearest` and `seed_count` for each `id` reachable from a seed other than itself.

    `links` must be distinct and undirected. Distance ties go to the smallest seed id. Per-node seed lists are built
    only up to `max_hops - 1`. On the last hop, each node propagates its two nearest seeds, and seeds reached through
    hubs are counted instead of replicated to every neighbour.
    """
    links = materialize(links.filter(F.col("src") != F.col("dst")))
    seeds = materialize(seeds.select("id").distinct())
    distances = seeds.select(
        *alias_columns(seed=F.col("id"), via=F.col("id"), hops=F.lit(0))
    )
    if max_hops > 1:
        distances = materialize(
            distances.union(within_hops(links, max_hops - 1, seeds))
        )
    last_hops = links.toDF("via", "id")

    candidates = join_lookup(
        last_hops,
        top_n_per_key(distances, ["via"], ["hops", "seed"], 2),
        ["via"],
        "inner",
    )
    best = F.min(
        F.struct(*alias_columns(hops=F.col("hops") + 1, nearest=F.col("seed")))
    ).alias("best")
    nearest = (
        candidates.filter(F.col("seed") != F.col("id"))
        .groupBy("id")
        .agg(best)
        .select("id", "best.*")
    )
    # Add self-loops so every seed counts itself exactly once, then subtract that count.
    counts_with_self = _count_distinct_seeds(
        last_hops.union(seeds.select("id", "id")), distances.select("via", "seed")
    )
    counts = (
        counts_with_self.union(seeds.select("id", F.lit(-1)))
        .groupBy("id")
        .agg(F.sum("count").alias("seed_count"))
    )
    return nearest.join(counts, "id")


def _count_distinct_seeds(last_hops: DataFrame, seed_lists: DataFrame) -> DataFrame:
    """Return partial counts (`id`, `count`) that sum to the number of distinct seeds across a node's `via` neighbours.

    The largest hub contributes the length of its seed list. Additional seeds from other hubs are computed once for all
    nodes with the same hubs, so only the short lists are expanded per node.
    """
    with_sizes = materialize(
        join_lookup(last_hops, seed_lists.groupBy("via").count(), ["via"], "inner")
    )
    long_lists = with_sizes.filter(
        F.col("count") > get_hub_size(last_hops.sparkSession)
    )
    top_hubs = top_n_per_key(
        long_lists, ["id"], [F.desc("count"), "via"], _MAX_HUBS
    ).groupBy("id")
    hubs_by_size = F.sort_array(F.collect_list(F.struct("rank", "via")))["via"]
    hubs = materialize(
        top_hubs.agg(*alias_columns(hubs=hubs_by_size, count=F.max("count")))
    )

    def get_seeds_outside_largest_hub(df: DataFrame) -> DataFrame:
        candidates = (
            join_lookup(df, seed_lists, ["via"], "inner")
            .withColumn("via", F.get("hubs", 0))
            .distinct()
        )
        return join_lookup(candidates, seed_lists, ["via", "seed"], "left_anti")

    other_hubs = F.explode(F.slice("hubs", 2, _MAX_HUBS)).alias("via")
    shared_seeds = materialize(
        get_seeds_outside_largest_hub(
            hubs.select("hubs").distinct().select("hubs", other_hubs)
        ).drop("via")
    )
    short_lists = join_lookup(
        with_sizes.drop("count"), hubs.drop("count"), ["id"]
    ).filter(~contains("hubs", F.col("via")))
    short_list_counts = (
        join_lookup(
            get_seeds_outside_largest_hub(short_lists),
            shared_seeds,
            ["hubs", "seed"],
            "left_anti",
        )
        .groupBy("id")
        .count()
    )
    shared_counts = join_lookup(
        hubs.drop("count"), shared_seeds.groupBy("hubs").count(), ["hubs"], "inner"
    )
    return short_list_counts.union(hubs.select("id", "count")).union(
        shared_counts.select("id", "count")
    )
