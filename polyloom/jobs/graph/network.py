"""Network analysis: reachability, paths, centrality and communities. Node IDs need not match a user profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.jobs.shop import load
from polyloom.operators.graph.centrality import degree_centrality, pagerank
from polyloom.operators.graph.communities import connected_components, label_propagation
from polyloom.operators.graph.model import edge_pairs, to_undirected
from polyloom.operators.graph.reach import seed_reach
from polyloom.operators.graph.traversal import find_paths, shortest_paths, within_hops
from polyloom.operators.graph.triangles import clustering_coefficients
from polyloom.operators.relational import enrich
from polyloom.plans.ordered import number_rows
from polyloom.plans.skew import earliest, explode_range, with_group_totals
from polyloom.plans.workspace import materialize


def graph_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's friends and friends of friends, with their city."""
    reachable = within_hops(to_undirected(_load_knows_edges(spark, data_dir)), 2).toDF(
        "person_id", "friend_id", "hops"
    )
    cities = (
        load(spark, data_dir, "user_profiles")
        .select("user_id", "address.city")
        .toDF("friend_id", "friend_city")
    )
    return enrich(reachable, cities, ["friend_id"])


def graph_shortest_paths(
    spark: SparkSession, data_dir: str, max_hops: int = 5
) -> DataFrame:
    """Find a shortest path over all edge types from the person with the highest KNOWS degree to each reachable node."""
    endpoints = (
        _load_knows_edges(spark, data_dir)
        .filter("src != dst")
        .select(F.explode(F.array("src", "dst")).alias("id"))
    )
    highest_degree_node = (
        endpoints.groupBy("id").count().orderBy(F.desc("count"), "id").limit(1)
    )
    paths = shortest_paths(
        to_undirected(edge_pairs(load(spark, data_dir, "graph_edges"))),
        highest_degree_node,
        max_hops,
    )
    return paths.select(F.col("id").alias("node_id"), "hops", "path")


def graph_pair_paths(
    spark: SparkSession,
    data_dir: str,
    pairs: DataFrame | None = None,
    max_hops: int = 5,
) -> DataFrame:
    """Return a shortest path over all edge types for each (`from_id`, `to_id`) pair, or nulls if none is found.

    By default, the earliest customer of each country is paired with that of every other country.
    """
    pairs = (
        _first_customer_pairs(load(spark, data_dir, "user_profiles"))
        if pairs is None
        else pairs
    )
    edges = to_undirected(edge_pairs(load(spark, data_dir, "graph_edges")))
    paths = find_paths(
        edges,
        pairs.withColumnsRenamed({"from_id": "source", "to_id": "id"}),
        max_hops,
        symmetric=True,
    )
    return paths.withColumnsRenamed({"source": "from_id", "id": "to_id"})


def graph_seed_reach(
    spark: SparkSession,
    data_dir: str,
    seeds: DataFrame | None = None,
    max_hops: int = 2,
) -> DataFrame:
    """Find everyone within `max_hops` KNOWS edges of an `id` in `seeds`, which defaults to the suspended accounts."""
    if seeds is None:
        suspended_users = load(spark, data_dir, "user_profiles").filter(
            F.col("status") == "suspended"
        )
        seeds = suspended_users.select(F.col("user_id").alias("id"))
    reachable = seed_reach(
        to_undirected(_load_knows_edges(spark, data_dir)), seeds, max_hops
    )
    with_seed_flag = reachable.join(
        seeds.select("id", F.lit(True).alias("is_seed")).distinct(), "id", "left"
    )
    result = with_seed_flag.select(
        "id", F.col("is_seed").isNotNull(), "hops", "nearest", "seed_count"
    )
    return result.toDF("person_id", "is_seed", "hops", "nearest_seed_id", "seed_count")


def graph_degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's degrees and degree centrality (fraction of other nodes adjacent) over all edge types."""
    return degree_centrality(
        edge_pairs(load(spark, data_dir, "graph_edges"))
    ).withColumnRenamed("id", "node_id")


def graph_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's triangle count and local clustering coefficient over KNOWS edges."""
    return clustering_coefficients(
        _load_knows_edges(spark, data_dir)
    ).withColumnsRenamed({"id": "person_id", "degree": "friend_count"})


def graph_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each person's PageRank over KNOWS edges."""
    return pagerank(_load_knows_edges(spark, data_dir), iterations).toDF(
        "node_id", "pagerank"
    )


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each person's connected component, identified by its minimum node ID. Isolated users are singletons."""
    users = load(spark, data_dir, "user_profiles").select(F.col("user_id").alias("id"))
    components = connected_components(users, _load_knows_edges(spark, data_dir)).toDF(
        "node_id", "component_id"
    )
    return with_group_totals(components, ["component_id"], component_size=F.count("*"))


def graph_label_propagation(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Assign each person with a KNOWS edge to a community using label propagation."""
    communities = label_propagation(
        _load_knows_edges(spark, data_dir), iterations
    ).toDF("node_id", "community_id")
    return with_group_totals(communities, ["community_id"], community_size=F.count("*"))


def _load_knows_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_pairs(load(spark, data_dir, "graph_edges"), "KNOWS")


def _first_customer_pairs(users: DataFrame) -> DataFrame:
    users_with_country = users.select("country", "user_id", "created_at").dropna(
        subset="country"
    )
    first_customers = earliest(
        users_with_country,
        ["country"],
        [F.col("created_at").isNull(), "created_at", "user_id"],
    )
    numbered = materialize(
        number_rows(
            materialize(first_customers.select("user_id", "country")),
            [],
            ["user_id"],
            "place",
        )
    )
    targets = explode_range(
        numbered.toDF("to_id", "to_country", "own"), F.lit(1), F.col("own") - 1, "place"
    )
    pairs = targets.join(numbered.toDF("from_id", "from_country", "place"), "place")
    return pairs.select("from_id", "to_id", "from_country", "to_country")
