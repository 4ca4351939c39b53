"""Graph pattern matching, recommendation and similarity jobs for people, products and skills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.jobs.shop import load
from polyloom.operators.graph.model import Hop, edge_pairs
from polyloom.operators.graph.peers import peer_traits
from polyloom.operators.graph.suggestions import recommend, similar_nodes, suggest_links
from polyloom.operators.graph.triangles import match_triangle
from polyloom.operators.relational import enrich, semi_join

MASTERED_LEVELS = ("Advanced", "Expert")


def graph_colleague_skill_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills each person's colleagues have mastered, with the colleague count and first colleague ID."""
    edges = load(spark, data_dir, "graph_edges")
    mastered_skills = edge_pairs(
        edges.filter(F.col("skill_level").isin(*MASTERED_LEVELS)), "HAS_SKILL"
    )
    colleague_skills = peer_traits(edge_pairs(edges, "WORKS_FOR"), mastered_skills)
    return colleague_skills.toDF(
        "person_id", "skill_id", "colleague_count", "first_colleague_id"
    )


def graph_shared_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products purchased by both a person and someone they know."""
    pattern = Hop("KNOWS"), Hop("PURCHASED"), Hop("PURCHASED", reverse=True)
    return match_triangle(load(spark, data_dir, "graph_edges"), *pattern).toDF(
        "person_id", "friend_id", "product_id"
    )


def graph_recommendations(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Recommend the top `limit` products for each buyer, ranked by co-purchase score."""
    products = load(spark, data_dir, "products").select(
        F.col("product_id").alias("dst"), "product_name", "price"
    )
    purchases = semi_join(
        edge_pairs(load(spark, data_dir, "graph_edges"), "PURCHASED"), products, ["dst"]
    )
    recommendations = enrich(recommend(purchases, limit), products, ["dst"]).select(
        "src", "rank", *products.columns, "score"
    )
    return recommendations.toDF(
        "person_id", "rec_rank", "product_id", "product_name", "price", "score"
    )


def graph_link_suggestions(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Suggest new connections for each person, ranked by the number of short KNOWS paths to the candidate."""
    suggestions = suggest_links(
        edge_pairs(load(spark, data_dir, "graph_edges"), "KNOWS"), limit
    )
    result = suggestions.select("src", "rank", "dst", "score", "mutual")
    return result.toDF(
        "person_id", "suggestion_rank", "suggested_id", "path_count", "mutual_friends"
    )


def graph_node_similarity(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Find the most similar buyers for each buyer, ranked by the Jaccard similarity of their purchases."""
    similar_buyers = similar_nodes(
        edge_pairs(load(spark, data_dir, "graph_edges"), "PURCHASED"), limit
    )
    result = similar_buyers.select("src", "rank", "other", "shared", "jaccard")
    return result.toDF(
        "person_id", "similarity_rank", "other_id", "shared_count", "jaccard"
    )
