"""Node centrality measures: degree centrality and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.functions.numeric import sum_or_zero
from polyloom.operators.graph.adjacency import Adjacency
from polyloom.plans.workspace import IterationCheckpointer


def degree_centrality(pairs: DataFrame) -> DataFrame:
    """Return in, out and total degree, distinct `neighbour_count` and `centrality` (neighbours / (n - 1)) per `id`."""
    src, dst = F.col("src"), F.col("dst")
    outgoing = alias_columns(id=src, other=dst, leaves=F.lit(True))
    incoming = alias_columns(id=dst, other=src, leaves=F.lit(False))
    endpoints = F.array(F.struct(*outgoing), F.struct(*incoming))
    per_neighbour = pairs.select(F.inline(endpoints)).groupBy("id", "other")
    counts = per_neighbour.agg(
        F.count_if("leaves").alias("leaving"), F.count("*").alias("edges")
    )
    degrees = counts.groupBy("id").agg(
        F.sum(F.col("edges") - F.col("leaving")).alias("in_degree"),
        F.sum("leaving").alias("out_degree"),
        F.sum("edges").alias("total_degree"),
        F.count_if(F.col("id") != F.col("other")).alias("neighbour_count"),
    )
    other_node_count = (
        pairs.select(F.explode(F.array(src, dst)).alias("id"))
        .agg(F.count_distinct("id") - 1)
        .scalar()
    )
    return degrees.withColumn(
        "centrality",
        F.coalesce(F.try_divide("neighbour_count", other_node_count), F.lit(0.0)),
    )


def pagerank(
    pairs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `rank` per `id` (Brin and Page, 1998), redistributing dangling nodes' rank uniformly."""
    checkpointer = IterationCheckpointer(pairs.sparkSession)
    message = alias_columns(id=F.col("dst"), share=F.col("rank") / F.col("degree"))
    degree = F.max("degree").alias("degree")
    incoming_rank = damping * sum_or_zero("share")
    dangling_mass_expr = sum_or_zero(F.when(F.col("degree") == 0, F.col("rank")))
    with Adjacency(pairs) as graph:
        num_nodes = max(graph.node_count, 1)
        ranks = graph.nodes.withColumn("rank", F.lit(1 / num_nodes))
        dangling_mass = graph.dead_end_count / num_nodes
        for _ in range(iterations):
            contributions = (
                graph.send(ranks)
                .select(*message)
                .unionByName(graph.nodes, allowMissingColumns=True)
            )
            rank = (
                incoming_rank + (1 - damping + damping * dangling_mass) / num_nodes
            ).alias("rank")
            ranks, metrics = checkpointer.save(
                contributions.groupBy("id").agg(degree, rank),
                stranded=dangling_mass_expr,
            )
            dangling_mass = metrics["stranded"]
    return ranks.select("id", "rank")
