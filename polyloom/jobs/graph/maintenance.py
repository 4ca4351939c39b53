"""Jobs that load, update and aggregate the property graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.numeric import sum_or_zero
from polyloom.jobs.run import Run
from polyloom.jobs.shop import load
from polyloom.operators.graph.model import Hop, PropertyGraph
from polyloom.operators.relational import union_tables
from polyloom.sources.records import from_records


def graph_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the graph, and count nodes by label and loaded and skipped edges by type, with a total for each kind."""
    edges = load(spark, data_dir, "graph_edges")
    graph_stats = (
        load_shop_graph(spark, data_dir)
        .save(Run(spark, "graph_load", output).path("graph"))
        .statistics()
    )
    input_counts = edges.select(
        F.col("rel_type").alias("name"), F.lit(1).alias("item_count")
    )
    negated_loaded_counts = graph_stats.filter(F.col("kind") == "edge").withColumn(
        "item_count", -F.col("item_count")
    )
    skipped = union_tables([input_counts, negated_loaded_counts]).withColumn(
        "kind", F.lit("skipped")
    )
    all_kinds = from_records(spark, [("node",), ("edge",), ("skipped",)], "kind string")
    grouped = union_tables([graph_stats, skipped, all_kinds]).groupingSets(
        [["kind", "name"], ["kind"]], "kind", "name"
    )
    counts = grouped.agg(
        sum_or_zero("item_count").alias("item_count"),
        (F.grouping("name") == 1).alias("is_total"),
    )
    return counts.filter(F.col("is_total") | (F.col("item_count") > 0)).drop("is_total")


def graph_detach_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete suspended users and their edges, flag minors, and count retained and removed edges per remaining user."""
    run = Run(spark, "graph_detach_delete", output)
    original_graph = PropertyGraph(
        load_shop_graph(spark, data_dir).nodes, load(spark, data_dir, "graph_edges")
    )
    updated_graph = original_graph.detach_delete(
        F.col("status") == "suspended"
    ).set_properties(F.col("age") < 18, minor=F.lit(True))
    saved_graph = updated_graph.save(run.path("graph"))
    run.report(
        nodes_deleted=original_graph.find_nodes("Person", status="suspended").count(),
        relationships_deleted=original_graph.edges.count() - saved_graph.edges.count(),
        properties_set=saved_graph.find_nodes("Person", minor=True).count(),
    )
    counts_before = original_graph.edge_counts("Person").toDF("id", "had")
    counts_after = saved_graph.edge_counts("Person").toDF("id", "edges_left")
    joined = (
        saved_graph.find_nodes("Person")
        .join(counts_before, "id", "left")
        .join(counts_after, "id", "left")
    )
    people = joined.fillna(0, ["had", "edges_left"])
    edges_removed = (F.col("had") - F.col("edges_left")).alias("edges_removed")
    return people.select(
        F.col("id").alias("user_id"), "minor", "edges_left", edges_removed
    )


def graph_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase count, distinct buyer count, mean rating and view count of each purchased product."""
    is_purchase = F.col("rel_type") == "PURCHASED"
    aggregations = {
        "purchase_count": F.count_if(is_purchase),
        "buyer_count": F.count_distinct(F.when(is_purchase, F.col("src_id"))),
        "avg_rating": F.avg(F.when(is_purchase, F.col("rating"))),
        "view_count": F.count_if(F.col("rel_type") == "VIEWED"),
    }
    products = _load_graph_for_label(spark, data_dir, "Product").aggregate_incoming(
        "Product", ["PURCHASED", "VIEWED"], **aggregations
    )
    purchased_products = products.filter(F.col("purchase_count") > 0)
    return purchased_products.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        *aggregations,
    )


def graph_partner_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the partner companies of each active person's employers, with the number of employers linking to each."""
    graph = _load_graph_for_label(spark, data_dir, "Person")
    paths = graph.match(
        [Hop("WORKS_FOR"), Hop("PARTNERS_WITH")],
        start=graph.find_nodes("Person", status="active"),
    )
    contacts = paths.toDF("person_id", "employer_id", "partner_id").groupBy(
        "person_id", "partner_id"
    )
    return contacts.agg(F.count_distinct("employer_id").alias("employer_count"))


def load_shop_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    """Build the graph of user and product nodes, excluding dangling edges."""
    return PropertyGraph.build(
        _load_node_tables(spark, data_dir), load(spark, data_dir, "graph_edges")
    )


def _load_graph_for_label(
    spark: SparkSession, data_dir: str, label: str
) -> PropertyGraph:
    """Load the nodes with the given label and all edges, including dangling edges."""
    nodes = _load_node_tables(spark, data_dir)[label].withColumn("label", F.lit(label))
    return PropertyGraph(nodes, load(spark, data_dir, "graph_edges"))


def _load_node_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    users = load(spark, data_dir, "user_profiles").withColumnsRenamed(
        {"user_id": "id", "full_name": "name"}
    )
    products = load(spark, data_dir, "products").withColumnsRenamed(
        {"product_id": "id", "product_name": "name"}
    )
    return {
        "Person": users.select("id", "name", "email", "age", "status", "address.city"),
        "Product": products.select("id", "name", "category", "price", "stock"),
    }
