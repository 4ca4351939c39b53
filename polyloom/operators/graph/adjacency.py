"""Partitioned adjacency lists for iterative message-passing algorithms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyloom.functions.numeric import sum_or_zero
from polyloom.plans.skew import join_lookup
from polyloom.plans.workspace import materialize_with_metrics
from polyloom.session import parallelism

_LINKS_PER_BLOCK = 4096
_LINKS_PER_TASK = 50_000


class Adjacency:
    """Context manager that caches partitioned adjacency lists so iterations never shuffle the edges.

    A hub's list is split into blocks to spread it across tasks. Lost partitions are recomputed from `pairs`.
    `nodes` holds the `id` and out-`degree` of every endpoint; duplicate edges and self-loops are not counted.
    """

    def __init__(self, pairs: DataFrame):
        pairs = pairs.distinct()
        not_self_loop = F.col("src") != F.col("dst")
        endpoints = pairs.select(
            F.col("src").alias("id"), not_self_loop.alias("leaves")
        ).union(pairs.select("dst", F.lit(False)))
        degrees = endpoints.groupBy("id").agg(F.count_if("leaves").alias("degree"))
        count_exprs = {
            "nodes": F.count("*"),
            "links": sum_or_zero("degree"),
            "dead_ends": F.count_if(F.col("degree") == 0),
        }
        self.nodes, metrics = materialize_with_metrics(
            degrees, **count_exprs, largest=F.max("degree")
        )
        self.node_count = metrics["nodes"]
        self.dead_end_count = metrics["dead_ends"]
        self._has_hubs = (metrics["largest"] or 0) > _LINKS_PER_BLOCK

        hubs = self.nodes.filter(F.col("degree") > _LINKS_PER_BLOCK).select(
            "id", _block_count().alias("blocks")
        )
        links = join_lookup(
            pairs.filter(not_self_loop).withColumnRenamed("src", "id"), hubs, ["id"]
        )
        salted = links.select(
            "id",
            F.coalesce(F.pmod(F.hash("dst"), F.col("blocks")), F.lit(0)).alias("block"),
            "dst",
        )
        num_cores = pairs.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            parallelism(pairs.sparkSession),
            max(num_cores, metrics["links"] // _LINKS_PER_TASK),
        )
        blocks = salted.repartition(num_partitions, "id", "block").groupBy(
            "id", "block"
        )
        self._blocks = blocks.agg(F.collect_list("dst").alias("neighbours"))
        self._every_block = F.explode(F.sequence(F.lit(0), _block_count() - 1))

    def __enter__(self) -> Adjacency:
        self._blocks.persist()
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def send(self, states: DataFrame) -> DataFrame:
        """Emit each node's state once per neighbour `dst`. `states` must have `id` and `degree` columns."""
        joined = self._blocks.join(
            states.withColumn("block", self._every_block), ["id", "block"]
        )
        return joined.select(*states.columns, F.explode("neighbours").alias("dst"))

    def follow(self, df: DataFrame) -> DataFrame:
        """Like `send`, for rows without a `degree`. The degree is looked up only for nodes with multiple blocks."""
        if self._has_hubs:
            return self.send(
                join_lookup(
                    df, self.nodes.filter(F.col("degree") > _LINKS_PER_BLOCK), ["id"]
                )
            ).drop("degree")
        return self.send(df.withColumn("degree", F.lit(1))).drop("degree")


def _block_count() -> Column:
    return F.greatest(F.ceil(F.col("degree") / _LINKS_PER_BLOCK), F.lit(1)).cast("int")
