"""A persistent inverted file (IVF) index for approximate nearest neighbour search by cosine similarity.

Each vector is assigned to the cell of its nearest centroid, and a query probes only its nearest cells. The number of
probes needed for the target recall is tuned at build time, against an exact search for a sample of indexed vectors.

Cells are laid out contiguously and split into equal-sized shards, so an oversized cell spans several shards and a query
is shuffled once per shard it needs rather than once per cell. Query vectors are deduplicated before searching.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import null_as_false
from polyloom.functions.numeric import floor_div, in_sample, is_finite, sum_or_zero
from polyloom.operators.vector_cells import (
    CellLayout,
    top_k_in_tile,
    closest_centroids,
    fit_centroids,
    normalize_by_dimension,
)
from polyloom.plans.skew import join_lookup, explode_range, top_n_per_key
from polyloom.plans.workspace import materialize, materialize_with_metrics
from polyloom.session import parallelism
from polyloom.sources.files import write_files
from polyloom.sources.filesystem import Folder
from polyloom.sources.records import from_records

_CELLS_SCHEMA = (
    "length int, cell int, first_row long, size long, centroid array<double>"
)
_SAMPLES_PER_CENTROID = 8


@dataclass(frozen=True)
class IndexSettings:
    """Settings for an index that returns up to `neighbours` results per query and is tuned to a target `recall`.

    Centroids are fitted on a sample of about `sample_numbers` vector elements, collected to the driver. They are at
    most an eighth of that size and are sent to every task. Recall is measured on `trials` vectors. A task compares
    about `strip_rows` queries with one shard of about `shard_rows` vectors at a time.
    """

    neighbours: int = 10
    recall: float = 0.95
    sample_numbers: int = 8_000_000
    trials: int = 512
    shard_rows: int = 32_768
    strip_rows: int = 4096


class VectorIndex:
    """A vector index stored in the directory `path`. Input rows have a unique long `id` and a `vector`.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, are skipped when indexing and
    searching. Only vectors of the same dimension are compared.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.settings = IndexSettings(
            **json.loads(self._folder.read_text("settings.json"))
        )
        cells = (
            spark.read.schema(_CELLS_SCHEMA)
            .parquet(self._folder.path("cells"))
            .toArrow()
            .sort_by("cell")
            .to_pandas()
        )
        self._cells = {
            dim: CellLayout(
                np.stack(group["centroid"].tolist()),
                group["size"].to_numpy(),
                group["first_row"].min(),
            )
            for dim, group in cells.groupby("length")
        }

    @classmethod
    def build(
        cls, vectors: DataFrame, path: str, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        """Build an index in a new directory. For duplicate vectors, keep only the lowest ids a search could return."""
        spark = vectors.sparkSession
        folder = Folder(vectors.sparkSession, path)
        folder.create_empty()
        to_index = top_n_per_key(
            _filter_valid_vectors(vectors), ["vector"], ["id"], settings.neighbours + 1
        ).drop("rank")
        to_index, metrics = materialize_with_metrics(
            to_index, numbers=sum_or_zero(F.array_size("vector"))
        )
        centroids = _fit_centroids_by_dimension(
            to_index, min(settings.sample_numbers / max(metrics["numbers"], 1), 1)
        )

        def assign_cells(batch: pa.Array) -> pa.Array:
            cells = np.zeros(len(batch), np.int32)
            for indices, matrix in normalize_by_dimension(batch):
                if matrix.shape[1] in centroids:
                    cells[indices] = closest_centroids(
                        matrix, centroids[matrix.shape[1]]
                    )
            return pa.array(cells)

        cell_cols = {
            "length": F.array_size("vector"),
            "cell": F.arrow_udf(assign_cells, "int")("vector"),
        }
        assigned = materialize(to_index.withColumns(cell_cols))
        cells = from_records(
            spark,
            _build_cell_layout(assigned, centroids, settings.shard_rows),
            _CELLS_SCHEMA,
        )
        shard = floor_div(
            F.col("first_row") + F.pmod(F.xxhash64("id"), "size"), settings.shard_rows
        ).alias("shard")
        entries = join_lookup(
            assigned, cells.drop("centroid"), ["length", "cell"]
        ).select(shard, "cell", "id", "vector")
        write_files(
            entries.hint("rebalance", "shard"),
            folder.path("entries"),
            "parquet",
            sort_by=["shard", "cell"],
        )
        cells.coalesce(1).write.parquet(folder.path("cells"))
        folder.write_text("settings.json", json.dumps(asdict(settings)))

        index = cls(spark, path)
        folder.write_text("tuning.json", json.dumps(index._tune(to_index)))
        return index

    @property
    def tuning(self) -> dict:
        """Tuning results: the number of `cells`, the number of `probes` per query and the measured `recall`."""
        return json.loads(self._folder.read_text("tuning.json"))

    def search(self, vectors: DataFrame, probes: int | None = None) -> DataFrame:
        """Return the nearest neighbours of each `id` as `neighbour_id`, with exact cosine `score` and 1-based `rank`.

        Each query gets `settings.neighbours` results, or all vectors of its dimension if fewer, excluding its own id.
        """
        k = self.settings.neighbours
        order_by = [F.desc("score"), "neighbour_id"]
        queries = _filter_valid_vectors(vectors)
        unique_queries = materialize(
            queries.groupBy("vector").agg(F.min("id").alias("query"))
        )
        matches = self._closest(unique_queries, probes or self.tuning["probes"]).select(
            "query", "neighbour_id", "score"
        )
        results = join_lookup(
            join_lookup(queries, unique_queries, ["vector"], "inner").drop("vector"),
            matches,
            ["query"],
            "inner",
        )
        return top_n_per_key(
            results.where(F.col("id") != F.col("neighbour_id")).drop("query"),
            ["id"],
            order_by,
            k,
        )

    def _closest(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return the top matches for each `query` and `vector`, with one extra to allow for a self-match."""
        layouts = self._cells
        k = self.settings.neighbours + 1
        shard_rows = self.settings.shard_rows

        def route_to_shards(vectors: pa.Array) -> pa.Array:
            routes = [[] for _ in range(len(vectors))]
            for indices, matrix in normalize_by_dimension(vectors):
                if layout := layouts.get(matrix.shape[1]):
                    for i, shards in zip(
                        indices,
                        layout.visits(matrix, probes, k, shard_rows),
                        strict=True,
                    ):
                        routes[i] = shards
            return pa.array(
                routes,
                pa.list_(
                    pa.struct({"shard": pa.int64(), "cells": pa.list_(pa.int64())})
                ),
            )

        routes = F.arrow_udf(
            route_to_shards, "array<struct<shard long, cells array<long>>>"
        )("vector")
        routed = materialize(queries.select("query", "vector", F.inline(routes)))
        salt_counts = routed.groupBy("shard").agg(
            F.ceil(F.count("*") / self.settings.strip_rows).alias("strips")
        )
        salted_queries = join_lookup(
            routed, salt_counts, ["shard"], "inner"
        ).withColumn("strip", F.pmod(F.xxhash64("query"), "strips"))
        shard_entries = join_lookup(
            self._spark.read.parquet(self._folder.path("entries")),
            salt_counts,
            ["shard"],
            "inner",
        )
        sides = (
            salted_queries,
            explode_range(shard_entries, F.lit(0), F.col("strips") - 1, "strip"),
        )
        tile_keys = ["shard", "strip"]
        n_partitions = parallelism(self._spark)
        query_groups, entry_groups = (
            side.drop("strips")
            .repartition(n_partitions, *tile_keys)
            .groupBy(*tile_keys)
            for side in sides
        )
        matches = query_groups.cogroup(entry_groups).applyInArrow(
            lambda tile_queries, tile_entries: top_k_in_tile(
                tile_queries, tile_entries, k
            ),
            "neighbour_id long, cell int, query long, score double",
        )
        return top_n_per_key(matches, ["query"], [F.desc("score"), "neighbour_id"], k)

    def _tune(self, vectors: DataFrame) -> dict:
        """Tune the probe count by running an exact search on a sample and ranking the cells of its true neighbours."""
        n_cells = sum(
            int(np.count_nonzero(layout.sizes)) for layout in self._cells.values()
        )
        sample = vectors.orderBy(F.xxhash64("id", F.lit("trial"))).limit(
            self.settings.trials
        )
        queries = materialize(sample.withColumnRenamed("id", "query"))
        exact = self._closest(queries, n_cells).where(
            F.col("query") != F.col("neighbour_id")
        )
        ground_truth = queries.join(
            exact.groupBy("query").agg(F.collect_list("cell").alias("cells")), "query"
        ).toArrow()
        cell_ranks = []
        for indices, matrix in normalize_by_dimension(ground_truth["vector"]):
            probe_orders = self._cells[matrix.shape[1]].by_closeness(matrix)
            for probe_order, cells in zip(
                probe_orders,
                ground_truth["cells"].take(indices).to_pylist(),
                strict=True,
            ):
                cell_ranks += [
                    1 + int(np.argmax(probe_order == cell)) for cell in cells
                ]
        cell_ranks = np.array(cell_ranks or [1])
        probes = int(np.quantile(cell_ranks, self.settings.recall, method="higher"))
        return {
            "cells": n_cells,
            "probes": probes,
            "recall": float(np.mean(cell_ranks <= probes)),
        }


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = F.forall("vector", lambda x: null_as_false(is_finite(x))) & F.exists(
        "vector", lambda x: x != 0
    )
    return vectors.where(is_valid).select(F.col("id").cast("long"), "vector")


def _fit_centroids_by_dimension(
    vectors: DataFrame, fraction: float
) -> dict[int, np.ndarray]:
    """Fit about 2 * sqrt(n) centroids for each dimension, where n is the number of vectors of that dimension."""
    sample = vectors.where(in_sample("id", fraction)).toArrow().sort_by("id")
    centroids = {}
    for _, matrix in normalize_by_dimension(sample["vector"]):
        n_centroids = min(
            2 * math.isqrt(round(len(matrix) / fraction)),
            len(matrix) // _SAMPLES_PER_CENTROID,
        )
        if n_centroids > 1:
            centroids[matrix.shape[1]] = fit_centroids(matrix, n_centroids)
    return centroids


def _build_cell_layout(
    assigned: DataFrame, centroids: dict[int, np.ndarray], shard_rows: int
) -> list[tuple]:
    """Build the cells table's rows. Each dimension starts a new shard, and gets one cell if too rare to cluster."""
    sizes = {
        (dim, cell): size
        for dim, cell, size in assigned.groupBy("length", "cell").count().collect()
    }
    cells, offset = [], 0
    for dim in sorted({dim for dim, _ in sizes}):
        offset += -offset % shard_rows
        for cell, centroid in enumerate(centroids.get(dim, np.zeros((1, dim)))):
            cells.append((dim, cell, offset, sizes.get((dim, cell), 0), centroid))
            offset += sizes.get((dim, cell), 0)
    return cells
