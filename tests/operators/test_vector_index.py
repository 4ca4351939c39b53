"""Tests comparing the vector index with a brute-force nearest-neighbour search."""

import math
from pathlib import Path

import numpy as np
from polyloom.operators.vector_index import IndexSettings, VectorIndex
from tests.support.shops import read_table


def validate_and_compute_recall(vectors, results):
    """Validate (id, rank, neighbour, score) rows and return their recall@10 against an exact cosine search."""
    neighbours_by_id = {vector_id: [] for vector_id in vectors}
    for vector_id, *neighbour in sorted(results):
        neighbours_by_id[vector_id].append(neighbour)
    hits = 0
    for dimension in set(map(len, vectors.values())):
        ids = [
            vector_id
            for vector_id, vector in vectors.items()
            if len(vector) == dimension
        ]
        matrix = np.array([vectors[vector_id] for vector_id in ids])
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        for vector_id, scores in zip(ids, matrix @ matrix.T, strict=True):
            exact_scores = {
                i: score
                for i, score in zip(ids, scores.tolist(), strict=True)
                if i != vector_id
            }
            rows, k = neighbours_by_id[vector_id], min(10, len(exact_scores))
            assert [rank for rank, *_ in rows] == list(range(1, k + 1)) and len(
                {row[1] for row in rows}
            ) == k
            assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))
            assert all(
                abs(exact_scores[neighbour_id] - score) < 1e-9
                for _, neighbour_id, score in rows
            )
            kth_score = min(sorted(exact_scores.values())[-10:], default=0)
            hits += sum(score >= kth_score - 1e-6 for *_, score in rows)
    return hits / len(results)


def test_clustered_search_has_high_recall_with_few_probes_despite_duplicate_and_invalid_vectors(
    spark, frame, tmp_path
):
    rng = np.random.default_rng(0)
    clustered = rng.standard_normal((40, 16))[
        rng.integers(40, size=1500)
    ] + 0.3 * rng.standard_normal((1500, 16))
    valid_vectors = clustered.astype(np.float32).tolist()
    valid_vectors += (
        [valid_vectors[0]] * 700
        + [valid_vectors[1]] * 3
        + [[1.0, 2.0], [2.0, 1.0], [-1.0, 0.5], [3.0]]
    )
    invalid_vectors = [None, [], [0.0] * 16, [math.nan] * 16, [None] + [1.0] * 15]
    vectors_df = frame(
        "id long, vector array<float>", *enumerate(valid_vectors + invalid_vectors)
    )
    settings = IndexSettings(sample_numbers=12_000, shard_rows=100, strip_rows=150)
    VectorIndex.build(vectors_df, str(tmp_path), settings)

    index = VectorIndex(spark, str(tmp_path))
    results = (
        index.search(vectors_df).select("id", "rank", "neighbour_id", "score").collect()
    )
    assert validate_and_compute_recall(dict(enumerate(valid_vectors)), results) >= 0.95
    assert index.tuning["probes"] <= index.tuning["cells"] / 10
    assert (
        max(
            size
            for _, size in spark.read.parquet(f"{tmp_path}/entries")
            .groupBy("shard")
            .count()
            .collect()
        )
        < 130
    )
