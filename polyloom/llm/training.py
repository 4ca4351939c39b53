"""Shared utilities for the text classifiers: bounded training samples, sparse rows and an optimizer."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polyloom.llm.arrays import sizes_to_bounds, concat_ranges
from polyloom.llm.corpus import temp_column_name, sanitized_text
from polyloom.plans.skew import join_lookup


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and text bytes of a training sample, whose features are collected to the driver."""

    documents: int = 20_000
    text_bytes: int = 32 << 20


def sample_documents(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Return a deterministic random sample of distinct, untruncated texts with their 0 or 1 `label` from `labels`.

    Rows with a null id or label are treated as unlabelled; conflicting labels for a text resolve to the maximum. Only
    ids and hashes are shuffled to select the sample; the selected texts are then read in a second scan.
    """
    text_hash = F.xxhash64(sanitized_text())
    candidates = documents.select(
        "doc_id",
        text_hash.alias("draw"),
        F.octet_length(sanitized_text()).alias("size"),
    )
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).dropna()
    candidates = join_lookup(
        candidates,
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")),
        ["doc_id"],
        "inner",
    )
    deduplicated = (
        candidates.filter(F.col("size") <= limit.text_bytes)
        .groupBy("draw", "size")
        .agg(F.max("label"))
    )
    sampled = (
        deduplicated.orderBy("draw").limit(limit.documents).toArrow().sort_by("draw")
    )
    selected = sampled.filter(
        np.cumsum(sampled["size"].to_numpy()) <= limit.text_bytes
    ).drop_columns("size")

    join_key = temp_column_name(documents)
    sample_labels = F.broadcast(
        documents.sparkSession.createDataFrame(selected).toDF(join_key, "label")
    )
    return (
        documents.drop("label")
        .withColumn(join_key, text_hash)
        .join(sample_labels, join_key)
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def collect_examples(sample: DataFrame, features: Column):
    """Collect a bounded sample's `label` and `features` fields into an Arrow table, in deterministic order."""
    rows = sample.select(
        F.xxhash64(sanitized_text()).alias("draw"), "label", features.alias("features")
    )
    return rows.select("draw", "label", "features.*").toArrow().sort_by("draw")


@dataclass(frozen=True)
class SparseRows:
    """A feature matrix in CSR format: non-zero `columns`, their `values`, and row offsets in `bounds`."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            self.columns[entry_indices],
            self.values[entry_indices],
            sizes_to_bounds(sizes),
        )


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: np.ndarray, rate: float):
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimization step for the given gradient."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient * gradient - self._square)
        first_moment = self._mean / (1 - 0.9**self._steps)
        second_moment = self._square / (1 - 0.999**self._steps)
        self._weights -= self._rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
