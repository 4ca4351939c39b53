"""Toxicity classification by positive-unlabelled (PU) learning, which needs no examples labelled as non-toxic.

Unlabelled text is toxic with a known prior probability, so the risk on non-toxic text can be estimated as the risk on
unlabelled text minus the toxic examples' contribution. An overfitted model drives that estimate below zero; the
non-negative risk estimator of Kiryo et al. (2017) clamps it at zero.

The unlabelled set is all distinct texts in the corpus. They are hash-partitioned into bounded shards and aggregated to
counts of identical feature rows. One model is trained per shard against the toxic examples, and weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyloom.llm.arrays import (
    count_per_row,
    list_array,
    to_ragged,
    reduce_rows,
    bounds_to_row_indices,
    struct_array,
)
from polyloom.llm.corpus import (
    IdSet,
    map_text_batches,
    text_slices,
    sanitized_text,
    with_struct_fields,
)
from polyloom.llm.training import (
    Adam,
    SampleLimit,
    SparseRows,
    collect_examples,
    sample_documents,
    sigmoid,
)
from polyloom.llm.words import UNPUNCTUATED, WordBatch

# Word prefixes of this many bytes are also used as terms, so unseen forms of a known word still match.
STEM_BYTES = 5

# Minimum log-likelihood ratio of a term's over-representation in toxic documents for it to become a feature.
MIN_EVIDENCE = 4.0

# Fraction of terms dropped at each training step, so rare terms are learned without relying on common ones.
DROPOUT = 0.5

_FEATURES_SCHEMA = "terms array<int>, n_words long"


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear model over the presence of hashed `terms`. The last element of `weights` is the bias."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        toxic_ids: DataFrame,
        prior: float,
        limit: SampleLimit = SampleLimit(),
        steps: int = 400,
        shard_texts: int = 500_000,
    ) -> ToxicityClassifier:
        """Train with documents whose `doc_id` is in `toxic_ids` as positives and all `documents` as unlabelled data.

        `prior` is the toxic fraction of the corpus. Only the positives are sampled, up to `limit`. Texts are
        deduplicated and rows with a null id are ignored. If there are no positives, every score equals the prior.
        """
        prior, texts = min(max(prior, 1e-6), 1 - 1e-6), documents.select(
            "doc_id", "text"
        )
        examples = sample_documents(
            texts, toxic_ids.select("doc_id", F.lit(1).alias("label")), limit
        )
        toxic = collect_examples(examples, map_text_batches(describe, _FEATURES_SCHEMA))
        if not len(toxic):
            return cls(np.zeros(0, np.int32), np.array([np.log(prior / (1 - prior))]))

        deduplicated_ids = texts.groupBy(F.xxhash64(sanitized_text())).agg(
            F.min("doc_id").alias("doc_id")
        )
        unlabelled = IdSet(deduplicated_ids).members(texts)
        candidates, toxic_counts = np.unique(
            to_ragged(toxic["terms"])[0], return_counts=True
        )
        corpus_counts, n_texts = _document_frequencies(unlabelled, candidates)
        terms = candidates[
            is_predictive(toxic_counts, len(toxic), corpus_counts, n_texts, prior)
        ]
        positive = build_feature_rows(toxic, terms)

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("order")
            weights = minimise_risk(
                positive,
                build_feature_rows(shard, terms),
                len(terms),
                prior,
                steps,
                shard["count"],
            )
            return pa.table({"place": np.arange(len(weights)), "weight": weights})

        shard_key = F.pmod(
            F.xxhash64(sanitized_text()), F.lit(math.ceil(n_texts / shard_texts))
        ).alias("shard")
        features = unlabelled.select(
            shard_key,
            map_text_batches(partial(describe, among=terms), _FEATURES_SCHEMA).alias(
                "features"
            ),
        )
        feature_counts = features.groupBy(
            "shard", "features.terms", "features.n_words"
        ).count()
        shards = feature_counts.withColumn(
            "order", F.xxhash64("terms", "n_words")
        ).groupBy("shard")
        avg_weights = (
            shards.applyInArrow(train_shard, "place long, weight double")
            .groupBy("place")
            .avg("weight")
        )
        return cls(
            terms, np.array([weight for _, weight in sorted(avg_weights.collect())])
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1 to every row, regardless of its id. Empty texts are scored on the bias alone.

        Texts are never truncated. Empty input gives empty output. Other columns are kept; an existing `score` is replaced.
        """
        score_struct = map_text_batches(
            partial(_score_texts, terms=self.terms, weights=self.weights),
            "score double",
        )
        return with_struct_fields(documents, score_struct)


def describe(texts: pa.Array, among: np.ndarray | None = None) -> pa.Array:
    """Extract each text's distinct `terms`, optionally restricted to `among`, and `n_words` (0 if no terms remain)."""
    words = WordBatch(texts, UNPUNCTUATED)
    hashes, text_indices = _hash_terms(words)
    selection = slice(None) if among is None else _known(hashes, among)[0]
    hashes, _, bounds = count_per_row(
        hashes[selection], text_indices[selection], len(texts)
    )
    return struct_array(
        terms=list_array(hashes.astype(np.int32), bounds),
        n_words=words.counts * (np.diff(bounds) > 0),
    )


def build_feature_rows(features: pa.Table, terms: np.ndarray) -> SparseRows:
    """Build sparse rows from the output of `describe`, with one column for each of `terms`."""
    hashes, bounds = to_ragged(features["terms"])
    positions, columns = _known(hashes, terms)
    return _rows(
        columns,
        np.searchsorted(bounds, positions, side="right") - 1,
        features["n_words"].to_numpy(),
    )


def is_predictive(
    toxic_counts: np.ndarray,
    n_toxic: int,
    corpus_counts: np.ndarray,
    n_texts: int,
    prior: float,
) -> np.ndarray:
    """Return a mask of terms that are significantly more frequent in toxic documents and strongly predictive alone."""
    toxic_rate = toxic_counts / n_toxic
    corpus_rate = (corpus_counts + 0.5) / n_texts
    # Lower bound: however low the observed count, the toxic fraction of the corpus contains the term at the toxic rate.
    corpus_rate = np.maximum(corpus_rate, prior * toxic_rate)
    log_likelihood_ratio = n_toxic * (
        toxic_rate * np.log(toxic_rate / corpus_rate) - toxic_rate + corpus_rate
    )
    return (log_likelihood_ratio >= MIN_EVIDENCE) & (
        prior * toxic_rate / corpus_rate >= prior**0.5
    )


def minimise_risk(
    positive: SparseRows,
    unlabelled: SparseRows,
    n_terms: int,
    prior: float,
    steps: int,
    row_counts: ArrayLike = 1,
) -> np.ndarray:
    """Fit weights to minimise prior * toxic risk + max(0, non-toxic risk), weighting unlabelled rows by `row_counts`.

    For a score s, the loss is -log(s) for a toxic text and 2s for a non-toxic one. The two balance at even odds, and
    the second is bounded, so a slightly overestimated prior cannot make the estimated non-toxic risk arbitrarily negative.
    Term weights are non-negative, so padding a toxic text with harmless words cannot cancel its toxic ones.
    """
    weights = np.append(np.zeros(n_terms), np.log(prior / (1 - prior)))
    optimizer = Adam(weights, rate=0.1)
    rng = np.random.default_rng(0)
    weight_decay = 0.01 * prior / len(positive)

    def apply_dropout(rows: SparseRows) -> SparseRows:
        return SparseRows(
            rows.columns,
            rows.values * (rng.random(len(rows.values)) >= DROPOUT),
            rows.bounds,
        )

    for _ in range(steps):
        gradient = risk_gradient(
            apply_dropout(positive),
            apply_dropout(unlabelled),
            row_counts,
            weights,
            prior,
        )
        gradient[:-1] += weight_decay * weights[:-1]
        optimizer.step(gradient)
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights


def risk_gradient(
    positive: SparseRows,
    unlabelled: SparseRows,
    row_counts: ArrayLike,
    weights: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Compute the gradient of the risk described in `minimise_risk`."""

    def backpropagate(rows: SparseRows, margin_grads: np.ndarray) -> np.ndarray:
        entry_grads = np.repeat(margin_grads, np.diff(rows.bounds)) * rows.values
        return np.append(
            np.bincount(rows.columns, entry_grads, len(weights) - 1), margin_grads.sum()
        )

    positive_scores = sigmoid(_margins(positive, weights))
    unlabelled_scores = sigmoid(_margins(unlabelled, weights))
    row_counts = np.broadcast_to(row_counts, len(unlabelled))
    positive_weight = prior / len(positive)
    unlabelled_weights = row_counts / row_counts.sum()
    gradient = positive_weight * backpropagate(positive, positive_scores - 1)
    if unlabelled_weights @ unlabelled_scores > prior * positive_scores.mean():
        gradient += 2 * backpropagate(
            unlabelled, unlabelled_weights * unlabelled_scores * (1 - unlabelled_scores)
        )
        gradient -= (
            2
            * positive_weight
            * backpropagate(positive, positive_scores * (1 - positive_scores))
        )
    return gradient


def _score_texts(texts: pa.Array, terms: np.ndarray, weights: np.ndarray) -> pa.Array:
    words = WordBatch(texts, UNPUNCTUATED)
    hashes, text_indices = _hash_terms(words)
    positions, columns = _known(hashes, terms)
    return struct_array(
        score=sigmoid(
            _margins(_rows(columns, text_indices[positions], words.counts), weights)
        )
    )


def _hash_terms(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return 31-bit hashes of all words and of the stems of longer words, with the text index of each hash."""
    text_indices = bounds_to_row_indices(words.bounds)
    has_stem = words.ends - words.starts > STEM_BYTES
    hashes = np.concatenate([words.hashes(), ~words.hashes(STEM_BYTES)[has_stem]])
    return (hashes >> 33).astype(np.int32), np.concatenate(
        [text_indices, text_indices[has_stem]]
    )


def _document_frequencies(
    documents: DataFrame, terms: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return each term's document frequency and the total document count. Each task emits one vector of counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for text_slice in text_slices(batch["text"]):
                hashes, _ = to_ragged(
                    describe(batch["text"][text_slice]).field("terms")
                )
                totals[:-1] += np.bincount(
                    _known(hashes, terms)[1], minlength=len(terms)
                )
            totals[-1] += len(batch)
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    partial_counts = documents.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "place long, texts long"
    )
    indices, sums = partial_counts.groupBy("place").sum("texts").toArrow().columns
    totals = np.bincount(indices.to_numpy(), sums.to_numpy(), len(terms) + 1)
    return totals[:-1], int(totals[-1])


def _known(hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in `hashes` that match one of `terms`, and the index of each matched term."""
    term_indices = pc.index_in(pa.array(hashes), pa.array(terms))
    return (
        np.flatnonzero(term_indices.is_valid().to_numpy(zero_copy_only=False)),
        term_indices.drop_null().to_numpy(),
    )


def _rows(
    columns: np.ndarray, text_indices: np.ndarray, n_words: np.ndarray
) -> SparseRows:
    """Build length-normalized sparse rows, since longer texts are more likely to contain any term by chance."""
    columns, _, bounds = count_per_row(columns, text_indices, len(n_words))
    return SparseRows(
        columns, np.repeat((1 + n_words / 200) ** -0.5, np.diff(bounds)), bounds
    )


def _margins(rows: SparseRows, weights: np.ndarray) -> np.ndarray:
    return reduce_rows(weights[rows.columns] * rows.values, rows.bounds) + weights[-1]
