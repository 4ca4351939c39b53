"""Document quality scoring with a factorisation machine (Rendle, 2010).

Each feature has a linear weight and a latent vector, and pairwise interactions are dot products of those vectors.
The features are hashed words, structural text statistics, and hashed metadata.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from polyloom.llm.arrays import (
    count_per_row,
    list_array,
    to_ragged,
    reduce_rows,
    bounds_to_row_indices,
    run_bounds,
    struct_array,
)
from polyloom.llm.corpus import map_text_batches, with_struct_fields
from polyloom.llm.training import (
    SampleLimit,
    SparseRows,
    collect_examples,
    sample_documents,
    sigmoid,
)
from polyloom.llm.words import LOWER_CASE, WordBatch, gram_hashes

HASH_BITS = 17

# Byte classes whose frequencies are features: uppercase, digits, prose punctuation, other punctuation, newlines.
_PROSE_PUNCTUATION = ".,;:'\"()-?"
_BYTE_CLASSES = [
    chars.encode()
    for chars in (
        string.ascii_uppercase,
        string.digits,
        _PROSE_PUNCTUATION,
        "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
        "\n",
    )
]
_NUM_STATISTICS = len(_BYTE_CLASSES) + 7


@dataclass
class FactorisationMachine:
    """Model parameters: a bias and one table row per feature, holding its linear weight followed by its latent vector."""

    bias: float
    table: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds for each row."""
        return self._forward(rows)[0]

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        steps: int,
    ) -> FactorisationMachine:
        """Minimise logistic loss with mini-batch AdaGrad. With no training rows, every margin is zero."""
        if not len(rows):
            return cls(0.0, np.zeros((n_features, 1 + rank), np.float32))
        batch_size = 64
        learning_rate = 0.2
        weight_decay = 1e-4
        rng = np.random.default_rng(0)
        model = cls(0.0, np.zeros((n_features, 1 + rank), np.float32))
        seen_features = np.unique(rows.columns)
        model.table[seen_features, 1:] = rng.normal(0, 0.05, (len(seen_features), rank))
        grad_sq_sums = np.full_like(model.table, 1e-3)
        bias_grad_sq_sum = 1e-3
        for _ in range(steps):
            batch_indices = rng.integers(len(rows), size=batch_size)
            batch = rows.take(batch_indices)
            margins, terms, sums = model._forward(batch)
            errors = ((sigmoid(margins) - labels[batch_indices]) / batch_size).astype(
                np.float32
            )
            row_indices = bounds_to_row_indices(batch.bounds)
            entry_grads = sums[row_indices] - terms
            entry_grads[:, 0] = 1
            entry_grads *= (errors[row_indices] * batch.values)[:, None]

            order = np.argsort(batch.columns, kind="stable")
            feature_bounds = run_bounds(batch.columns[order])
            active_features = batch.columns[order[feature_bounds[:-1]]]
            gradient = (
                reduce_rows(entry_grads[order], feature_bounds)
                + weight_decay * model.table[active_features]
            )
            grad_sq_sums[active_features] += gradient * gradient
            model.table[active_features] -= (
                learning_rate * gradient / np.sqrt(grad_sq_sums[active_features])
            )
            bias_grad_sq_sum += float(errors.sum()) ** 2
            model.bias -= learning_rate * float(errors.sum()) / bias_grad_sq_sum**0.5
        return model

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, computing pairwise interactions in linear time as (square of sum - sum of squares) / 2."""
        terms = self.table.take(rows.columns, axis=0) * rows.values[:, None]
        sums = reduce_rows(terms, rows.bounds)
        sum_of_squares = reduce_rows(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.bounds
        )
        interactions = 0.5 * (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares)
        return (self.bias + sums[:, 0] + interactions).astype(np.float64), terms, sums


@dataclass(frozen=True)
class QualityClassifier:
    """A factorisation machine and the names of the metadata columns it uses as features."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata_cols: Sequence[str] = (),
        sample_limit: SampleLimit = SampleLimit(),
        rank: int = 7,
        steps: int = 400,
    ) -> QualityClassifier:
        """Train on a sample of the labelled documents, capped by `sample_limit`.

        `labels` has the columns `doc_id` and `label` (1 for high quality). Numeric `metadata_cols` are bucketed by
        order of magnitude and the rest are categorical, with null as its own category. With no labelled documents,
        every score is 0.5.
        """

        def extract_batch_features(
            texts: pa.Array, hashed_metadata: pa.Array
        ) -> pa.Array:
            rows = _extract_features(texts, hashed_metadata)
            return struct_array(
                columns=list_array(rows.columns, rows.bounds),
                values=list_array(rows.values, rows.bounds),
            )

        sample = sample_documents(
            documents.select(*{"doc_id", "text", *metadata_cols}), labels, sample_limit
        )
        features = map_text_batches(
            extract_batch_features,
            "columns array<int>, values array<float>",
            _hash_metadata(sample, metadata_cols),
        )
        examples = collect_examples(sample, features)
        rows = SparseRows(
            to_ragged(examples["columns"])[0], *to_ragged(examples["values"])
        )
        n_features = (1 << HASH_BITS) + _NUM_STATISTICS
        return cls(
            FactorisationMachine.fit(
                rows, examples["label"].to_numpy(), n_features, rank, steps
            ),
            (*metadata_cols,),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, the probability that a document is high quality.

        Every row is scored regardless of its id, including empty texts. Texts are never truncated. Empty input produces
        empty output. Input columns are preserved, except that an existing `score` is replaced.
        """

        def score_batch(texts: pa.Array, hashed_metadata: pa.Array) -> pa.Array:
            return struct_array(
                score=sigmoid(
                    self.machine.margins(_extract_features(texts, hashed_metadata))
                )
            )

        return with_struct_fields(
            documents,
            map_text_batches(
                score_batch, "score double", _hash_metadata(documents, self.metadata)
            ),
        )


def _hash_metadata(documents: DataFrame, metadata_cols: Sequence[str]) -> Column:
    def hash_column(name: str) -> Column:
        value = documents[name]
        if isinstance(documents.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(1 + F.abs(value.cast("double"))))
        return F.pmod(
            F.xxhash64(F.lit(name), value.cast("string")), F.lit(1 << HASH_BITS)
        )

    return F.array(*map(hash_column, metadata_cols)).cast("array<int>")


def _extract_features(texts: pa.Array, hashed_metadata: pa.Array) -> SparseRows:
    """Build a sparse feature vector for each text from its hashed words, metadata and statistics.

    Word features are the square roots of the relative term frequencies, so they form a unit vector.
    """
    words = WordBatch(texts, LOWER_CASE)
    hashes = words.hashes()
    columns, counts, bounds = count_per_row(
        hashes >> (64 - HASH_BITS), bounds_to_row_indices(words.bounds), len(texts)
    )
    term_freqs = counts / np.repeat(words.counts, np.diff(bounds))
    statistics = _compute_text_statistics(
        words, hashes, np.diff(bounds), reduce_rows(term_freqs, bounds, np.maximum)
    )

    metadata = to_ragged(hashed_metadata)[0].reshape(len(texts), -1)
    stat_columns = np.broadcast_to(
        (1 << HASH_BITS) + np.arange(_NUM_STATISTICS), statistics.shape
    )
    fixed_columns = np.hstack([metadata, stat_columns])
    fixed_values = np.hstack([np.ones(metadata.shape), statistics])
    n_fixed = fixed_columns.shape[1]
    insert_positions = np.repeat(bounds[1:], n_fixed)
    return SparseRows(
        np.insert(columns.astype(np.int32), insert_positions, fixed_columns.ravel()),
        np.insert(
            np.sqrt(term_freqs, dtype=np.float32),
            insert_positions,
            fixed_values.ravel(),
        ),
        bounds + n_fixed * np.arange(len(bounds)),
    )


def _compute_text_statistics(
    words: WordBatch,
    hashes: np.ndarray,
    n_distinct_words: np.ndarray,
    max_term_freq: np.ndarray,
) -> np.ndarray:
    """Compute structural features at roughly unit scale. Ratios are smoothed because they are noisy for short texts."""
    n_words = words.counts + 10
    n_bytes = np.diff(words.text_bounds) + 50
    starts, bounds = words.windows(3)
    distinct_trigram_bounds = count_per_row(
        gram_hashes(hashes, 3)[starts] >> 32,
        bounds_to_row_indices(bounds),
        len(n_words),
    )[2]
    return np.column_stack(
        [
            *(
                3 * np.sqrt(words.count_bytes(byte_class) / n_bytes)
                for byte_class in _BYTE_CLASSES
            ),
            np.log1p(words.counts) / 5,
            np.log1p(reduce_rows(words.ends - words.starts, words.bounds) / n_words),
            3
            * reduce_rows(
                (words.ends - words.starts <= 3).astype(np.int32), words.bounds
            )
            / n_words,
            3 * (words.counts - n_distinct_words) / n_words,
            3 * max_term_freq * words.counts / n_words,
            3 * (np.diff(bounds) - np.diff(distinct_trigram_bounds)) / n_words,
            3
            * reduce_rows(
                (hashes[starts] == hashes[starts + 1]).astype(np.int32), bounds
            )
            / n_words,
        ]
    )
