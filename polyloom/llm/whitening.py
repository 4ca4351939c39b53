"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

Embeddings are quantized to integers, so their scatter matrix is summed without rounding and the fit is independent of
row order and partitioning. Its characteristic polynomial is also exact: tasks compute it modulo many primes, and the
results are combined with the Chinese remainder theorem. Components therefore lose no accuracy when their variances are
very close or far apart. The amount of data collected to the driver does not grow with the row count.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import null_as_false
from polyloom.functions.numeric import is_finite
from polyloom.llm import spectrum
from polyloom.llm.arrays import list_array, struct_array
from polyloom.llm.corpus import with_struct_fields
from polyloom.sources.filesystem import Folder

# Each element c is quantized to the integer floor(QUANTIZATION_SCALE * c).
QUANTIZATION_SCALE = 256

_CELLS_PER_TASK = 1 << 21
_DIGIT_BITS = 32
_MODEL_FILE = "whitening.json"


@dataclass(frozen=True)
class Whitening:
    """A model fitted to `n` distinct integer vectors, with their `sums` and `scatter` (n * n times their covariance).

    `components` are the leading unit eigenvectors of the covariance, one per row, and `variances` their eigenvalues.
    """

    n: int
    sums: np.ndarray
    scatter: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    grid: int = QUANTIZATION_SCALE

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        n_components: int,
        column: str = "embedding",
        grid: int = QUANTIZATION_SCALE,
    ) -> Whitening:
        """Fit up to `n_components` principal components on all rows, deduplicating vectors after quantization.

        Null vectors and those with null or non-finite elements are dropped. Vectors are zero-padded to the maximum
        length, and elements are clamped to the range of a long. Zero-variance directions are excluded, so fewer than
        two distinct vectors yield no components. Components with equal variances get an arbitrary orthogonal basis.
        """
        valid_embeddings = embeddings.filter(_is_finite_vector(column))
        size = valid_embeddings.agg(F.max(F.array_size(column))).first()[0] or 0
        moments = _moments(
            valid_embeddings.select(
                _quantize(column, grid, size).alias("x")
            ).distinct(),
            size,
        )
        n, sums = moments[0, 0], moments[0, 1:]
        scatter = n * moments[1:, 1:] - np.outer(sums, sums)
        eigenpairs = []
        if scatter.trace():
            roots = spectrum.positive_roots(
                characteristic_polynomial(embeddings.sparkSession, scatter)
            )
            eigenpairs = list(islice(spectrum.eigenpairs(scatter, roots), n_components))
        eigenvectors = np.array([vector for _, vector in eigenpairs]).reshape(
            len(eigenpairs), size
        )
        return cls(
            n,
            sums,
            scatter,
            eigenvectors,
            np.array([float(root / n**2) for root, _ in eigenpairs]),
            grid,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a model written by `save`. It produces exactly the same output as the original."""
        state = json.loads(Folder(spark, path).read_text(_MODEL_FILE))
        sums = np.array(state["sums"], object)
        variances = np.array(state["variances"], float)
        scatter = np.array(state["scatter"], object).reshape(len(sums), len(sums))
        components = np.array(state["components"], float).reshape(
            len(variances), len(sums)
        )
        return cls(state["n"], sums, scatter, components, variances, state["grid"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON at full precision. Raise `FileExistsError` if the folder already contains one."""
        folder = Folder(spark, path)
        if folder.exists(_MODEL_FILE):
            raise FileExistsError(f"{folder.uri} already holds a fit")
        folder.write_text(
            _MODEL_FILE, json.dumps(vars(self), default=np.ndarray.tolist)
        )

    @property
    def weights(self) -> np.ndarray:
        """The whitening matrix, which maps a centred vector to its whitened form."""
        return self.components.T / np.sqrt(self.variances)

    def explained(self) -> list[float]:
        """Return the explained variance ratio of each component."""
        return [
            float(Fraction(variance) * self.n**2 / self.scatter.trace())
            for variance in self.variances
        ]

    def identity_error(self) -> float:
        """Return the exact maximum absolute difference between the whitened training covariance and the identity."""
        weights = np.vectorize(Fraction, [object])(self.weights)
        common_denominator = max(
            (weight.denominator for weight in weights.flat), default=1
        )
        int_weights = np.vectorize(int, [object])(weights * common_denominator)
        scale = (self.n * common_denominator) ** 2
        errors = (
            int_weights.T @ self.scatter @ int_weights
            - np.identity(len(self.variances), object) * scale
        )
        return max((abs(error) / scale for error in errors.flat), default=0.0)

    def transform(self, embeddings: DataFrame, column: str = "embedding") -> DataFrame:
        """Add `whitened` (one value per component) and `deviation` (n * n times the squared distance from the mean).

        The deviation is exact, or null if it overflows a long. Invalid rows are dropped and vectors zero-padded as in
        `fit`; elements beyond the fitted length are ignored. All other rows are kept, including duplicates. Existing
        columns are preserved unless they share a name with an added one. No shuffle is required.
        """

        def whiten_batch(vectors: pa.Array) -> pa.Array:
            return self._apply(_as_matrix(vectors, len(self.sums)))

        whiten_udf = F.arrow_udf(whiten_batch, "whitened array<double>, deviation long")
        return with_struct_fields(
            embeddings.filter(_is_finite_vector(column)),
            whiten_udf(_quantize(column, self.grid, len(self.sums))),
        )

    def _apply(self, vectors: np.ndarray) -> pa.Array:
        n = max(self.n, 1)
        max_magnitude = n * _largest(vectors) + _largest(self.sums)
        exact_dtype = np.int64 if max_magnitude < 1 << 63 else object
        centred = vectors.astype(exact_dtype) * n - self.sums.astype(exact_dtype)
        centred_float = centred.astype(float)
        # Sums of squares wrap around at 2^64. A float estimate rules that out; the exact sum then detects long overflow.
        in_range = (centred_float**2).sum(axis=1) < 1.5 * 2**63
        magnitudes = np.abs(centred * in_range[:, None]).astype(np.uint64)
        deviations = (magnitudes**2).sum(axis=1).view(np.int64)
        whitened = centred_float / n @ self.weights
        return struct_array(
            whitened=list_array(
                whitened.ravel(), whitened.shape[1] * np.arange(len(vectors) + 1)
            ),
            deviation=pa.array(deviations, mask=~in_range | (deviations < 0)),
        )


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Compute a scatter matrix's exact polynomial. Primes are split across tasks, as cost grows steeply with size."""

    def compute_residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_primes = [primes[index] for index in batch["id"].to_pylist()]
            yield pa.record_batch(
                {
                    "prime": batch_primes,
                    "residues": spectrum.characteristic_polynomials_mod_primes(
                        matrix, batch_primes
                    ).tolist(),
                }
            )

    primes = spectrum.select_primes(matrix)
    n_partitions = min(
        math.ceil(len(primes) * matrix.size / _CELLS_PER_TASK), len(primes)
    )
    residues = spark.range(len(primes), numPartitions=n_partitions).mapInArrow(
        compute_residues, "prime long, residues array<long>"
    )
    return spectrum.crt_reconstruct(dict(residues.collect()))


def _is_finite_vector(column: str) -> Column:
    return F.forall(column, lambda element: null_as_false(is_finite(element)))


def _quantize(column: str, grid: int, size: int) -> Column:
    quantized = F.transform(
        F.slice(column, 1, size), lambda element: F.floor(element.cast("double") * grid)
    )
    return F.concat(
        quantized, F.array_repeat(F.lit(0).cast("long"), size - F.array_size(column))
    )


def _as_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), size)


def _largest(integers: np.ndarray) -> int:
    return max(int(integers.max(initial=0)), -int(integers.min(initial=0)))


def _moments(vectors: DataFrame, size: int) -> np.ndarray:
    """Sum the outer products of (1, x) over all `x`. Partial sums are shuffled as 32-bit digits to avoid overflow."""
    upper_indices = np.triu_indices(size + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(upper_indices[0]), object)
        for batch in batches:
            rows = np.insert(_as_matrix(batch["x"], size), 0, 1, axis=1)
            # Doubles multiply fastest, and are exact as long as every sum stays below 2^53.
            rows = rows.astype(
                float if _largest(rows) ** 2 * len(rows) < 1 << 53 else object
            )
            totals += np.array(
                [int(product) for product in (rows.T @ rows)[upper_indices]], object
            )
        signs = np.sign(totals).astype(np.int64)
        magnitudes = np.abs(totals)
        digit_index = 0
        while len(cells := np.flatnonzero(magnitudes)):
            digits = signs[cells] * (magnitudes[cells] % (1 << _DIGIT_BITS)).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "cell": cells,
                    "place": np.full(len(cells), digit_index),
                    "digit": digits,
                }
            )
            magnitudes = magnitudes >> _DIGIT_BITS
            digit_index = digit_index + 1

    digit_sums = (
        vectors.mapInArrow(sum_partition, "cell long, place long, digit long")
        .groupBy("cell", "place")
        .sum("digit")
    )
    moments = np.zeros((size + 1, size + 1), object)
    for cell, digit_index, digit_sum in digit_sums.collect():
        moments[upper_indices[0][cell], upper_indices[1][cell]] += (
            digit_sum << _DIGIT_BITS * digit_index
        )
    moments.T[upper_indices] = moments[upper_indices]
    return moments
