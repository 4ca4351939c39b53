"""Test exact eigendecomposition against known spectra and rational arithmetic, and whitening against NumPy."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from polyloom.llm import spectrum, whitening
from polyloom.llm.whitening import Whitening, characteristic_polynomial
from tests.llm.texts import with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>"


def charpoly_by_crt(matrix):
    primes = spectrum.select_primes(matrix)
    residues = spectrum.characteristic_polynomials_mod_primes(matrix, primes).tolist()
    return spectrum.crt_reconstruct(dict(zip(primes, residues, strict=True)))


def charpoly_by_traces(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm."""
    coefficients, product = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        product = matrix @ (
            product + coefficients[-1] * np.identity(len(matrix), object)
        )
        coefficients.append(-product.trace() // step)
    return coefficients[::-1]


def make_matrix_with_eigenvalues(*eigenvalues):
    """Return a dense 4x4 integer matrix with the given eigenvalues scaled by four, and its eigenvectors as rows."""
    hadamard = np.array(
        [[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object
    )
    return (
        hadamard @ np.diag(np.array(eigenvalues, object)) @ hadamard,
        hadamard.astype(float) / 2,
    )


@given(
    st.integers(1, 7),
    st.lists(st.sampled_from([0, 0, 0, 1, -1, 7, -(10**12)]), min_size=35, max_size=35),
)
def test_characteristic_polynomial_is_exact(size, entries):
    rows = np.array(entries[: 5 * size], object).reshape(5, size)
    assert charpoly_by_crt(rows.T @ rows) == charpoly_by_traces(rows.T @ rows)


def test_zero_pivot_is_swapped_only_for_affected_prime():
    matrix = np.array([[9, 5, 1, 2], [5, 8, 3, 0], [1, 3, 7, 7], [2, 0, 7, 30]], object)
    expected = [
        [coefficient % prime for coefficient in charpoly_by_traces(matrix)]
        for prime in (2, 3, 5, 7)
    ]
    assert (
        spectrum.characteristic_polynomials_mod_primes(matrix, [2, 3, 5, 7]).tolist()
        == expected
    )


def test_distributed_characteristic_polynomial_matches_reference(spark, monkeypatch):
    rows = np.random.default_rng(0).integers(-(10**6), 10**6, (30, 12)).astype(object)
    monkeypatch.setattr(whitening, "_CELLS_PER_TASK", 500)
    assert characteristic_polynomial(spark, rows.T @ rows) == charpoly_by_traces(
        rows.T @ rows
    )


def test_roots_equal_in_double_precision_get_distinct_eigenvectors():
    matrix, vectors = make_matrix_with_eigenvalues(10**25 + 1, 10**25, 1, 0)
    pairs = list(
        spectrum.eigenpairs(matrix, spectrum.positive_roots(charpoly_by_crt(matrix)))
    )
    assert [round(value * 10**20) for value, _ in pairs] == [
        4 * 10**20 * value for value in (10**25 + 1, 10**25, 1)
    ]
    assert np.abs([vector for _, vector in pairs] @ vectors.T) == pytest.approx(
        np.eye(3, 4), abs=1e-15
    )


def test_repeated_root_gets_orthonormal_eigenspace_basis():
    matrix, _ = make_matrix_with_eigenvalues(8, 8, 8, 2)
    roots = list(spectrum.positive_roots(charpoly_by_crt(matrix)))
    assert [(float(value), multiplicity) for value, multiplicity in roots] == [
        (32, 3),
        (8, 1),
    ]
    values, vectors = map(
        np.array, zip(*spectrum.eigenpairs(matrix, iter(roots)), strict=True)
    )
    assert vectors @ matrix.astype(float) @ vectors.T == pytest.approx(
        np.diag(values.astype(float)), abs=1e-13
    )


@given(
    st.lists(
        st.sampled_from([0, 1, 2, 3, 4, 2**20, 2**20 + 1, 2**20 + 2, 10**30]),
        min_size=4,
        max_size=4,
    )
)
def test_repeated_clustered_and_separated_roots_get_orthonormal_eigenvectors(
    eigenvalues,
):
    matrix, expected_vectors = make_matrix_with_eigenvalues(*eigenvalues)
    pairs = list(
        spectrum.eigenpairs(matrix, spectrum.positive_roots(charpoly_by_crt(matrix)))
    )
    assert [round(value) for value, _ in pairs] == sorted(
        (4 * value for value in eigenvalues if value), reverse=True
    )
    vectors = np.array([vector for _, vector in pairs]).reshape(-1, 4)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(pairs)), abs=1e-15)
    for value, vector in pairs:
        other_vectors = expected_vectors[
            [4 * other != round(value) for other in eigenvalues]
        ]
        assert np.abs(other_vectors @ vector).max(initial=0) < 1e-15


def test_well_separated_roots_skip_decimal_factorisation(monkeypatch):
    rows = np.random.default_rng(2).integers(-200, 200, (400, 80))
    matrix = (rows.T @ rows).astype(object)
    monkeypatch.delattr(spectrum, "_factorise")
    values, vectors = zip(
        *spectrum.eigenpairs(matrix, spectrum.positive_roots(charpoly_by_crt(matrix))),
        strict=True
    )
    expected_values, expected_vectors = np.linalg.eigh(matrix.astype(float))
    assert list(map(float, values)) == pytest.approx(expected_values[::-1], rel=1e-12)
    assert np.abs(np.array(vectors) @ expected_vectors[:, ::-1]) == pytest.approx(
        np.eye(80), abs=1e-11
    )


def test_whitening_matches_numpy_on_distinct_valid_vectors(frame):
    rng = np.random.default_rng(1)
    valid = (
        (rng.standard_normal((200, 9)) @ rng.standard_normal((9, 9)) + 3000)
        .astype(np.float32)
        .tolist()
    )
    valid += [valid[0]] * 100 + [valid[1][:4], [], [-0.0, -0.001]]
    invalid = [None, [1.0, None], [math.nan] * 9, [math.inf] * 12]
    rows = [
        *enumerate(valid),
        (None, valid[2]),
        (0, valid[0]),
        *((-1, vector) for vector in invalid),
    ]
    embeddings = with_clashing_columns(frame(SCHEMA, *rows)).withColumns(
        {"x": F.lit("x"), "whitened": F.lit("old")}
    )
    model = Whitening.fit(embeddings, 4)
    result = model.transform(embeddings).collect()

    def quantise(vector):
        return [math.floor(256 * entry) for entry in vector] + [0] * (9 - len(vector))

    distinct = np.unique([quantise(vector) for vector in valid], axis=0)
    variances, directions = (
        part[..., :-5:-1] for part in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    centred = np.array([quantise(row.embedding) for row in result]) * len(
        distinct
    ) - distinct.sum(axis=0)
    expected = (
        centred
        / len(distinct)
        @ (directions * np.sign(np.diag(model.components @ directions)))
        / variances**0.5
    )
    assert (
        model.n == len(distinct) == 203
        and len(result) == len(valid) + 2
        and result[0].x == "x"
    )
    assert np.array([row.whitened for row in result]) == pytest.approx(
        expected, abs=1e-6
    )
    assert [row.deviation for row in result] == (centred.astype(object) ** 2).sum(
        axis=1
    ).tolist()
    assert (
        model.explained() == pytest.approx(variances / distinct.var(axis=0).sum())
        and model.identity_error() < 1e-12
    )
    assert (
        Whitening.fit(embeddings.repartition(5), 4).components == model.components
    ).all()


def test_large_values_sum_exactly_and_deviation_is_null_on_long_overflow(frame):
    embeddings = frame(
        SCHEMA,
        (1, [2.0**54, 0.0]),
        (2, [-(2.0**54), 0.0]),
        (3, [0.0, 1.0]),
        (4, [0.0, -1.0]),
    )
    model = Whitening.fit(embeddings, 4)
    assert list(map(Fraction, model.variances)) == [2**123, 2**15]
    result = model.transform(embeddings).orderBy("vec_id").collect()
    assert [row.deviation for row in result] == [None, None, 2**20, 2**20]
    assert np.abs([row.whitened for row in result]) == pytest.approx(
        2**0.5 * np.eye(2)[[0, 0, 1, 1]]
    )


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_fewer_than_two_distinct_vectors_have_no_components(frame, vectors):
    embeddings = frame(SCHEMA, *enumerate(vectors))
    model = Whitening.fit(embeddings, 4)
    assert (model.explained(), model.identity_error()) == ([], 0)
    expected = [([], 0) for vector in vectors if vector is not None]
    assert (
        model.transform(embeddings).select("whitened", "deviation").collect()
        == expected
    )


@pytest.mark.parametrize(
    "vectors", [[], [[1.0, 2.0]], [[1e15, 0.5], [-3e14, 0.25], [7.0, -2.0]]]
)
def test_reloaded_model_transforms_new_embeddings_identically(
    spark, frame, tmp_path, vectors
):
    fitted = Whitening.fit(frame("embedding array<double>", *zip(vectors)), 2, grid=64)
    fitted.save(spark, str(tmp_path))
    loaded = Whitening.load(spark, str(tmp_path))
    new_df = frame("embedding array<double>", ([0.3, -4.0],), ([9.0],))
    assert loaded.scatter.tolist() == fitted.scatter.tolist()
    assert (loaded.explained(), loaded.identity_error()) == (
        fitted.explained(),
        fitted.identity_error(),
    )
    assert loaded.transform(new_df).collect() == fitted.transform(new_df).collect()
    with pytest.raises(FileExistsError):
        fitted.save(spark, str(tmp_path))
