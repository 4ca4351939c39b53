"""Eigenvalues and eigenvectors of a positive semi-definite integer matrix, from its exact characteristic polynomial.

Matrices are numpy arrays of Python integers. Polynomials are lists of coefficients in ascending order of degree.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import numpy as np

# Roots are isolated to this many bits of relative precision, then refined by another `_GUARD_BITS`.
SEPARATION_BITS = 128
_GUARD_BITS = 64
_INVERSE_ITERATIONS = 3
# Minimum gap to the nearest root, relative to the largest root, at which double precision is enough for the solver.
_MIN_ROOT_GAP = Fraction(1, 1 << 20)
_RESIDUAL_ITERATIONS = 6
_RESIDUAL_BITS = 80


class Root(NamedTuple):
    """A polynomial root, accurate well beyond double precision, and its multiplicity."""

    value: Fraction
    multiplicity: int


def select_primes(matrix: np.ndarray) -> list[int]:
    """Select primes whose product exceeds twice any coefficient, each small enough for 64-bit dot products."""
    size = len(matrix)
    # Eigenvalues are non-negative, so the absolute coefficients sum to the product of all (1 + eigenvalue).
    bound = 2 * (2 + int(matrix.trace()) // size) ** size
    candidate = (1 << (62 - size.bit_length()) // 2) - 1
    divisors = np.arange(3, math.isqrt(candidate) + 1, 2)
    primes, product = [], 1
    while product <= bound:
        if (candidate % divisors).all():
            primes.append(candidate)
            product *= candidate
        candidate -= 2
    return primes


def characteristic_polynomials_mod_primes(
    matrix: np.ndarray, primes: list[int]
) -> np.ndarray:
    """Compute the characteristic polynomial modulo each prime, one row per prime.

    Reduces the matrix to Hessenberg form, then applies the recurrence over leading principal submatrices given by
    cofactor expansion along the last column.
    """
    forms = _hessenberg_forms(matrix, primes)
    moduli = np.array(primes)[:, None]
    size = len(matrix)
    minors = np.zeros((len(primes), size + 1, size + 1), np.int64)
    minors[:, 0, 0] = 1
    subdiagonal_products = np.ones((len(primes), size), np.int64)
    for col in range(size):
        prefix = slice(col + 1)
        subdiagonal_products[:, :col] = (
            subdiagonal_products[:, :col] * forms[:, col, col - 1, None] % moduli
        )
        weights = forms[:, prefix, col] * subdiagonal_products[:, prefix] % moduli
        minors[:, col + 1, 1:] = minors[:, col, :-1]
        minors[:, col + 1, prefix] -= np.einsum(
            "pb,pbc->pc", weights, minors[:, prefix, prefix]
        )
        minors[:, col + 1] %= moduli
    return minors[:, size]


def crt_reconstruct(residues: Mapping[int, list[int]]) -> list[int]:
    """Reconstruct the smallest-magnitude integers with the given residues, using the Chinese remainder theorem."""
    product = math.prod(residues)
    basis = [product // prime * pow(product // prime, -1, prime) for prime in residues]
    sums = (
        sum(map(int.__mul__, basis, column))
        for column in zip(*residues.values(), strict=True)
    )
    return [(total + product // 2) % product - product // 2 for total in sums]


def positive_roots(polynomial: list[int]) -> Iterator[Root]:
    """Yield the positive roots, in descending order, of a monic polynomial whose roots are all real and non-negative.

    For such a polynomial Descartes' rule of signs counts the roots above a point exactly, so bisection isolates them.
    """
    upper_bound = Fraction(1 << abs(polynomial[-2]).bit_length())
    intervals = [(Fraction(0), upper_bound, _count_sign_changes(polynomial), 0)]
    while intervals:
        low, high, n_above_low, n_above_high = intervals.pop()
        n_roots = n_above_low - n_above_high
        middle = (low + high) / 2
        if n_roots == 1:
            yield Root(_refine_root(polynomial, low, high, n_above_high), 1)
        elif n_roots and _has_converged(low, high):
            yield Root(middle, n_roots)
        elif n_roots:
            n_above_middle = _count_roots_above(polynomial, middle)
            intervals += [
                (low, middle, n_above_low, n_above_middle),
                (middle, high, n_above_middle, n_above_high),
            ]


def eigenpairs(
    matrix: np.ndarray, roots: Iterator[Root]
) -> Iterator[tuple[Fraction, np.ndarray]]:
    """Yield `multiplicity` (eigenvalue, eigenvector) pairs for each root, using inverse iteration.

    Eigenvectors are orthonormal, with their largest-magnitude entry positive. The matrix shifted by a root is nearly
    singular, so repeated solves converge to that root's eigenspace. `roots` must contain all positive roots in
    descending order; the exact gaps between them determine the precision the solver needs.
    """
    rng, max_root, previous, clustered_vectors = (
        np.random.default_rng(0),
        0,
        math.inf,
        [],
    )
    for root, next_root in pairwise(chain(roots, [Root(Fraction(0), 0)])):
        max_root = max(max_root, root.value)
        gap = min(previous - root.value, root.value - next_root.value)
        starts = rng.standard_normal((root.multiplicity, len(matrix)))
        if root.multiplicity == 1 and gap >= _MIN_ROOT_GAP * max_root:
            vectors = [_null_vector_by_doubles(matrix, root.value, gap, starts[0])]
        else:
            clustered_vectors += _null_vectors_by_decimals(
                matrix, root.value, starts, clustered_vectors
            )
            vectors = [
                vector.astype(float)
                for vector in clustered_vectors[-root.multiplicity :]
            ]
        for vector in vectors:
            yield root.value, vector * np.sign(vector[np.abs(vector).argmax()])
        previous = root.value


def _null_vector_by_doubles(
    matrix: np.ndarray, root: Fraction, gap: Fraction, vector: np.ndarray
) -> np.ndarray:
    """Run residual inverse iteration (Neumaier, 1985). Residuals are exact, so the solver's rounding errors decay."""
    shifted = matrix.astype(float) - np.identity(len(matrix)) * float(
        root + _MIN_ROOT_GAP * gap
    )
    for _ in range(_RESIDUAL_ITERATIONS):
        scaled = np.array(
            [int(entry) for entry in np.ldexp(vector, _RESIDUAL_BITS)], object
        )
        residual = (matrix @ scaled * root.denominator - scaled * root.numerator) / (
            root.denominator << _RESIDUAL_BITS
        )
        vector = vector - np.linalg.solve(shifted, residual.astype(float))
        vector /= np.linalg.norm(vector)
    return vector


def _null_vectors_by_decimals(
    matrix: np.ndarray, root: Fraction, starts: np.ndarray, earlier: list[np.ndarray]
) -> list[np.ndarray]:
    """Run inverse iteration at the root's precision, orthogonalising each vector against the previous ones.

    The system is never exactly singular: rational eigenvalues of an integer matrix are integers, and a `Root` never is.
    """
    vectors = []
    with decimal.localcontext(
        prec=(int(matrix.trace()).bit_length() + 2 * (SEPARATION_BITS + _GUARD_BITS))
        // 3
    ):
        shift = decimal.Decimal(root.numerator) / root.denominator
        lu, permutation = _factorise(matrix - np.identity(len(matrix), object) * shift)
        for start in starts:
            vector = np.array([decimal.Decimal(entry) for entry in start])
            for _ in range(_INVERSE_ITERATIONS):
                vector = _solve(lu, vector[permutation])
                for other in earlier + vectors:
                    vector = vector - other * (other @ vector)
                vector = vector / (vector @ vector).sqrt()
            vectors.append(vector)
    return vectors


def _hessenberg_forms(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Reduce the matrix to upper Hessenberg form modulo each prime, using similarity transforms."""
    forms = np.array([matrix % prime for prime in primes], np.int64)
    indices = np.arange(len(primes))
    moduli = np.array(primes)[:, None]
    for column in range(len(matrix) - 2):
        row, below = column + 1, slice(column + 2, None)
        pivots = row + (forms[:, row:, column] != 0).argmax(axis=1)
        forms[indices, row], forms[indices, pivots] = (
            forms[indices, pivots],
            forms[indices, row],
        )
        forms[indices, :, row], forms[indices, :, pivots] = (
            forms[indices, :, pivots],
            forms[indices, :, row],
        )
        pivot_prime_pairs = zip(forms[:, row, column].tolist(), primes, strict=True)
        inverses = np.array(
            [
                pivot_value and pow(pivot_value, -1, prime)
                for pivot_value, prime in pivot_prime_pairs
            ]
        )
        factors = forms[:, below, column] * inverses[:, None] % moduli
        # Loop over primes for cache locality. In numpy, floor division by a scalar is faster than modulo.
        for form, row_factors, prime in zip(forms, factors, primes, strict=True):
            block = form[below, column:] - row_factors[:, None] * form[row, column:]
            np.subtract(block, block // prime * prime, out=form[below, column:])
            form[:, row] = (
                form[:, row] + np.einsum("rc,c->r", form[:, below], row_factors)
            ) % prime
    return forms


def _clear_denominator(polynomial: list[int], point: Fraction) -> list[int]:
    """Scale the roots by the denominator of `point`, a power of two. Returns coefficients, highest degree first."""
    bits = point.denominator.bit_length() - 1
    return [
        coefficient << bits * i for i, coefficient in enumerate(reversed(polynomial))
    ]


def _evaluate_scaled(polynomial: list[int], point: Fraction) -> int:
    """Evaluate the polynomial at `point`, scaled by `point.denominator ** degree`."""
    value, numerator = 0, point.numerator
    for coefficient in _clear_denominator(polynomial, point):
        value = value * numerator + coefficient
    return value


def _count_sign_changes(coefficients: list[int]) -> int:
    signs = (coefficient > 0 for coefficient in coefficients if coefficient)
    return sum(left != right for left, right in pairwise(signs))


def _count_roots_above(polynomial: list[int], point: Fraction) -> int:
    """Count roots above a positive `point`. Dividing them by it first reduces the Taylor shift to prefix sums."""
    scaled = _clear_denominator(polynomial, point)
    shifted = [
        coefficient * point.numerator ** (len(scaled) - i)
        for i, coefficient in enumerate(scaled, 1)
    ]
    for end in range(len(shifted), 1, -1):
        shifted[:end] = accumulate(shifted[:end])
    return _count_sign_changes(shifted)


def _has_converged(low: Fraction, high: Fraction) -> bool:
    return high - low < min(low / (1 << SEPARATION_BITS + _GUARD_BITS), 1)


def _refine_root(
    polynomial: list[int], low: Fraction, high: Fraction, n_roots_above: int
) -> Fraction:
    """Refine the single root in (low, high], which has `n_roots_above` larger roots, by quadratic interval refinement.

    A Newton step selects one of many equal subintervals. If exact sign checks confirm that it brackets the root, the
    number of subintervals is squared; otherwise the interval is bisected.
    """

    def is_below_root(point: Fraction) -> bool:
        value = _evaluate_scaled(polynomial, point)
        return value != 0 and (value < 0) != n_roots_above % 2

    derivative = [power * coefficient for power, coefficient in enumerate(polynomial)][
        1:
    ]
    bits = 2
    while not _has_converged(low, high):
        middle = (low + high) / 2
        step = (high - low) / (1 << bits)
        max_steps = 1 << bits - 1
        slope = (
            _evaluate_scaled(derivative, middle) * middle.denominator * step.numerator
        )
        n_steps = (
            -_evaluate_scaled(polynomial, middle) * step.denominator // (slope or 1)
        )
        guess = middle + step * max(-max_steps, min(n_steps, max_steps - 1))
        if is_below_root(guess) and not is_below_root(guess + step):
            low = guess
            high = guess + step
            bits = min(2 * bits, _GUARD_BITS)
        else:
            low, high = (middle, high) if is_below_root(middle) else (low, middle)
            bits = max(bits // 2, 2)
    return (low + high) / 2


def _factorise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """LU-factorise in place with partial pivoting. Returns the combined LU matrix and the row permutation."""
    permutation = np.arange(len(matrix))
    for step in range(len(matrix) - 1):
        swap = [step, step + np.abs(matrix[step:, step]).argmax()]
        trailing = slice(step + 1, None)
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[trailing, step] /= matrix[step, step]
        matrix[trailing, trailing] -= np.outer(
            matrix[trailing, step], matrix[step, trailing]
        )
    return matrix, permutation


def _solve(lu: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for row in range(len(vector)):
        vector[row] -= lu[row, :row] @ vector[:row]
    for row in reversed(range(len(vector))):
        vector[row] = (vector[row] - lu[row, row + 1 :] @ vector[row + 1 :]) / lu[
            row, row
        ]
    return vector
