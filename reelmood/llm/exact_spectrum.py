"""Leading eigenvalues and eigenvectors of an integer scatter matrix.

The characteristic polynomial is computed in exact arithmetic, so the rank is exact and small
eigenvalues are not lost next to much larger ones. Matrices are symmetric positive semidefinite
NumPy arrays of Python integers. Polynomial coefficients are listed in descending order of degree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelmood.functions.batches import matrix_to_lists, lists_to_matrix
from reelmood.runtime import share

# Relative precision of roots in bits; roots that agree to this precision count as a repeated root.
ROOT_BITS = 96
# Inverse iteration offsets its shift by this fraction of the trace to keep the matrix nonsingular.
PERTURBATION = 2.0**-46
MAX_ITERATIONS = 12
CONVERGENCE_TOLERANCE = 1e-15
VECTOR_BITS = 60


class Root(NamedTuple):
    value: Fraction
    multiplicity: int


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, k: int
) -> tuple[list[Fraction], np.ndarray]:
    """Return up to ``k`` positive eigenvalues, descending, and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    eigenvalues = []
    eigenvectors = np.zeros((len(matrix), 0))
    for root in largest_roots(characteristic_polynomial(spark, matrix), k):
        n_vectors = min(root.multiplicity, k - len(eigenvalues))
        basis = _null_space(matrix, root.value, n_vectors, eigenvectors)
        largest_entries = basis[np.abs(basis).argmax(axis=0), np.arange(n_vectors)]
        eigenvalues += [root.value] * n_vectors
        eigenvectors = np.hstack([eigenvectors, basis * np.sign(largest_entries)])
    return eigenvalues, eigenvectors


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Compute the polynomial modulo many primes on executors; combine by Chinese remaindering."""
    # Each coefficient is a sum of principal minors, each bounded by the product of its diagonal.
    bound = math.prod(1 + entry for entry in matrix.diagonal())
    # The dot product of two rows of residues must fit in 63 bits.
    primes = _primes_below(1 << (63 - len(matrix).bit_length()) // 2, product=2 * bound)
    broadcast_inputs = share(spark, (matrix, primes))

    @F.arrow_udf("array<long>")
    def compute_residues(prime_indices: pa.Array) -> pa.Array:
        int_matrix, moduli = broadcast_inputs.value
        return matrix_to_lists(
            np.array(
                [
                    polynomial_modulo(int_matrix, moduli[i])
                    for i in prime_indices.tolist()
                ]
            )
        )

    residues = lists_to_matrix(
        spark.range(len(primes)).select(compute_residues("id")).toArrow().column(0)
    )
    broadcast_inputs.destroy()
    modulus = math.prod(primes)
    crt_basis = np.array(
        [modulus // p * pow(modulus // p, -1, p) for p in primes], object
    )
    return ((crt_basis @ residues.astype(object) + bound) % modulus - bound).tolist()


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo ``prime`` using the Hessenberg recurrence."""
    hessenberg = _hessenberg(matrix, prime)
    size = len(matrix)
    leading_polys = np.zeros((size + 1, size + 1), np.int64)
    leading_polys[0, -1] = 1
    subdiagonal_products = np.zeros(0, np.int64)
    for row in range(size):
        subdiagonal_products = np.append(
            subdiagonal_products * hessenberg[row, row - 1] % prime, 1
        )
        factors = hessenberg[: row + 1, row] * subdiagonal_products % prime
        leading_polys[row + 1] = (
            np.roll(leading_polys[row], -1) - factors @ leading_polys[: row + 1]
        ) % prime
    return leading_polys[size]


def largest_roots(polynomial: list[int], k: int) -> Iterator[Root]:
    """Yield positive roots in descending order until ``k`` are found, counting multiplicity.

    All roots are real, so Descartes' rule of signs gives the exact number above any point. Intervals
    are bisected using that count until a root is isolated, then using the sign of the polynomial.
    """
    rank = max(i for i, coefficient in enumerate(polynomial) if coefficient)
    reduced = polynomial[: rank + 1]
    intervals = [(Fraction(0), rank, Fraction(-reduced[1]), 0)] if rank else []
    while intervals:
        low, n_above_low, high, n_above_high = intervals.pop()
        n_roots = n_above_low - n_above_high
        midpoint = (low + high) / 2
        if not n_roots or n_above_high >= k:
            continue
        if (high - low) * 2**ROOT_BITS <= low:
            yield Root(high, n_roots)
            continue
        expansion = _taylor_coefficients(reduced, midpoint)
        if n_roots == 1:
            n_above_mid = n_above_high + (next(expansion) * (-1) ** n_above_high < 0)
        else:
            n_above_mid = sum(
                a != b for a, b in pairwise(term > 0 for term in expansion if term)
            )
        intervals += [
            (low, n_above_low, midpoint, n_above_mid),
            (midpoint, n_above_mid, high, n_above_high),
        ]


def _primes_below(limit: int, product: int) -> list[int]:
    """Collect the largest primes below an even ``limit`` until their product exceeds ``product``."""
    divisors = np.arange(3, math.isqrt(limit) + 1, 2)
    odd_numbers = range(limit - 1, 0, -2)
    candidates = (
        n for n in odd_numbers if pow(2, n - 1, n) == 1 and (n % divisors).all()
    )
    primes = []
    while product:
        primes.append(next(candidates))
        product //= primes[-1]
    return primes


def _hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce ``matrix`` to upper Hessenberg form modulo ``prime`` by similarity transforms."""
    reduced = (matrix % prime).astype(np.int64)
    for row in range(1, len(reduced) - 1):
        nonzero = np.flatnonzero(reduced[row:, row - 1])
        if not len(nonzero):
            continue
        swap = [row, row + nonzero[0]]
        below = slice(row + 1, None)
        reduced[swap] = reduced[swap[::-1]]
        reduced[:, swap] = reduced[:, swap[::-1]]
        factors = (
            reduced[below, row - 1] * pow(int(reduced[row, row - 1]), -1, prime) % prime
        )
        reduced[below] = (reduced[below] - np.outer(factors, reduced[row])) % prime
        reduced[:, row] = (reduced[:, row] + reduced[:, below] @ factors) % prime
    return reduced


def _taylor_coefficients(polynomial: list[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the Taylor coefficients at a dyadic point, lowest order first."""
    numerator = point.numerator
    bits = point.denominator.bit_length() - 1
    quotient = [coefficient << bits * i for i, coefficient in enumerate(polynomial)]
    while quotient:
        *quotient, remainder = accumulate(
            quotient, lambda acc, term: acc * numerator + term
        )
        yield remainder


def _null_space(
    matrix: np.ndarray, root: Fraction, n_vectors: int, known_vectors: np.ndarray
) -> np.ndarray:
    """Return orthonormal null vectors of ``matrix - root * I``, orthogonal to ``known_vectors``.

    Each step of inverse iteration uses the exact residual (Neumaier, SINUM 22, 1985), so rounding
    errors in the solver slow convergence but do not change the limit.
    """
    float_matrix = matrix.astype(float)
    shifted_matrix = float_matrix - (
        float(root) + PERTURBATION * float_matrix.trace()
    ) * np.eye(len(matrix))
    basis = np.random.default_rng(known_vectors.shape[1]).uniform(
        -1, 1, (len(matrix), n_vectors)
    )
    for _ in range(MAX_ITERATIONS):
        int_basis = np.ldexp(basis, VECTOR_BITS).astype(np.int64).astype(object)
        int_residual = (
            matrix @ int_basis * root.denominator - int_basis * root.numerator
        )
        residual = (int_residual / (root.denominator << VECTOR_BITS)).astype(float)
        correction = np.linalg.solve(shifted_matrix, residual)
        basis = np.linalg.qr(np.hstack([known_vectors, basis - correction])).Q[
            :, -n_vectors:
        ]
        if np.abs(correction).max() <= CONVERGENCE_TOLERANCE:
            break
    return basis
