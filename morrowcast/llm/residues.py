"""Exact integer matrix multiplication at float32 speed, using a residue number system.

Modulo a prime below 256, every factor lies within 125 of zero, so a sum of 1,024 products stays below 2 ** 24 and is
exact in float32. The Chinese remainder theorem reconstructs the signed result from one matrix product per prime.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# The largest primes below 256. Together they cover all 64-bit results.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)

_TERMS_PER_BATCH = 1024


def _max_row_norm(matrix: np.ndarray) -> float:
    return math.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=float).max())


@dataclass(frozen=True)
class ResidueSystem:
    """Represents integers by their residues modulo each of the ``primes``."""

    primes: tuple[int, ...]

    @classmethod
    def covering(cls, left: np.ndarray, right: np.ndarray) -> ResidueSystem:
        """Return the smallest system that covers the Cauchy-Schwarz bound on the inner products of these rows."""
        bound = _max_row_norm(left) * _max_row_norm(right) * (1 + 1e-9)
        if bound >= 2**63:
            raise OverflowError(
                "The inner products may exceed 64 bits; use a smaller scale"
            )
        return cls(
            next(
                PRIMES[:n]
                for n in range(1, len(PRIMES) + 1)
                if math.prod(PRIMES[:n]) > 4 * bound
            )
        )

    def encode(self, matrix: np.ndarray) -> np.ndarray:
        """Return the zero-centered residues of ``matrix``, with shape (primes, rows, components)."""
        residues = np.empty((len(self.primes), *matrix.shape), np.float32)
        for channel, prime in zip(residues, self.primes):
            channel[:] = matrix % prime
            channel[channel > prime // 2] -= prime
        return residues

    def inner_products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact inner product of every encoded left row with every encoded right row.

        Uses the explicit Chinese remainder theorem (Bernstein and Sorenson 2007). With M the product of the primes, the
        result is the sum of ``digit * M / prime`` minus a multiple of M. It lies within M / 4 of zero, so rounding the
        sum of ``digit / prime`` gives that multiple, including its sign, and intermediate sums can safely overflow. The
        result is int32 if M / 4 fits in 32 bits, and int64 otherwise.
        """
        modulus = math.prod(self.primes)
        shape = (left.shape[1], right.shape[1])
        dtype = np.int32 if modulus < 2**33 else np.int64
        total = np.zeros(shape, dtype)
        quotients = np.zeros(shape, np.float32)
        for prime, left_residues, right_residues in zip(self.primes, left, right):
            cofactor = modulus // prime
            digits = _matmul_mod(
                _reduce_mod(left_residues * pow(cofactor, -1, prime), prime),
                right_residues,
                prime,
            )
            total += _wrapping_multiply(digits, cofactor, dtype)
            quotients += np.multiply(digits, 1 / prime, out=digits)
        total -= _wrapping_multiply(np.rint(quotients, out=quotients), modulus, dtype)
        return total


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    multiples = values * (1 / prime)
    values -= np.multiply(np.rint(multiples, out=multiples), prime, out=multiples)
    return values


def _matmul_mod(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    """Compute inner products modulo ``prime``, reducing after each batch of terms so sums stay exact in float32."""
    digits = _reduce_mod(
        left[:, :_TERMS_PER_BATCH] @ right[:, :_TERMS_PER_BATCH].T, prime
    )
    for start in range(_TERMS_PER_BATCH, left.shape[1], _TERMS_PER_BATCH):
        terms = slice(start, start + _TERMS_PER_BATCH)
        digits = _reduce_mod(digits + left[:, terms] @ right[:, terms].T, prime)
    return digits


def _wrapping_multiply(values: np.ndarray, factor: int, dtype: type) -> np.ndarray:
    """Multiply integer values by an arbitrarily large factor, wrapping on overflow in ``dtype``."""
    products = values.astype(dtype)
    products *= np.uint64(factor % 2**64).astype(dtype)
    return products
