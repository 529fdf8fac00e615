"""Eigenvalues and eigenvectors of an integer covariance matrix, to any precision asked for.

The characteristic polynomial is found exactly: modulo many primes, and from
those remainders by the Chinese remainder theorem. Eigenvalues are its roots,
isolated by counting sign changes in whole numbers, so close or equal
eigenvalues are told apart as surely as distant ones.
"""

from __future__ import annotations

import random
from decimal import Decimal, localcontext

import numpy as np

#: Significant bits of an eigenvalue, and digits in which its eigenvector is solved for.
ROOT_BITS = 110
DIGITS = 70


def _is_prime(n: int) -> bool:
    """Miller-Rabin test; these bases decide every number below 2**31."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        power = pow(base, odd, n)
        if power not in (1, n - 1) and all((power := power * power % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_for(bound: int) -> list[int]:
    """Primes just below 2**31 whose product exceeds ``bound``."""
    chosen, product, candidate = [], 1, 2**31 - 1
    while product <= bound:
        if _is_prime(candidate):
            chosen.append(candidate)
            product *= candidate
        candidate -= 2
    return chosen


def coefficient_bound(matrix: list[list[int]]) -> int:
    """No coefficient of a positive semidefinite matrix's polynomial is larger: they grow
    most when all eigenvalues are equal."""
    size = len(matrix)
    mean = sum(matrix[i][i] for i in range(size)) // size + 1
    return (mean + 1) ** size


def _hessenberg(h: np.ndarray, prime: int) -> np.ndarray:
    """A similar matrix, modulo ``prime``, with zeros below its first subdiagonal."""
    for k in range(len(h) - 2):
        filled = np.flatnonzero(h[k + 1 :, k])
        if not len(filled):
            continue
        pivot, row = k + 1, k + 1 + filled[0]
        h[[pivot, row]] = h[[row, pivot]]
        h[:, [pivot, row]] = h[:, [row, pivot]]
        factors = h[k + 2 :, k] * pow(int(h[pivot, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[pivot] % prime) % prime
        h[:, pivot] = (h[:, pivot] + (h[:, k + 2 :] * factors % prime).sum(axis=1)) % prime
    return h


def polynomial_modulo(matrix: list[list[int]], prime: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo ``prime``, highest power first."""
    size = len(matrix)
    h = _hessenberg(np.array([[entry % prime for entry in row] for row in matrix], np.int64), prime)
    # Row k holds the polynomial of the leading k x k block, lowest power first.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    # chain[i]: product of the subdiagonal entries from column i to the current one.
    chain = np.zeros(size, np.int64)
    for k in range(size):
        if k:
            chain[:k] = chain[:k] * h[k, k - 1] % prime
        chain[k] = 1
        weights = h[: k + 1, k] * chain[: k + 1] % prime
        below = (weights[:, None] * leading[: k + 1] % prime).sum(axis=0)
        leading[k + 1] = (np.roll(leading[k], 1) - below) % prime
    return leading[size, ::-1].tolist()


def combine_remainders(remainders: dict[int, list[int]]) -> list[int]:
    """The signed whole numbers that leave these remainders, given one list per prime."""
    total, product = None, 1
    for prime, found in remainders.items():
        if total is None:
            total = list(found)
        else:
            inverse = pow(product, -1, prime)
            total = [t + product * ((r - t) * inverse % prime) for t, r in zip(total, found)]
        product *= prime
    return [t - product if 2 * t > product else t for t in total]


def _roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``: the sign changes after moving it to zero.

    Descartes' rule is exact here, because a symmetric matrix has real eigenvalues only.
    """
    moved = list(polynomial)
    for end in range(len(moved), 1, -1):
        for j in range(1, end):
            moved[j] += point * moved[j - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The largest ``count`` positive roots, repeated ones as often as they occur, or all if there are fewer.

    ``polynomial`` is the characteristic polynomial of a positive semidefinite matrix.
    """
    zeros = next(i for i, c in enumerate(reversed(polynomial)) if c)
    roots = []
    for rank in range(1, min(count, len(polynomial) - 1 - zeros) + 1):
        # The root lies above low and not above high, both in units of 2**-scale.
        scaled, low, high, scale = polynomial, 0, abs(polynomial[1]) + 1, 0
        while (high - low) << ROOT_BITS > low:
            if high - low == 1:
                low, high, scale = 2 * low, 2 * high, scale + 1
                scaled = [c << power for power, c in enumerate(scaled)]
            middle = (low + high) // 2
            low, high = (middle, high) if _roots_above(scaled, middle) >= rank else (low, middle)
        with localcontext(prec=DIGITS):
            roots.append(Decimal(low + high) / Decimal(2 ** (scale + 1)))
    return roots


def unit_eigenvectors(matrix: list[list[int]], roots: list[Decimal]) -> np.ndarray:
    """One unit eigenvector per root, as rows, each at right angles to those before it.

    Inverse iteration: solving with the nearly singular ``matrix - root`` leaves
    almost only its null space. The largest entry of each vector is positive.
    """
    size, found = len(matrix), []
    with localcontext(prec=DIGITS):
        whole = np.array([[Decimal(entry) for entry in row] for row in matrix], object)
        for rank, root in enumerate(roots):
            seeded = random.Random(rank)
            vector = np.array([Decimal(seeded.random()) + 1 for _ in range(size)], object)
            for _ in range(3):
                vector = _solve(whole - np.diag([root] * size), vector, root.scaleb(-DIGITS))
                for earlier in found:
                    vector = vector - earlier * (earlier @ vector)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector * (1 if max(vector, key=abs) > 0 else -1))
    return np.array([[float(entry) for entry in vector] for vector in found]).reshape(len(found), size)


def _solve(matrix: np.ndarray, right: np.ndarray, tiny: Decimal) -> np.ndarray:
    """Gaussian elimination with row exchange; a pivot of zero counts as ``tiny``."""
    system = np.column_stack([matrix, right])
    size = len(right)
    for k in range(size):
        row = max(range(k, size), key=lambda i: abs(system[i, k]))
        system[[k, row]] = system[[row, k]]
        system[k, k] = system[k, k] or tiny
        factors = system[k + 1 :, k] / system[k, k]
        system[k + 1 :, k:] = system[k + 1 :, k:] - np.outer(factors, system[k, k:])
    solved = np.array([Decimal(0)] * size, object)
    for k in reversed(range(size)):
        solved[k] = (system[k, size] - system[k, k + 1 : size] @ solved[k + 1 :]) / system[k, k]
    return solved
