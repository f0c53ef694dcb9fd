"""Singular values and right singular vectors of a small square matrix, through its bidiagonal form.

The matrix is reduced to an upper bidiagonal one by Householder reflections. The
squared singular values then come from the differential quotient-difference
transform with shifts (dqds), which keeps even the small ones accurate, and each
vector from a twisted factorisation at its value.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, superdiagonal, and the reflections from the right (unit vectors, first one first)."""
    a = np.array(matrix, float)
    n = len(a)
    right = []

    def reflect(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v
    for k in range(n):
        v = reflect(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflect(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first.

    Every shift is a lower bound of the smallest value left (one over the sum
    of the inverses of all), so the quotients stay positive and no digits cancel.
    """
    q, e = (diagonal ** 2).tolist(), (above ** 2).tolist()
    floor = 1e-40 * max([*q, *e, 0.0])
    if not floor:
        return np.zeros(len(q))
    q = [max(v, floor) for v in q]
    found, shifted = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= _EPS ** 2 * (shifted + q[-1]):
            found.append(shifted + q.pop())
            if e:
                e.pop()
            continue
        column = inverses = 1 / q[0]
        for i in range(1, len(q)):
            column = (1 + e[i - 1] * column) / q[i]
            inverses += column
        shift = (1 - 4 * len(q) * _EPS) / inverses
        if shift <= _EPS * shifted:
            shift = 0.0
        while True:
            d, new_q, new_e = q[0] - shift, [], []
            for i in range(len(e)):
                new_q.append(d + e[i])
                ratio = q[i + 1] / new_q[-1] if new_q[-1] > 0 else -1.0
                new_e.append(e[i] * ratio)
                d = d * ratio - shift
                if d < 0 or ratio < 0:
                    break
            if d >= 0 and len(new_e) == len(e):
                break
            shift = shift / 2 if shift > _EPS * shifted else 0.0    # rounding made the bound too large
        q, e, shifted = [*new_q, max(d, floor * _EPS)], new_e, shifted + shift
    return np.sort(found)[::-1]


def _twisted(q: np.ndarray, ratio: np.ndarray, value: float) -> np.ndarray:
    """Eigenvector of L D L' (``q`` the diagonal D, ``ratio`` below that of L) at ``value``, from its best twist."""
    n, tiny = len(q), 1e-300 + _EPS ** 2 * value
    down, up = np.empty(n), np.empty(n)
    lower, upper = np.empty(n - 1), np.empty(n - 1)
    down[0] = -value
    for i in range(n - 1):
        pivot = (down[i] + q[i]) or tiny
        lower[i] = q[i] * ratio[i] / pivot
        down[i + 1] = lower[i] * ratio[i] * down[i] - value
    up[-1] = q[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = (q[i] * ratio[i] ** 2 + up[i + 1]) or tiny
        upper[i] = q[i] * ratio[i] / pivot
        up[i] = up[i + 1] * q[i] / pivot - value
    twist = int(np.argmin(np.abs(down + up + value)))
    z = np.zeros(n)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -lower[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -upper[i] * z[i]
    return z / np.linalg.norm(z)


def singular_pairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest squared singular values and their right singular vectors (columns, orthonormal).

    Vectors of values too close to tell apart are made orthogonal to each other; any such basis is right.
    """
    diagonal, above, right = bidiagonal(matrix)
    n = len(diagonal)
    scale = max(np.abs(diagonal).max(initial=0.0), np.abs(above).max(initial=0.0))
    cuts = np.flatnonzero(np.abs(above) <= _EPS * scale) + 1   # independent blocks
    pairs = []
    for first, last in zip([0, *cuts], [*cuts, n]):
        d = np.where(np.abs(diagonal[first:last]) < 1e-18 * scale, 1e-18 * scale, diagonal[first:last])
        b = above[first:last - 1]
        block: list[tuple[float, np.ndarray]] = []
        for value in squared_singular_values(d, b)[:k]:
            near = [z for other, z in block if other - value <= 1e-6 * other]
            z = _twisted(d ** 2, b / d[:-1], value) if scale else np.eye(last - first)[len(block)]
            z = _apart(z, near, d, b, value) if near else z
            block.append((value, z))
        pairs += [(value, np.concatenate((np.zeros(first), z, np.zeros(n - last)))) for value, z in block]
    pairs.sort(key=lambda pair: -pair[0])
    vectors = np.stack([z for _, z in pairs[:k]], axis=1) if n else np.zeros((0, 0))
    for at in range(len(right) - 1, -1, -1):
        v = right[at]
        vectors[at + 1:] -= 2 * np.outer(v, v @ vectors[at + 1:])
    return np.array([value for value, _ in pairs[:k]]), vectors


def _apart(z: np.ndarray, near: list[np.ndarray], d: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """Inverse iteration from ``z`` among the vectors orthogonal to ``near``."""
    others = np.stack(near, axis=1)
    form = np.diag(d) + np.diag(b, 1)
    shifted = form.T @ form - value * (1 + 4 * _EPS) * np.eye(len(d))
    z = z + 1e-3 * np.cos(np.arange(1, len(z) + 1) ** 2)    # so that something is left if z is one of the others
    for _ in range(4):
        z = z - others @ (others.T @ z)
        z = z - others @ (others.T @ z)
        z = np.linalg.solve(shifted, z / np.linalg.norm(z))
    z = z - others @ (others.T @ z)
    z = z / np.linalg.norm(z)
    z = z - others @ (others.T @ z)
    return z / np.linalg.norm(z)
