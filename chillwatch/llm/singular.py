"""Singular values and right singular vectors of a small matrix by quotient-difference steps.

The matrix is brought to bidiagonal form by Householder reflections. Shifted
quotient-difference sweeps (dqds) then give every singular value with a small
relative error, the tiny ones included, and a factorisation twisted at its
weakest pivot gives each vector without iterating.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor V of ``matrix = U B V^T`` (rows >= columns)."""
    a = np.array(matrix, float)
    width = a.shape[1]
    right = np.eye(width)
    for k in range(width):
        _reflect(a[k:, k:])
        if k < width - 2:
            w = _reflect(a[k:, k + 1 :].T)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflect(a: np.ndarray) -> np.ndarray:
    """Mirror the rows of ``a`` in place so that only the first entry of its first column stays; the unit normal."""
    w = a[:, 0].copy()
    w[0] += np.copysign(np.linalg.norm(w), w[0])
    size = np.linalg.norm(w)
    if size == 0:
        return w
    w /= size
    a -= 2 * np.outer(w, w @ a)
    a[1:, 0] = 0
    return w


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first."""
    q, e = [float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in upper]
    scale = max(q + e, default=0.0)
    found, shifted = [], 0.0
    while q:
        last = len(q) - 1
        if last == 0 or e[-1] <= _EPS / 8 * (shifted + q[-1]) or e[-1] <= _TINY / _EPS * scale:
            found.append(shifted + q.pop())
            e = e[:-1]
            continue
        # The pivots of an unshifted sweep are 1 / diag((B B^T)^-1): their harmonic sum never passes the least value.
        pivots = _sweep(q, e, 0.0)[2]
        shift = 0.0 if min(pivots) <= 0 else (1 - 4 * len(q) * _EPS) / sum(1 / p for p in pivots)
        if shift <= _EPS * shifted:
            shift = 0.0
        q, e, pivots = _sweep(q, e, shift)
        q = [max(x, 0.0) for x in q]
        shifted += shift
    return np.sort(np.array(found))[::-1]


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential quotient-difference step with its pivots."""
    d = q[0] - shift
    new_q, new_e, pivots = [], [], [d]
    for k, off in enumerate(e):
        total = d + off
        new_q.append(total)
        if total == 0:  # the matrix falls into two here
            new_e.append(0.0)
            d = q[k + 1] - shift
        else:
            ratio = q[k + 1] / total
            new_e.append(off * ratio)
            d = d * ratio - shift
        pivots.append(d)
    return [*new_q, d], new_e, pivots


def _twisted(a2: np.ndarray, b2: np.ndarray, ab: np.ndarray, value: float, skip: int) -> np.ndarray:
    """Solution of (B^T B - value) z = 0 but for one row: the ``skip``-th weakest pivot."""
    n = len(a2)
    s, p = np.empty(n), np.empty(n)
    down, up = np.zeros(n), np.zeros(n)
    floor = _EPS * _EPS * (a2.max() + 1e-300)
    s[0] = -value
    for k in range(n - 1):
        pivot = s[k] + a2[k]
        pivot = pivot if abs(pivot) > floor else floor
        down[k] = ab[k] / pivot
        s[k + 1] = b2[k] / pivot * s[k] - value
    p[-1] = a2[-1] - value
    for k in range(n - 2, -1, -1):
        pivot = b2[k] + p[k + 1]
        pivot = pivot if abs(pivot) > floor else floor
        up[k] = ab[k] / pivot
        p[k] = a2[k] / pivot * p[k + 1] - value
    at = int(np.argsort(np.abs(s + p + value), kind="stable")[skip])
    z = np.zeros(n)
    z[at] = 1
    for k in range(at - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(at, n - 1):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values above rounding and their right singular vectors (columns).

    Vectors of values that lie close together are made orthogonal to each
    other; any rotation of equal ones is as good.
    """
    diagonal, upper, right = bidiagonal(matrix)
    values = squared_singular_values(diagonal, upper)
    rounding = (len(diagonal) * _EPS) ** 2 * values.max(initial=0.0)
    values = values[values > rounding][:count]
    a2, b2, ab = diagonal**2, upper**2, diagonal[:-1] * upper
    full = np.diag(a2 + np.append(0, b2)) + np.diag(ab, 1) + np.diag(ab, -1)
    vectors = np.zeros((len(diagonal), 0))
    for k, value in enumerate(values):
        near = vectors[:, [j for j in range(k) if values[j] - value <= 1e-3 * values[j]]]
        for skip in range(len(diagonal)):
            z = _twisted(a2, b2, ab, value, skip)
            if not near.shape[1]:
                break
            apart = z - near @ (near.T @ z)
            size = np.linalg.norm(apart)
            z = apart / max(size, _TINY)
            z -= near @ (near.T @ z)
            z /= max(np.linalg.norm(z), _TINY)
            if size > 1e-3 and np.linalg.norm(full @ z - value * z) <= 1e-13 * len(z) * values[0] / min(size, 1):
                break
        vectors = np.column_stack([vectors, z])
    return values, right @ vectors
