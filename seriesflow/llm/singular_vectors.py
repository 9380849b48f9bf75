"""Singular values and right singular vectors of a small matrix, by way of its bidiagonal form.

The matrix becomes bidiagonal by reflections.  The differential qd algorithm with
shifts then finds the singular values, small ones as accurately as large ones, and
a factorisation from both ends that meets at a twist gives the vector of each.
"""

from __future__ import annotations

import numpy as np

TINY = np.finfo(float).tiny
SMALL = (4 * np.finfo(float).eps) ** 2  # share of a squared singular value that is left out


def reflector(x: np.ndarray) -> np.ndarray:
    """A unit vector v (or zeros), so that x - 2 v (v.x) has only a first entry."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length > 0 else v


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, right): matrix = left B right.T, where left and right are orthogonal."""
    a, n = matrix.astype(float), matrix.shape[1]
    right = np.eye(n)
    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One step of the qd algorithm on squared entries: the new q and e, and the differences d."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d[0] = q[0] - shift
    for k in range(len(e)):
        new_q[k] = d[k] + e[k]
        ratio = q[k + 1] / new_q[k] if new_q[k] > TINY else 0.0
        new_e[k] = e[k] * ratio
        d[k + 1] = d[k] * ratio - shift
    new_q[-1] = d[-1]
    return new_q, new_e, d


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Those of an upper bidiagonal matrix, largest first."""
    found, blocks = [], [(diagonal ** 2, above ** 2, 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            split = np.flatnonzero(e <= SMALL * (shifted + np.minimum(q[:-1], q[1:])))
            if len(split):
                at = split[-1] + 1
                blocks.append((q[:at], e[:at - 1], shifted))
                q, e = q[at:], e[at:]
                continue
            q, e, d = qd_step(q, e, 0.0)
            if d.min() > TINY:
                # The reciprocals of d add up to those of all values, so none is below this bound.
                bound = (1 - 1e-12) / (1 / d).sum()
                closer = qd_step(q, e, bound)
                if closer[2].min() >= 0:
                    q, e, shifted = closer[0], closer[1], shifted + bound
        found.append(shifted + q[0])
    return np.sort(found)[::-1]


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors (columns) of a bidiagonal matrix for squared singular values, largest first.

    The vector of a value starts where the factorisations from the top and from the
    bottom disagree least.  Where values are close, it must also stand upright
    on the vectors before it; if it doesn't, it starts elsewhere.
    """
    q, e, cross, n = diagonal ** 2, above ** 2, diagonal[:-1] * above, len(diagonal)
    least = TINY + np.finfo(float).eps * SMALL * q.max(initial=0)

    def pivot(x: float) -> float:
        return x if abs(x) > least else least

    vectors = np.zeros((n, 0))
    for value in values:
        down, up = np.empty(n), np.empty(n)
        top, bottom = np.empty(max(n - 1, 0)), np.empty(max(n - 1, 0))
        down[0], up[-1] = -value, q[-1] - value
        for k in range(n - 1):
            top[k] = pivot(down[k] + q[k])
            down[k + 1] = e[k] * (down[k] / top[k]) - value
        for k in range(n - 2, -1, -1):
            bottom[k] = pivot(e[k] + up[k + 1])
            up[k] = q[k] * (up[k + 1] / bottom[k]) - value
        best = np.zeros(n)
        for start in np.argsort(np.abs(down + up + value), kind="stable"):
            z = np.zeros(n)
            z[start] = 1
            for k in range(start - 1, -1, -1):
                z[k] = -cross[k] / top[k] * z[k + 1]
            for k in range(start, n - 1):
                z[k + 1] = -cross[k] / bottom[k] * z[k]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= vectors @ (vectors.T @ z)
            if np.linalg.norm(z) > np.linalg.norm(best):
                best = z
            if np.linalg.norm(best) > 0.1:
                break
        best /= np.linalg.norm(best)
        vectors = np.column_stack([vectors, best - vectors @ (vectors.T @ best)])
    return vectors


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest squared singular values of a matrix with at least as many rows as columns, and their vectors."""
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.zeros(0), np.zeros((matrix.shape[1], 0))
    diagonal, above, right = bidiagonal(matrix / scale)
    values = squared_singular_values(diagonal, above)[:count]
    return values * scale ** 2, right @ twisted_vectors(diagonal, above, values)
