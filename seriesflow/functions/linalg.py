"""Closed-form pieces of least squares used inside Spark expressions.

`cramer3` solves a 3x3 linear system symbolically, so the same formula can be
evaluated per group as Spark Column arithmetic (no Python in the tasks) or
rendered as SQL text.  `SqlExpr` is the text rendering.
"""

from __future__ import annotations


class SqlExpr:
    """Arithmetic on SQL expression text, for rendering formulas as SQL."""

    def __init__(self, text: str):
        self.text = text

    def _wrap(self, other):
        return other if isinstance(other, SqlExpr) else SqlExpr(repr(float(other)))

    def __add__(self, o):
        return SqlExpr(f"({self.text} + {self._wrap(o).text})")

    def __radd__(self, o):
        return self._wrap(o) + self

    def __sub__(self, o):
        return SqlExpr(f"({self.text} - {self._wrap(o).text})")

    def __rsub__(self, o):
        return self._wrap(o) - self

    def __mul__(self, o):
        return SqlExpr(f"({self.text} * {self._wrap(o).text})")

    def __rmul__(self, o):
        return self._wrap(o) * self

    def __truediv__(self, o):
        return SqlExpr(f"({self.text} / {self._wrap(o).text})")

    def __neg__(self):
        return SqlExpr(f"(-{self.text})")

    def __str__(self):
        return self.text


def det3(m):
    """Determinant of a 3x3 matrix given as nested lists of expressions."""
    return (m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
            - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
            + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0]))


def cramer3(a, r):
    """(det, [num1, num2, num3]) with solution x_i = num_i / det of a x = r."""
    d = det3(a)
    nums = []
    for i in range(3):
        m = [[r[row] if col == i else a[row][col] for col in range(3)] for row in range(3)]
        nums.append(det3(m))
    return d, nums


def centred_system(s, n):
    """Centred normal equations of y on three features plus intercept.

    `s` maps term pairs to sums over rows: s[i] = sum x_i, s['y'] = sum y,
    s[(i, j)] = sum x_i x_j, s[(i, 'y')] = sum x_i y for i, j in 0..2.
    Returns the 3x3 matrix and right-hand side of the slopes.
    """
    def cov(i, j):
        key = (i, j) if (i, j) in s else (j, i)
        return s[key] - s[i] * s[j] / n

    a = [[cov(i, j) for j in range(3)] for i in range(3)]
    r = [s[(i, "y")] - s[i] * s["y"] / n for i in range(3)]
    return a, r
