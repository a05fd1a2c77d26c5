"""Singular values and right singular vectors of a small square matrix.

The matrix becomes upper bidiagonal by Householder reflections.  The squares of
its singular values then come from the quotient-difference algorithm with
shifts (dqds), and each direction from a twisted factorisation of the
tridiagonal ``B'B - value``.
"""

from __future__ import annotations

import numpy as np

_NEGLIGIBLE = 1e-31     # of a squared entry, beside the largest
_TINY = 1e-300


def _reflector(x: np.ndarray) -> np.ndarray | None:
    """The unit vector u for which ``x - 2 u (u'x)`` is zero after its first entry."""
    u = x.copy()
    u[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(u)
    return u / size if size > 0 else None


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and V, with ``matrix = U B V'``."""
    a, n = matrix.astype(float), len(matrix)
    v = np.eye(n)
    for k in range(n):
        u = _reflector(a[k:, k])
        if u is not None:
            a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        u = _reflector(a[k, k + 1:]) if k < n - 1 else None
        if u is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _safe_shift(q: list[float], e: list[float]) -> float:
    """A bound that the smallest value is not below: one over the trace of the
    inverse, which a transform without shift yields as it goes."""
    d = q[0]
    total = 0.0
    for i in range(len(q)):
        if d <= 0:
            return 0.0
        total += 1 / d
        if i < len(e):
            d *= q[i + 1] / (d + e[i])
    return 1 / total


def _transform(q: list[float], e: list[float], shift: float):
    """One dqds step, or None where the shift was too large."""
    new_q, new_e = [], []
    d = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        top = d + e[i]
        ratio = q[i + 1] / top if top > 0 else 0.0
        new_q.append(top)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_singular_values(q: list[float], e: list[float]) -> list[float]:
    """Of the bidiagonal matrix whose squared entries are ``q`` and ``e``."""
    found, blocks = [], [(list(q), list(e), 0.0)]
    small = _NEGLIGIBLE * max(max(q), max(e, default=0.0))
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= small), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            shift = _safe_shift(q, e) * (1 - 1e-15)
            after = _transform(q, e, shift)
            while after is None:
                shift = shift / 4 if shift > small else 0.0
                after = _transform(q, e, shift)
            (q, e), shifted = after, shifted + shift
        found.append(q[0] + shifted)
    return found


def _twisted(diagonal: np.ndarray, beside: np.ndarray, value: float, before: list[np.ndarray]):
    """The unit eigenvector of a tridiagonal matrix at ``value``, at right angles
    to the vectors ``before`` that belong to almost the same value."""
    n = len(diagonal)
    a = diagonal - value
    tiny = max(_TINY, 1e-18 * np.abs(diagonal).max())
    down, up = a.copy(), a.copy()       # pivots from the top, and from the bottom
    for i in range(1, n):
        down[i - 1] = down[i - 1] or tiny
        down[i] = a[i] - beside[i - 1] ** 2 / down[i - 1]
    for i in reversed(range(n - 1)):
        up[i + 1] = up[i + 1] or tiny
        up[i] = a[i] - beside[i] ** 2 / up[i + 1]
    for twist in np.argsort(np.abs(down + up - a), kind="stable"):
        z = np.zeros(n)
        z[twist] = 1
        for i in reversed(range(twist)):
            z[i] = -beside[i] / down[i] * z[i + 1]
        for i in range(twist + 1, n):
            z[i] = -beside[i - 1] / up[i] * z[i - 1]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in before:
                z -= other * (other @ z)
        size = np.linalg.norm(z)
        if size > 0.1:      # else almost the same vector again: twist elsewhere
            return z / size
    raise ArithmeticError("no further direction for a repeated value")


def right_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix, falling,
    and their right singular vectors as columns."""
    scale = np.abs(matrix).max(initial=0.0)
    if not scale:
        return np.zeros(min(count, len(matrix))), np.eye(len(matrix))[:, :count]
    main, upper, v = bidiagonalize(matrix / scale)
    small = _NEGLIGIBLE * max((main ** 2).max(), (upper ** 2).max(initial=0.0))
    edges = [0, *(np.flatnonzero(upper ** 2 <= small) + 1), len(main)]
    found = []
    for a, b in zip(edges, edges[1:]):
        q, e = main[a:b], upper[a:b - 1]
        found += [(value, a, b) for value in squared_singular_values(list(q ** 2), list(e ** 2))]
    found = sorted(found, key=lambda f: (-f[0], f[1]))[:count]
    vectors = []
    for i, (value, a, b) in enumerate(found):
        q, e = main[a:b], upper[a:b - 1]
        near = [vectors[j][a:b] for j in range(i)
                if found[j][1] == a and found[j][0] - value <= 1e-3 * found[0][0]]
        z = np.zeros(len(main))
        z[a:b] = _twisted(q ** 2 + np.append(0, e ** 2), q[:-1] * e, value, near)
        vectors.append(z)
    return np.array([f[0] for f in found]) * scale ** 2, v @ np.array(vectors).T
