"""Exact integer matrix products by Strassen's recursion, for tiles of a few thousand rows."""

from __future__ import annotations

import numpy as np

#: A side this short is multiplied directly.
LEAF = 256
#: Up to here every sum of products is exact in double precision, where matrix products are fastest.
_EXACT = 1 << 53


def _peak(a: np.ndarray) -> int:
    return max(int(a.max()), -int(a.min())) if a.size else 0


def _leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if _peak(a) * _peak(b) * a.shape[1] < _EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _multiply(a: np.ndarray, b: np.ndarray, levels: int) -> np.ndarray:
    """Seven half-size products in place of eight; all sides are divisible by ``2 ** levels``."""
    if not levels:
        return _leaf(a, b)
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    out = np.empty((2 * m, 2 * n), np.int64)
    p = _multiply(a11 + a22, b11 + b22, levels - 1)
    out[:m, :n] = p
    out[m:, n:] = p
    p = _multiply(a21 + a22, b11, levels - 1)
    out[m:, :n] = p
    out[m:, n:] -= p
    p = _multiply(a11, b12 - b22, levels - 1)
    out[:m, n:] = p
    out[m:, n:] += p
    p = _multiply(a22, b21 - b11, levels - 1)
    out[:m, :n] += p
    out[m:, :n] += p
    p = _multiply(a11 + a12, b22, levels - 1)
    out[:m, :n] -= p
    out[:m, n:] += p
    out[m:, n:] += _multiply(a21 - a11, b11 + b12, levels - 1)
    out[:m, :n] += _multiply(a12 - a22, b21 + b22, levels - 1)
    return out


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices of any shape, padded with zeros to sides that can be halved.

    Sums inside the recursion may wrap around, which cancels out; an entry of the result that could
    pass 64 bits raises ``OverflowError``.
    """
    if _peak(a) * _peak(b) * max(a.shape[1], 1) >= 1 << 63:
        raise OverflowError("the product may pass 64 bits")
    levels, shortest = 0, min(a.shape[0], b.shape[1])
    while shortest > LEAF and a.shape[1] >> levels > 16:
        shortest, levels = -(-shortest // 2), levels + 1
    unit = 1 << levels

    def padded(x: np.ndarray) -> np.ndarray:
        return np.pad(x, [(0, -side % unit) for side in x.shape]) if unit > 1 else x

    return _multiply(padded(a), padded(b), levels)[:a.shape[0], :b.shape[1]]
