"""Distribution functions of the families that feature marginals are compared with."""

from __future__ import annotations

import math

import numpy as np

TINY = 1e-300
PRECISION = 1e-15


def normal_share(z: np.ndarray) -> np.ndarray:
    """Probability of a standard normal value up to ``z``."""
    return np.array([0.5 * math.erfc(-x / math.sqrt(2.0)) for x in np.asarray(z, float)])


def _fraction(start: np.ndarray, terms) -> np.ndarray:
    """start + a1 / (b1 + a2 / (b2 + ...)) by Lentz's method; ``terms`` yields the pairs (a, b)."""
    value = np.where(start == 0, TINY, start)
    upper, lower = value.copy(), np.zeros_like(value)
    for a, b in terms:
        lower = b + a * lower
        lower = 1.0 / np.where(lower == 0, TINY, lower)
        upper = b + a / upper
        upper = np.where(upper == 0, TINY, upper)
        step = upper * lower
        value = value * step
        if np.all(np.abs(step - 1.0) < PRECISION * 4):
            break
    return value


def gamma_share(shape: float, x: np.ndarray) -> np.ndarray:
    """Probability of a gamma value (scale 1) up to ``x``: a series below the mean, a continued fraction above."""
    x = np.maximum(np.asarray(x, float), 0.0)
    out = np.zeros_like(x)
    low, high = (x > 0) & (x < shape + 1), x >= shape + 1
    density = lambda v: np.exp(shape * np.log(v) - v - math.lgamma(shape))
    if low.any():
        v = x[low]
        term = np.full_like(v, 1.0 / shape)
        total, k = term.copy(), shape
        while np.any(term > total * PRECISION):
            k += 1
            term = term * v / k
            total += term
        out[low] = total * density(v)
    if high.any():
        v = x[high]
        limit = 1000 + int(20 * math.sqrt(shape))
        terms = ((-i * (i - shape), v + 2 * i + 1 - shape) for i in range(1, limit))
        out[high] = 1.0 - density(v) / _fraction(v + 1 - shape, terms)
    return np.clip(out, 0.0, 1.0)


def beta_share(a: float, b: float, x: np.ndarray) -> np.ndarray:
    """Probability of a beta value up to ``x``, by the continued fraction of the side that converges fast."""
    x = np.clip(np.asarray(x, float), 0.0, 1.0)

    def side(a: float, b: float, v: np.ndarray) -> np.ndarray:
        def terms():
            for m in range(1000 + int(20 * math.sqrt(a + b))):
                yield -(a + m) * (a + b + m) * v / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
                yield (m + 1) * (b - m - 1) * v / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0

        scale = np.exp(a * np.log(v) + b * np.log1p(-v) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)) / a
        return scale / _fraction(np.ones_like(v), terms())

    out = np.where(x >= 1.0, 1.0, 0.0)
    near = (x > 0) & (x < 1) & (x <= (a + 1) / (a + b + 2))
    far = (x > 0) & (x < 1) & ~near
    if near.any():
        out[near] = side(a, b, x[near])
    if far.any():
        out[far] = 1.0 - side(b, a, 1.0 - x[far])
    return np.clip(out, 0.0, 1.0)
