"""Turning raw scores into probabilities."""

from __future__ import annotations

import numpy as np


def isotonic_steps(weights: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The non-decreasing values closest to ``means``, by pooling neighbours that are out of order."""
    blocks: list[list[float]] = []
    for weight, mean in zip(weights, means):
        blocks.append([float(weight), float(mean), 1])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            w, m, n = blocks.pop()
            last = blocks[-1]
            last[1] = (last[0] * last[1] + w * m) / (last[0] + w)
            last[0] += w
            last[2] += n
    return np.concatenate([np.full(int(n), m) for _, m, n in blocks]) if blocks else np.zeros(0)


def binomial_lower_bound(hits: int, n: int, error: float = 0.05) -> float:
    """The smallest rate that ``hits`` of ``n`` leave plausible (exact, one-sided)."""
    if hits == 0:
        return 0.0
    j = np.arange(hits, n + 1, dtype=float)
    logs = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n + 1, dtype=float)))])
    ways = logs[n] - logs[hits : n + 1] - logs[n - j.astype(int)]
    low, high = 0.0, hits / n
    for _ in range(40):
        p = (low + high) / 2
        tail = np.exp(ways + j * np.log(p) + (n - j) * np.log1p(-p)).sum() if 0 < p < 1 else float(p > 0)
        low, high = (p, high) if tail < error else (low, p)
    return low
