"""Small gradient-boosted trees with monotonic constraints, in numpy.

Fits a binary target on the driver from a bounded sample, then scores batches
of any size from flat node arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    """All trees as arrays over nodes; a leaf leads to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of the target for each row of ``x``."""
        rows = np.arange(len(x))[:, None]
        node = np.tile(self.roots, (len(x), 1))
        for _ in range(self.depth):
            low = x[rows, self.feature[node]] <= self.threshold[node]
            node = np.where(low, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-(self.base + self.value[node].sum(1))))


def _best_split(codes, cells, gradient, hessian, low, high, constraints, penalty, least):
    """Feature, bin, and both leaf values of the best allowed split, or None."""
    width = codes.shape[1] * BINS
    g = np.bincount(cells.ravel(), np.repeat(gradient, codes.shape[1]), width).reshape(-1, BINS)
    h = np.bincount(cells.ravel(), np.repeat(hessian, codes.shape[1]), width).reshape(-1, BINS)
    gl, hl = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
    gr, hr = g.sum(1, keepdims=True) - gl, h.sum(1, keepdims=True) - hl
    left = np.clip(-gl / (hl + penalty), low, high)
    right = np.clip(-gr / (hr + penalty), low, high)
    whole = np.clip(-gradient.sum() / (hessian.sum() + penalty), low, high)

    def loss(g, h, v):
        return g * v + (h + penalty) * v * v / 2

    gain = loss(gradient.sum(), hessian.sum(), whole) - loss(gl, hl, left) - loss(gr, hr, right)
    allowed = (constraints[:, None] * (right - left) >= 0) & (hl >= least) & (hr >= least)
    gain = np.where(allowed, gain, 0)
    f, b = np.unravel_index(np.argmax(gain), gain.shape)
    return (f, b, left[f, b], right[f, b]) if gain[f, b] > 1e-6 else None


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    constraints: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    penalty: float = 1.0,
    least: float = 1.0,
) -> BoostedTrees:
    """Fit the log-odds of ``y`` (0 or 1).

    ``constraints`` holds 1 where the score may only rise with a feature, -1
    where it may only fall, else 0. With one class or no rows at all the model
    is a constant; without rows its probability is a half.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots = []
    if len(np.unique(y)) == 2:
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        codes = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], 1)
        cells = codes + np.arange(x.shape[1]) * BINS
        score = np.full(len(y), base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            gradient, hessian = p - y, p * (1 - p)

            def grow(rows, value, low, high, level):
                at = len(nodes)
                nodes.append([0, np.inf, at, at, rate * value])
                found = level and _best_split(
                    codes, cells[rows], gradient[rows], hessian[rows],
                    low, high, constraints, penalty, least)
                if not found or found[1] >= len(edges[found[0]]):
                    score[rows] += rate * value
                    return at
                f, b, left, right = found
                middle = (left + right) / 2
                lower, upper = codes[rows, f] <= b, codes[rows, f] > b
                first = (low, middle) if constraints[f] > 0 else (middle, high) if constraints[f] < 0 else (low, high)
                second = (middle, high) if constraints[f] > 0 else (low, middle) if constraints[f] < 0 else (low, high)
                a = grow(rows[lower], left, *first, level - 1)
                c = grow(rows[upper], right, *second, level - 1)
                nodes[at] = [f, edges[f][b], a, c, 0.0]
                return at

            roots.append(grow(np.arange(len(y)), 0.0, -np.inf, np.inf, depth))
    table = np.array(nodes, float).reshape(-1, 5)
    return BoostedTrees(
        np.array(roots, np.int64), table[:, 0].astype(np.int64), table[:, 1],
        table[:, 2].astype(np.int64), table[:, 3].astype(np.int64), table[:, 4], depth, base)
