"""Gradient-boosted classification trees for small training sets, in NumPy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classifier: a sum of shallow regression trees, fitted to the gradient of the log-loss.

    Features are cut into at most ``bins`` ranges.  Trees are complete, stored
    as flat arrays: node ``i`` has children ``2i + 1`` and ``2i + 2``.
    """

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32):
        self.trees, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.start, self.feature, self.limit, self.value = 0.0, [], [], []

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
        cells = binned + np.arange(rows.shape[1]) * self.bins
        mean = labels.mean().clip(1e-3, 1 - 1e-3)
        self.start = float(np.log(mean / (1 - mean)))
        margin = np.full(len(rows), self.start)
        inner = 2**self.depth - 1
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-margin))
            gradient, weight = labels - chance, np.maximum(chance * (1 - chance), 1e-6)
            feature, limit = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
            value, node = np.zeros(2 * inner + 1), np.zeros(len(rows), dtype=np.int64)
            for i in range(2 * inner + 1):
                here = np.flatnonzero(node == i)
                if not len(here):
                    continue
                total, mass = gradient[here].sum(), weight[here].sum()
                value[i] = self.rate * total / (mass + 1)
                if i >= inner:
                    continue
                flat, size = cells[here].ravel(), rows.shape[1] * self.bins
                left = np.bincount(flat, np.repeat(gradient[here], rows.shape[1]), size).reshape(-1, self.bins).cumsum(axis=1)
                left_mass = np.bincount(flat, np.repeat(weight[here], rows.shape[1]), size).reshape(-1, self.bins).cumsum(axis=1)
                gain = left**2 / (left_mass + 1) + (total - left) ** 2 / (mass - left_mass + 1)
                for f, e in enumerate(edges):
                    gain[f, len(e):] = -np.inf
                f, b = np.unravel_index(np.argmax(gain), gain.shape)
                if gain[f, b] > total**2 / (mass + 1) + 1e-6:
                    feature[i], limit[i] = f, edges[f][b]
                node[here] = 2 * i + 1 + (rows[here, feature[i]] > limit[i])
            self.feature.append(feature)
            self.limit.append(limit)
            self.value.append(value)
            margin += value[node]
        return self

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class."""
        out, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            out += value[node]
        return out
