"""Gradient-boosted trees for small tables of features, scored inside tasks."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Log-loss boosting of full trees of one depth; a node sends ``x > cut`` to the right."""

    depth: int = 3
    rate: float = 0.2
    base: float = 0.0
    features: list[np.ndarray] = field(default_factory=list)
    cuts: list[np.ndarray] = field(default_factory=list)
    values: list[np.ndarray] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray, trees: int = 40, bins: int = 16) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
        score = np.full(len(y), self.base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, curve = p - y, p * (1 - p)
            feature, cut = np.zeros(2**self.depth - 1, np.int64), np.full(2**self.depth - 1, np.inf)
            node = np.zeros(len(y), np.int64)
            for at in range(2**self.depth - 1):
                rows = np.flatnonzero(node == at)
                feature[at], cut[at] = self._best_cut(binned[rows], slope[rows], curve[rows], edges)
                node[rows] = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            leaf = node - (2**self.depth - 1)
            value = -self.rate * np.bincount(leaf, slope, 2**self.depth) / (np.bincount(leaf, curve, 2**self.depth) + 1)
            score += value[leaf]
            self.features.append(feature)
            self.cuts.append(cut)
            self.values.append(value)
        return self

    @staticmethod
    def _best_cut(binned: np.ndarray, slope: np.ndarray, curve: np.ndarray, edges: list[np.ndarray]) -> tuple[int, float]:
        best = (1e-6, 0, np.inf)
        total, weight = slope.sum(), curve.sum()
        for f, edge in enumerate(edges):
            left = np.cumsum(np.bincount(binned[:, f], slope, len(edge) + 1))[: len(edge)]
            held = np.cumsum(np.bincount(binned[:, f], curve, len(edge) + 1))[: len(edge)]
            gain = left**2 / (held + 1) + (total - left) ** 2 / (weight - held + 1) - total**2 / (weight + 1)
            top = int(np.argmax(gain))
            if gain[top] > best[0]:
                best = (float(gain[top]), f, float(edge[top]))
        return best[1], best[2]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of each row."""
        score = np.full(len(x), self.base)
        every = np.arange(len(x))
        for feature, cut, value in zip(self.features, self.cuts, self.values):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[every, feature[node]] > cut[node])
            score += value[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-score))
