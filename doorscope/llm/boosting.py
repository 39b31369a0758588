"""Gradient-boosted trees over dense features, and isotonic calibration, in numpy."""

from __future__ import annotations

import numpy as np

TREES, DEPTH, BINS, RATE = 60, 3, 32, 0.2


class BoostedTrees:
    """Binary classifier: trees of fixed depth fitted to the logistic loss over binned features."""

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        share = np.clip(y.mean(), 1e-4, 1 - 1e-4)
        self.base, self.trees = float(np.log(share / (1 - share))), []
        binned, raw = self._binned(x), np.full(len(y), self.base)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-raw))
            self.trees.append(self._tree(binned, y - chance, chance * (1 - chance)))
            raw += self._leaf_values(self.trees[-1], binned)
        return self

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, x.T, strict=True)])

    def _tree(self, x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, ...]:
        """Level by level, every node takes the split with the largest gain. Nodes lie as in a heap."""
        inner = 2**DEPTH - 1
        feature, limit, node = np.zeros(inner, int), np.full(inner, BINS), np.zeros(len(x), int)
        for level in range(DEPTH):
            first, n = 2**level - 1, 2**level
            best = np.full(n, 1e-6)
            for f in range(x.shape[1]):
                key = (node - first) * BINS + x[:, f]
                g = np.bincount(key, gradient, n * BINS).reshape(n, BINS).cumsum(axis=1)
                h = np.bincount(key, weight, n * BINS).reshape(n, BINS).cumsum(axis=1)
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                at = gain.argmax(axis=1)
                top = gain[np.arange(n), at]
                better = np.flatnonzero(top > best)
                best[better] = top[better]
                feature[first + better], limit[first + better] = f, at[better]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > limit[node])
        leaf = node - inner
        leaves = np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        return feature, limit, RATE * leaves

    def _leaf_values(self, tree: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
        feature, limit, leaves = tree
        node, row = np.zeros(len(x), int), np.arange(len(x))
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[row, feature[node]] > limit[node])
        return leaves[node - len(feature)]

    def raw(self, x: np.ndarray) -> np.ndarray:
        """Log-odds before calibration."""
        binned = self._binned(x)
        return self.base + sum(self._leaf_values(t, binned) for t in self.trees)


class Isotonic:
    """Non-decreasing map from scores to probabilities, by pooling adjacent violators."""

    def fit(self, scores: np.ndarray, y: np.ndarray) -> Isotonic:
        values, where = np.unique(scores, return_inverse=True)
        total, hits = np.bincount(where).astype(float), np.bincount(where, y)
        blocks: list[list[float]] = []  # [hits, rows, sum of scores]
        for v, n, k in zip(values, total, hits, strict=True):
            blocks.append([k, n, v * n])
            while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
                last = blocks.pop()
                blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
        self.at = np.array([b[2] / b[1] for b in blocks])
        # One more row of doubt in each block keeps probabilities off 0 and 1.
        self.value = np.maximum.accumulate([(b[0] + y.mean()) / (b[1] + 1) for b in blocks])
        return self

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.at, self.value)
