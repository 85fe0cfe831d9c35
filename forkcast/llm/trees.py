"""Histogram gradient-boosted trees for a label of 0 or 1."""

from __future__ import annotations

import numpy as np

from forkcast.llm.labelled import sigmoid


class BoostedTrees:
    """Gradient-boosted trees for a 0/1 label.  A tree is complete and lies in
    three arrays by level, so that all rows walk down it together: node i has
    the children 2i+1 and 2i+2."""

    def __init__(self, depth: int = 4, trees: int = 60, rate: float = 0.2, bins: int = 64, smoothing: float = 5.0):
        self.depth, self.trees, self.rate, self.bins, self.smoothing = depth, trees, rate, bins, smoothing

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        inner, n_features = 2**self.depth - 1, x.shape[1]
        self.feature = np.zeros((self.trees, inner), dtype=np.int64)
        self.above = np.full((self.trees, inner), np.inf)
        self.leaf = np.zeros((self.trees, inner + 1))
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.base = float(np.log(share / (1 - share)))
        if len(set(y.tolist())) < 2:
            return self
        cuts = [np.unique(np.quantile(column, np.arange(1, self.bins) / self.bins)) for column in x.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
        margin = np.full(len(y), self.base)
        for t in range(self.trees):
            p = sigmoid(margin)
            slope, bend = y - p, p * (1 - p)
            node = np.zeros(len(y), dtype=np.int64)
            for level in range(self.depth):
                first, width = 2**level - 1, 2**level
                gain, sides = np.zeros((n_features, width, self.bins)), []
                for f in range(n_features):
                    at = (node - first) * self.bins + binned[f]
                    g, h = (np.bincount(at, w, width * self.bins).reshape(width, -1).cumsum(1) for w in (slope, bend))
                    value = lambda a, b: a * a / (b + self.smoothing)
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain[f] = value(g, h) + value(all_g - g, all_h - h) - value(all_g, all_h)
                    gain[f, :, len(cuts[f]):] = 0
                for k in range(width):
                    f, b = np.unravel_index(gain[:, k].argmax(), gain[:, k].shape)
                    if gain[f, k, b] > 1e-6:
                        self.feature[t, first + k], self.above[t, first + k] = f, cuts[f][b]
                node = self._down(x, t, node)
            at = node - inner
            g, h = (np.bincount(at, w, inner + 1) for w in (slope, bend))
            self.leaf[t] = self.rate * g / (h + self.smoothing)
            margin += self.leaf[t][at]
        return self

    def _down(self, x: np.ndarray, t: int, node: np.ndarray) -> np.ndarray:
        return 2 * node + 1 + (x[np.arange(len(x)), self.feature[t][node]] > self.above[t][node])

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        margin = np.full(len(x), self.base)
        for t in range(self.trees):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = self._down(x, t, node)
            margin += self.leaf[t][node - 2**self.depth + 1]
        return sigmoid(margin)
