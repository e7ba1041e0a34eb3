"""Gradient-boosted decision trees for a yes-or-no label, in numpy.

Small on purpose: features are cut at quantiles, every tree is complete with a fixed depth, and
leaves hold Newton steps of the log loss. A tree is three arrays, so scoring a batch is a few
vectorised comparisons per tree.
"""

from __future__ import annotations

import numpy as np


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BoostedTrees:
    def __init__(self, depth: int = 3, trees: int = 60, rate: float = 0.2, bins: int = 16, smooth: float = 2.0):
        self.depth, self.trees, self.rate, self.bins, self.smooth = depth, trees, rate, bins, smooth
        self.start, self.grown = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        y = np.asarray(y, float)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        inner = np.linspace(0, 1, self.bins + 1)[1:-1]
        cuts = [np.unique(np.quantile(column, inner)) for column in x.T]
        binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)], 1)
        score = np.full(len(y), self.start)
        for _ in range(self.trees):
            p = _logistic(score)
            tree = self._grow(binned, y - p, p * (1 - p), cuts)
            self.grown.append(tree)
            score += tree[2][self._leaf(x, tree)]
        return self

    def _grow(self, binned, slope, bend, cuts):
        features, limits = [], []
        node = np.zeros(len(slope), int)
        for level in range(self.depth):
            # One histogram of gradients per open node and feature; the best cut splits each node.
            size, width = 1 << level, self.bins
            split_on, limit = np.zeros(size, int), np.full(size, np.inf)
            best, side = np.zeros(size), np.zeros(len(slope), int)
            at_bin = np.full(size, width)
            for f in range(binned.shape[1]):
                place = node * width + binned[:, f]
                g = np.bincount(place, slope, size * width).reshape(size, width)
                h = np.bincount(place, bend, size * width).reshape(size, width)
                left_g, left_h = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
                all_g, all_h = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                gain = (left_g ** 2 / (left_h + self.smooth) + (all_g - left_g) ** 2 / (all_h - left_h + self.smooth)
                        - all_g ** 2 / (all_h + self.smooth))[:, :len(cuts[f])]
                if not gain.shape[1]:
                    continue
                top = gain.argmax(1)
                won = gain[np.arange(size), top] > best + 1e-9
                best[won] = gain[np.arange(size), top][won]
                split_on[won], at_bin[won], limit[won] = f, top[won], cuts[f][top[won]]
            side = binned[np.arange(len(slope)), split_on[node]] > at_bin[node]
            node = node * 2 + side
            features.append(split_on)
            limits.append(limit)
        size = 1 << self.depth
        value = np.bincount(node, slope, size) / (np.bincount(node, bend, size) + self.smooth)
        return features, limits, self.rate * value

    @staticmethod
    def _leaf(x: np.ndarray, tree) -> np.ndarray:
        rows, node = np.arange(len(x)), np.zeros(len(x), int)
        for features, limits in zip(*tree[:2]):
            node = node * 2 + (x[rows, features[node]] > limits[node])
        return node

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _logistic(self.start + sum((tree[2][self._leaf(x, tree)] for tree in self.grown), np.zeros(len(x))))


def threshold_for(probability: np.ndarray, y: np.ndarray, precision: float) -> float:
    """The lowest threshold from which on the share of true labels reaches ``precision``."""
    order = np.argsort(-probability, kind="stable")
    right = np.cumsum(np.asarray(y, float)[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    return float(probability[order[good[-1]]]) if len(good) else 1.1
