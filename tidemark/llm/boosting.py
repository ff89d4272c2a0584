"""Gradient-boosted trees for two classes, on few features and a bounded number of rows."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees; node i has children 2i + 1 and 2i + 2."""

    depth: int = 3
    bias: float = 0.0
    features: list[np.ndarray] = field(default_factory=list)
    limits: list[np.ndarray] = field(default_factory=list)   # a row goes right if its value is above
    leaves: list[np.ndarray] = field(default_factory=list)

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.bias)
        rows = np.arange(len(x))
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            score += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-score))


def _best_split(x: np.ndarray, cuts: list[np.ndarray], slope: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    best, found = 1e-6, (0, np.inf)
    gain = lambda g, h: g * g / (h + 1.0)
    for f, cut in enumerate(cuts):
        if not len(cut):
            continue
        at = np.searchsorted(cut, x[:, f])  # values of at most cut[i] are in bins up to i
        g = np.cumsum(np.bincount(at, slope, len(cut) + 1))
        h = np.cumsum(np.bincount(at, weight, len(cut) + 1))
        total = gain(g[:-1], h[:-1]) + gain(g[-1] - g[:-1], h[-1] - h[:-1]) - gain(g[-1], h[-1])
        i = int(total.argmax())
        if total[i] > best:
            best, found = total[i], (f, float(cut[i]))
    return found


def train_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Fits log loss by Newton steps; candidate limits are quantiles of each feature."""
    share = float(np.clip(y.mean() if len(y) else 0.0, 1e-4, 1 - 1e-4))
    model = BoostedTrees(depth, float(np.log(share / (1 - share))))
    if not 0 < y.sum() < len(y):
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1])) for column in x.T]
    score = np.full(len(x), model.bias)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, weight = y - p, p * (1 - p)
        feature, limit = np.zeros(2 ** depth - 1, np.int64), np.full(2 ** depth - 1, np.inf)
        node = np.zeros(len(x), np.int64)
        for i in range(len(feature)):
            here = node == i
            if here.any():
                feature[i], limit[i] = _best_split(x[here], cuts, slope[here], weight[here])
                node[here] = 2 * i + 1 + (x[here, feature[i]] > limit[i])
        leaf = node - len(feature)
        leaves = rate * np.bincount(leaf, slope, 2 ** depth) / (np.bincount(leaf, weight, 2 ** depth) + 1.0)
        score += leaves[leaf]
        model.features.append(feature)
        model.limits.append(limit)
        model.leaves.append(leaves)
    return model


def threshold_for_precision(p: np.ndarray, y: np.ndarray, precision: float) -> float:
    """The lowest limit from which on the rows at or above it are right at this rate; 1 or more if there is none."""
    order = np.argsort(-p, kind="stable")
    right = np.cumsum(y[order]) / np.arange(1, len(p) + 1)
    last_of_ties = np.append(p[order][1:] != p[order][:-1], True) if len(p) else np.empty(0, bool)
    good = np.flatnonzero((right >= precision) & last_of_ties)
    return float(p[order][good[-1]]) if len(good) else 1.1
