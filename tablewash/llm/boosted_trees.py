"""Gradient-boosted decision trees over small integer features, for two classes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    """Complete trees of equal depth: per inner node a feature and a limit, per leaf a score."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        depth = int(np.log2(self.leaves.shape[1]))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            total += leaves[node - (len(leaves) - 1)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 5, rate: float = 0.3, shrink: float = 2.0) -> BoostedTrees:
    """Fit to rows of features from 0 to ``BINS - 1`` and labels 0 or 1.

    Each tree follows the gradient of the logistic loss. Each level splits all its nodes
    at once, from sums of gradients per node, feature and value.
    """
    n, width = x.shape
    cells = x.astype(np.int64) + np.arange(width) * BINS
    share = np.clip(y.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    score = np.full(n, start)
    all_features, all_limits, all_leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        features, limits = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, BINS)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * BINS) + cells).ravel()
            sums = [
                np.bincount(at, np.repeat(v, width), count * width * BINS).reshape(count, width, BINS).cumsum(2)
                for v in (slope, bend)
            ]
            worth = lambda g, h: g**2 / (h + shrink)
            gain = worth(*sums) + worth(*(s[:, :, -1:] - s for s in sums)) - worth(*(s[:, :, -1:] for s in sums))
            best = gain.reshape(count, -1).argmax(1)
            found = gain.reshape(count, -1)[np.arange(count), best] > 1e-6
            features[first : first + count] = np.where(found, best // BINS, 0)
            limits[first : first + count] = np.where(found, best % BINS, BINS)
            node = 2 * node + 1 + (x[np.arange(n), features[node]] > limits[node])
        leaf = node - (2**depth - 1)
        leaves = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + shrink)
        score += leaves[leaf]
        all_features.append(features), all_limits.append(limits), all_leaves.append(leaves)
    return BoostedTrees(np.array(all_features), np.array(all_limits), np.array(all_leaves), start)
