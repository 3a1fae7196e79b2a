"""Histogram gradient-boosted trees for binary labels, in numpy.

Features are cut into quantile bins once. Every tree is a full binary tree of
fixed depth, grown level by level from per-node gradient histograms, and kept
as flat arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``. Scoring
walks all trees for all rows with one array operation per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
L2 = 1.0


@dataclass(frozen=True)
class Forest:
    """Flat trees: one row of ``feature``, ``threshold`` and ``leaf`` per tree."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        if len(rows) and len(self.feature):
            trees = np.arange(len(self.feature))
            inner = self.feature.shape[1]
            at = np.zeros((len(rows), len(trees)), dtype=np.int64)
            every = np.arange(len(rows))[:, None]
            for _ in range(inner.bit_length()):
                right = rows[every, self.feature[trees, at]] > self.threshold[trees, at]
                at = 2 * at + 1 + right
            total += self.leaf[trees, at - inner].sum(axis=1)
        return 1.0 / (1.0 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4,
        rate: float = 0.2) -> Forest:
    """Fit a forest to 0/1 ``labels``.

    Without rows the score is one half; with a single class it is that class's
    smoothed share.
    """
    inner = 2 ** depth - 1
    share = (labels.sum() + 1.0) / (len(labels) + 2.0)
    base = float(np.log(share / (1.0 - share)))
    if len(labels) == 0 or labels.min() == labels.max():
        return Forest(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))

    count, width = rows.shape
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(rows.dtype)
    codes = np.stack([np.searchsorted(cuts[:, f], rows[:, f]) for f in range(width)], axis=1)
    columns = np.arange(width) * BINS
    margin = np.full(count, base)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        chance = 1.0 / (1.0 + np.exp(-margin))
        slope, weight = chance - labels, chance * (1.0 - chance)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(count, int)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            cell = ((node[:, None] * width * BINS) + columns + codes).ravel()
            shape = (nodes, width, BINS)
            g = np.bincount(cell, np.repeat(slope, width), nodes * width * BINS).reshape(shape).cumsum(2)
            h = np.bincount(cell, np.repeat(weight, width), nodes * width * BINS).reshape(shape).cumsum(2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + L2) + (all_g - g) ** 2 / (all_h - h + L2) - all_g ** 2 / (all_h + L2)
            gain = np.where((h > 1.0) & (all_h - h > 1.0), gain, 0.0)[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(nodes), best] > 1e-6
            chosen, cut = best // (BINS - 1), best % (BINS - 1)
            feature[first:first + nodes] = chosen
            threshold[first:first + nodes] = np.where(split, cuts[cut, chosen], np.inf)
            node = 2 * node + (split[node] & (codes[np.arange(count), chosen[node]] > cut[node]))
        g = np.bincount(node, slope, inner + 1)
        h = np.bincount(node, weight, inner + 1)
        leaf = -rate * g / (h + L2)
        margin += leaf[node]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Forest(base, np.array(features), np.array(thresholds), np.array(leaves))
