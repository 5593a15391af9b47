"""Gradient-boosted trees on binned features, for a yes-or-no label.

Each feature is cut into at most ``bins`` bins at its quantiles, so a split is
found from sums per bin.  A fitted model is a set of flat arrays with one row
per tree; scoring walks all rows through one tree level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: node i has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float
    depth: int

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``values``."""
        rows, total = np.arange(len(values)), np.full(len(values), self.base)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(values), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (values[rows, feature[node]] > threshold[node])
            total += leaf[node - (2 ** self.depth - 1)]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1,
        bins: int = 64, least_weight: float = 1.0, shrink: float = 1.0) -> BoostedTrees:
    """Fit to ``labels`` (0 or 1).  With one label only, every score is near that label."""
    n, width = values.shape
    cuts = [np.unique(np.quantile(values[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], values[:, f], side="left") for f in range(width)], axis=1)
    mean = (labels.sum() + 0.5) / (n + 1)
    base = float(np.log(mean / (1 - mean)))
    inner = 2 ** depth - 1
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves, total = np.zeros((trees, inner + 1)), np.full(n, base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            place = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            g, h = (np.bincount(place, np.repeat(x, width), count * width * bins)
                    .reshape(count, width, bins).cumsum(axis=2) for x in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + shrink) + (all_g - g) ** 2 / (all_h - h + shrink)
                    - all_g ** 2 / (all_h + shrink))
            gain[(h < least_weight) | (all_h - h < least_weight)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k, at in enumerate(best):
                f, b = divmod(int(at), bins)
                if gain[k, f, b] > 1e-9 and b < len(cuts[f]):
                    features[t, first + k], thresholds[t, first + k] = f, cuts[f][b]
            rows = np.arange(n)
            node = 2 * node + 1 + (values[rows, features[t, node]] > thresholds[t, node])
        place = node - inner
        g, h = np.bincount(place, slope, inner + 1), np.bincount(place, curve, inner + 1)
        leaves[t] = rate * g / (h + shrink)
        total += leaves[t, place]
    return BoostedTrees(features, thresholds, leaves, base, depth)
