"""Isolation forest: rows that few random splits set apart are anomalous.

Each tree splits a small random sample of the rows at random places of random
features.  The trees are flat arrays; a row's score is 2 ** (-mean path / c),
near 1 for anomalies and near 0.5 or below for ordinary rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def expected_path(rows: np.ndarray) -> np.ndarray:
    """Mean depth at which a random binary tree of ``rows`` rows sets one row apart."""
    rows = np.asarray(rows, float)
    many = np.maximum(rows, 3)
    return np.where(rows > 2, 2 * (np.log(many - 1) + np.euler_gamma) - 2 * (many - 1) / many,
                    (rows == 2).astype(float))


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees; ``path`` holds the path length of rows that end in a leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    path: np.ndarray
    depth: int
    usual: float

    def score(self, values: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(values)), np.zeros(len(values))
        for feature, threshold, path in zip(self.feature, self.threshold, self.path, strict=True):
            node = np.zeros(len(values), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (values[rows, feature[node]] > threshold[node])
            total += path[node - (2 ** self.depth - 1)]
        return 2 ** (-total / len(self.feature) / self.usual)


def fit(samples: list[np.ndarray], seed: int = 7) -> IsolationForest:
    """Grow one tree on each sample of rows; all samples should have about the same size."""
    rng, trees = np.random.default_rng(seed), len(samples)
    size = round(sum(map(len, samples)) / trees)
    depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
    inner = 2 ** depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    path = np.zeros((trees, inner + 1))

    def grow(tree: int, node: int, level: int, part: np.ndarray) -> None:
        low, high = part.min(axis=0), part.max(axis=0)
        open_features = np.flatnonzero(high > low)
        if level == depth or len(part) < 2 or not len(open_features):
            # An undivided node keeps infinite thresholds, so its rows go left all the way.
            leaf = (node + 1) * 2 ** (depth - level) - 1 - inner
            path[tree, leaf] = level + float(expected_path(len(part)))
            return
        chosen = rng.choice(open_features)
        cut = rng.uniform(low[chosen], high[chosen])
        feature[tree, node], threshold[tree, node] = chosen, cut
        right = part[:, chosen] > cut
        for child, rows in ((2 * node + 1, part[~right]), (2 * node + 2, part[right])):
            if len(rows):
                grow(tree, child, level + 1, rows)

    for tree, sample in enumerate(samples):
        grow(tree, 0, 0, sample)
    return IsolationForest(feature, threshold, path, depth, max(float(expected_path(size)), 1.0))
