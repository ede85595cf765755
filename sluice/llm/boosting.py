"""Histogram gradient-boosted trees in numpy, held as flat arrays.

Every tree is complete: node ``i`` has the children ``2i + 1`` and ``2i + 2``.
A whole model is three arrays, so scoring walks all trees for all rows at once
and a model travels to executors as a few kilobytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Feature and threshold of each inner node, value of each leaf, and the prior log-odds."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of a feature matrix."""
        at = np.zeros((len(rows), len(self.leaf)), dtype=np.int64)
        tree, inner = np.arange(len(self.leaf)), self.feature.shape[1]
        line = np.arange(len(rows))[:, None]
        for _ in range(int(np.log2(inner + 1))):
            at = 2 * at + 1 + (rows[line, self.feature[tree, at]] > self.threshold[tree, at])
        return 1 / (1 + np.exp(-self.prior - self.leaf[tree, at - inner].sum(axis=1)))


def fit(rows: np.ndarray, label: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        bins: int = 64, least_weight: float = 3.0, ridge: float = 1.0) -> Trees:
    """Fit trees to labels between 0 and 1 by second-order log-loss boosting.

    Each feature is cut once at its quantiles; splits are then chosen from
    per-bin sums of gradients.  ``least_weight`` is the smallest sum of second
    derivatives a child may have.  Without rows the model answers 0.5.
    """
    width, inner = rows.shape[1], 2 ** depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not len(rows):
        return Trees(feature, threshold, leaf, 0.0)
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    prior = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    cell = np.stack([np.searchsorted(c, rows[:, f]) for f, c in enumerate(cuts)], axis=1)
    cell += np.arange(width) * bins
    raw = np.full(len(rows), prior)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, bend = label - p, p * (1 - p)
        at = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            nodes, start = 2 ** level, 2 ** level - 1
            where = ((at - start)[:, None] * (width * bins) + cell).ravel()
            shape = (nodes, width, bins)
            g = np.bincount(where, np.repeat(slope, width), nodes * width * bins).reshape(shape).cumsum(axis=2)
            h = np.bincount(where, np.repeat(bend, width), nodes * width * bins).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g ** 2 / (all_h + ridge)
            gain[(h < least_weight) | (all_h - h < least_weight)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for node in range(nodes):
                f, b = divmod(int(best[node]), bins)
                if gain[node, f, b] > 1e-9 and b < len(cuts[f]):
                    feature[t, start + node], threshold[t, start + node] = f, cuts[f][b]
            at = 2 * at + 1 + (rows[np.arange(len(rows)), feature[t, at]] > threshold[t, at])
        g = np.bincount(at - inner, slope, inner + 1)
        h = np.bincount(at - inner, bend, inner + 1)
        leaf[t] = rate * g / (h + ridge)
        raw += leaf[t, at - inner]
    return Trees(feature, threshold, leaf, prior)
