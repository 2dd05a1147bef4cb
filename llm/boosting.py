"""Gradient-boosted decision trees in numpy, small enough to be sent with a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from courtcast.functions.shipping import ship_by_value

ship_by_value(__name__)

BINS = 32


@dataclass(frozen=True)
class Trees:
    """Complete trees: in each row, the split features and thresholds by level, then the leaves."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the rows of ``x``."""
        rows, out = np.arange(len(x)), np.full(len(x), self.start)
        depth = self.leaves.shape[1].bit_length() - 1
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            at = np.zeros(len(x), np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (x[rows, features[at]] > thresholds[at])
            out += leaves[at - len(features)]
        return out


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, l2: float = 1.0) -> Trees:
    """Fit trees to labels 0 and 1 by logistic loss. Thresholds are taken from quantiles of the features."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for c in x.T]
    bins = np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)], axis=1)
    n, width = x.shape
    column = np.arange(width) * BINS
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score, found = np.full(n, start), ([], [], [])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        g, h = y - p, p * (1 - p)
        features, thresholds = np.zeros((1 << depth) - 1, np.int64), np.full((1 << depth) - 1, np.inf)
        at = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            index = ((at - first)[:, None] * width * BINS + column + bins).ravel()
            total = lambda v: np.bincount(index, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS)
            left_g, left_h = total(g).cumsum(axis=2), total(h).cumsum(axis=2)
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            gain = left_g**2 / (left_h + l2) + (all_g - left_g) ** 2 / (all_h - left_h + l2) - all_g**2 / (all_h + l2)
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for k, (f, b) in enumerate(zip(best // BINS, best % BINS)):
                features[first + k] = f
                if b < len(cuts[f]) and gain[k, f, b] > 1e-6:
                    thresholds[first + k] = cuts[f][b]
            at = 2 * at + 1 + (x[np.arange(n), features[at]] > thresholds[at])
        at -= len(features)
        leaves = rate * np.bincount(at, g, 1 << depth) / (np.bincount(at, h, 1 << depth) + l2)
        score += leaves[at]
        for kept, new in zip(found, (features, thresholds, leaves)):
            kept.append(new)
    return Trees(*map(np.array, found), start)
