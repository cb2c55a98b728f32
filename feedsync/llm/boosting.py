"""Gradient-boosted trees with isotonic calibration, in numpy, for bounded samples of dense features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class CalibratedTrees:
    """Complete trees of one depth: node k has the children 2k+1 and 2k+2; a row goes right above the threshold."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of the positive class."""
        return np.interp(self.margin(x), self.knots, self.levels)


def isotonic(margin: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots and levels of the best non-decreasing fit: neighbouring blocks that fall are pooled."""
    order = np.argsort(margin, kind="stable")
    blocks: list[list[float]] = []
    for at, value in zip(margin[order], positive[order].astype(float)):
        blocks.append([at, at, value, 1.0])
        while len(blocks) > 1 and (blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3] or blocks[-2][1] == blocks[-1][0]):
            _, last, hits, rows = blocks.pop()
            blocks[-1][1] = last
            blocks[-1][2] += hits
            blocks[-1][3] += rows
    knots = np.array([edge for first, last, _, _ in blocks for edge in (first, last)])
    levels = np.repeat([hits / rows for _, _, hits, rows in blocks], 2)
    return knots, levels


def train_trees(x: np.ndarray, positive: np.ndarray, held: np.ndarray, trees: int = 60, depth: int = 3,
                rate: float = 0.2, penalty: float = 1.0) -> CalibratedTrees:
    """Boost trees on the rows not in `held` and calibrate them on the held rows."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x[~held].T]
    binned = np.stack([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, x[~held].T)])
    y = positive[~held].astype(float)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(y), base)
    inner = 2 ** depth - 1
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.zeros(width)
            chosen = np.full((2, width), -1)
            for number, column in enumerate(binned):
                slot = (node - first) * BINS + column
                left = [np.cumsum(np.bincount(slot, w, width * BINS).reshape(width, BINS), axis=1) for w in (slope, curve)]
                (gl, hl), (g, h) = left, (part[:, -1:] for part in left)
                gain = gl ** 2 / (hl + penalty) + (g - gl) ** 2 / (h - hl + penalty) - g ** 2 / (h + penalty)
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best + 1e-9
                best[better] = gain[np.arange(width), at][better]
                chosen[0, better] = number
                chosen[1, better] = at[better]
            for k in np.flatnonzero(chosen[0] >= 0):
                number, at = chosen[:, k]
                if at < len(cuts[number]):
                    features[tree, first + k], thresholds[tree, first + k] = number, cuts[number][at]
            split, threshold = features[tree, node], thresholds[tree, node]
            node = 2 * node + 1 + (x[~held][np.arange(len(y)), split] > threshold)
        leaf = node - inner
        leaves[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + penalty)
        margin += leaves[tree][leaf]
    model = CalibratedTrees(base, features, thresholds, leaves, np.zeros(1), np.full(1, share))
    if held.any():
        model.knots, model.levels = isotonic(model.margin(x[held]), positive[held])
    return model
