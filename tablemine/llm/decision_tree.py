"""A small classification tree for tables that fit in a few lines of code."""

from __future__ import annotations

import numpy as np


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """Nested ``(feature, threshold, below, above)`` splits by Gini impurity; leaves are the share of label 1."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            above = rows[:, feature] > threshold
            impurity = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (above, ~above))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(threshold), above
    if best is None:
        return share
    _, feature, threshold, above = best
    return (feature, threshold, fit_tree(rows[~above], labels[~above], depth - 1), fit_tree(rows[above], labels[above], depth - 1))


def score_row(tree, row) -> float:
    while isinstance(tree, tuple):
        feature, threshold, below, above = tree
        tree = above if row[feature] > threshold else below
    return tree
