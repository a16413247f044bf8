"""Gradient-boosted trees for a yes-or-no label, as flat numpy arrays.

Trees are grown level by level on binned features. A feature can be held to a
direction: a split on it must not raise the score against that direction, and
the midpoint of its two sides bounds everything below it, so the whole model is
monotonic in the feature. All trees share one set of node arrays, and scoring
walks every row through a tree at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Node ``i`` sends a row to ``left[i]`` if ``x[feature[i]] <= threshold[i]``, else to ``left[i] + 1``.

    A leaf has feature -1. ``roots`` has each tree's first node.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of a positive label for each row of features."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            while (inner := self.feature[node] >= 0).any():
                at = node[inner]
                above = rows[every[inner], self.feature[at]] > self.threshold[at]
                node[inner] = self.left[at] + above
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    least_rows: int = 20,
    penalty: float = 1.0,
) -> Trees:
    """Fit to ``rows`` (one column a feature) and 0/1 ``labels``.

    ``directions`` has -1, 0 or 1 per feature: the score may only fall, do
    anything or only rise as the feature grows.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T, strict=True)])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(rows), start)
    feature, threshold, left, value, roots = [], [], [], [], []

    def add(v: float) -> int:
        for column, x in ((feature, -1), (threshold, 0.0), (left, -1), (value, v)):
            column.append(x)
        return len(feature) - 1

    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        pull, weight = labels - p, p * (1 - p)
        roots.append(root := add(0.0))
        open_nodes = [(root, np.arange(len(rows)), -np.inf, np.inf, 0)]
        while open_nodes:
            node, of, low, high, level = open_nodes.pop()
            g, h = pull[of].sum(), weight[of].sum()
            best = float(np.clip(g / (h + penalty), low, high))
            value[node] = rate * best
            total[of] += rate * best
            found = (1e-6, None)
            for f, direction in enumerate(directions) if level < depth and len(of) >= 2 * least_rows else ():
                if not len(cuts[f]):
                    continue
                size = len(cuts[f]) + 1
                gl = np.cumsum(np.bincount(binned[f, of], pull[of], size))[:-1]
                hl = np.cumsum(np.bincount(binned[f, of], weight[of], size))[:-1]
                nl = np.cumsum(np.bincount(binned[f, of], minlength=size))[:-1]
                a = np.clip(gl / (hl + penalty), low, high)
                b = np.clip((g - gl) / (h - hl + penalty), low, high)
                gain = gl**2 / (hl + penalty) + (g - gl) ** 2 / (h - hl + penalty) - g**2 / (h + penalty)
                gain[(nl < least_rows) | (len(of) - nl < least_rows) | (direction * (b - a) < 0)] = -1
                if gain[k := int(gain.argmax())] > found[0]:
                    found = (gain[k], (f, k, a[k], b[k]))
            if found[1] is None:
                continue
            f, k, a, b = found[1]
            total[of] -= rate * best
            feature[node], threshold[node], left[node] = f, float(cuts[f][k]), add(0.0)
            add(0.0)
            middle, up = (a + b) / 2, binned[f, of] > k
            for side, d in ((0, directions[f]), (1, -directions[f])):
                bounds = (low, min(high, middle)) if d > 0 else (max(low, middle), high) if d < 0 else (low, high)
                open_nodes.append((left[node] + side, of[up == bool(side)], *bounds, level + 1))
    return Trees(*map(np.array, (feature, threshold, left, value, roots)), start)
