"""Small decision trees on a bounded table of features, kept as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """Node k sends a row to ``left[k]`` if its feature is at most the threshold, else to ``right[k]``.

    A leaf has feature -1 and is its own child, so every row can take the same
    number of steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        node, every = np.zeros(len(rows), np.int32), np.arange(len(rows))
        for _ in range(self.depth):
            low = rows[every, self.feature[node]] <= self.threshold[node]
            node = np.where(low, self.left[node], self.right[node])
        return node


def cut_points(rows: np.ndarray, bins: int = 64) -> list[np.ndarray]:
    """Candidate thresholds per feature: midpoints between quantiles that differ."""
    cuts = []
    for column in rows.T:
        levels = np.unique(np.quantile(column, np.linspace(0, 1, bins), method="nearest"))
        cuts.append((levels[1:] + levels[:-1]) / 2)
    return cuts


def grow(rows: np.ndarray, cuts: list[np.ndarray], gradient: np.ndarray, hessian: np.ndarray, depth: int, least: int, directions: np.ndarray, penalty: float = 1.0) -> Tree:
    """Fit one tree to a loss's gradient and hessian.

    ``directions`` holds 1 or -1 for features whose growth may only raise or only
    lower the result, else 0. A split that breaks this is not taken, and the
    middle of its two values bounds all that grows below it.
    """
    nodes: list[list[float]] = []

    def split(at: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[at].sum(), hessian[at].sum()
        me = len(nodes)
        nodes.append([-1, 0.0, me, me, float(np.clip(-g / (h + penalty), low, high))])
        if level == depth or len(at) < 2 * least:
            return me
        best, choice = 1e-6, None
        for feature, points in enumerate(cuts):
            if not len(points):
                continue
            bins = np.searchsorted(points, rows[at, feature], side="left")
            size = len(points) + 1
            count = np.cumsum(np.bincount(bins, minlength=size))[:-1]
            g_left = np.cumsum(np.bincount(bins, gradient[at], size))[:-1]
            h_left = np.cumsum(np.bincount(bins, hessian[at], size))[:-1]
            left, right = -g_left / (h_left + penalty), -(g - g_left) / (h - h_left + penalty)
            gain = g_left**2 / (h_left + penalty) + (g - g_left) ** 2 / (h - h_left + penalty) - g**2 / (h + penalty)
            allowed = (count >= least) & (len(at) - count >= least) & (directions[feature] * (right - left) >= 0)
            gain = np.where(allowed, gain, 0)
            if gain.max() > best:
                k = int(gain.argmax())
                best, choice = gain[k], (feature, points[k], np.clip(left[k], low, high), np.clip(right[k], low, high))
        if choice is None:
            return me
        feature, point, left_value, right_value = choice
        middle, way = (left_value + right_value) / 2, directions[feature]
        goes_left = rows[at, feature] <= point
        left_node = split(at[goes_left], level + 1, middle if way < 0 else low, middle if way > 0 else high)
        right_node = split(at[~goes_left], level + 1, middle if way > 0 else low, middle if way < 0 else high)
        nodes[me][:4] = [feature, point, left_node, right_node]
        return me

    split(np.arange(len(rows)), 0, -np.inf, np.inf)
    table = np.array(nodes)
    whole = table[:, [0, 2, 3]].astype(np.int32)
    return Tree(whole[:, 0], table[:, 1], whole[:, 1], whole[:, 2], table[:, 4], depth)


def boosted_trees(rows: np.ndarray, labels: np.ndarray, directions: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, least: int = 10) -> tuple[float, list[Tree]]:
    """Gradient boosting for a 0/1 label; returns the first log-odds and the trees, already scaled by ``rate``."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    score, grown, cuts = np.full(len(labels), start), [], cut_points(rows) if len(rows) else []
    for _ in range(trees if len(labels) else 0):
        chance = 1 / (1 + np.exp(-score))
        tree = grow(rows, cuts, chance - labels, chance * (1 - chance), depth, least, directions)
        tree.value = tree.value * rate
        score += tree.value[tree.leaves(rows)]
        grown.append(tree)
    return start, grown


def boosted_score(rows: np.ndarray, start: float, trees: list[Tree]) -> np.ndarray:
    """Chance of label 1 for each row."""
    score = np.full(len(rows), start)
    for tree in trees:
        score += tree.value[tree.leaves(rows)]
    return 1 / (1 + np.exp(-score))
