"""Gradient-boosted trees for two classes, with monotonic constraints.

Trees are fitted on a bounded sample in memory and kept as flat node arrays,
so scoring a batch is a few numpy steps for each level of a tree.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Node arrays of all trees; a leaf has itself as both children."""

    base: float = 0.0
    depth: int = 0
    roots: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    feature: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    threshold: np.ndarray = field(default_factory=lambda: np.empty(0))
    left: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    right: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    value: np.ndarray = field(default_factory=lambda: np.empty(0))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row of ``x``."""
        rows = np.arange(len(x))
        total = np.full(len(x), self.base)
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return total


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3,
        rate: float = 0.2, bins: int = 64, penalty: float = 1.0, least_rows: int = 5) -> BoostedTrees:
    """Fit trees to rows ``x`` with classes ``y`` (0 or 1).

    ``monotone`` has +1, -1 or 0 for each feature: the score may only rise,
    only fall, or do either as that feature grows and the others stay.
    Without rows of both classes the result has no trees and scores 0.
    """
    if len(np.unique(y)) < 2:
        return BoostedTrees()
    share = y.mean()
    model = BoostedTrees(base=float(np.log(share / (1 - share))), depth=depth)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
    nodes: list[list] = []  # feature, threshold, left, right, value
    roots = []
    scores = np.full(len(y), model.base)

    def grow(rows: np.ndarray, gradient: np.ndarray, weight: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[rows].sum(), weight[rows].sum()
        own = float(np.clip(g / (h + penalty), low, high))
        me = len(nodes)
        nodes.append([0, np.inf, me, me, rate * own])
        best = None
        for f in range(x.shape[1]) if level < depth and len(rows) >= 2 * least_rows else ():
            size = len(cuts[f]) + 1
            b = binned[rows, f]
            gl, hl, nl = (np.cumsum(np.bincount(b, w, size))[:-1] for w in (gradient[rows], weight[rows], None))
            wl = np.clip(gl / (hl + penalty), low, high)
            wr = np.clip((g - gl) / (h - hl + penalty), low, high)
            gain = gl * wl - 0.5 * (hl + penalty) * wl**2 + (g - gl) * wr - 0.5 * (h - hl + penalty) * wr**2
            allowed = (nl >= least_rows) & (len(rows) - nl >= least_rows) & (monotone[f] * (wr - wl) >= 0)
            if allowed.any():
                k = int(np.argmax(np.where(allowed, gain, -np.inf)))
                if best is None or gain[k] > best[0]:
                    best = gain[k], f, k, wl[k], wr[k]
        if best and best[0] > g * own - 0.5 * (h + penalty) * own**2 + 1e-9:
            _, f, k, wl, wr = best
            middle = (wl + wr) / 2
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(
                int(monotone[f]), ((low, high), (low, high)))
            goes_left = binned[rows, f] <= k
            nodes[me][:2] = f, cuts[f][k]
            nodes[me][2] = grow(rows[goes_left], gradient, weight, level + 1, *bounds[0])
            nodes[me][3] = grow(rows[~goes_left], gradient, weight, level + 1, *bounds[1])
        return me

    for _ in range(trees):
        p = 1 / (1 + np.exp(-scores))
        roots.append(grow(np.arange(len(y)), y - p, p * (1 - p), 0, -np.inf, np.inf))
        model.roots = np.array([roots[-1]], np.int32)
        _flatten(model, nodes)
        scores += model.score(x) - model.base
    model.roots = np.array(roots, np.int32)
    return model


def _flatten(model: BoostedTrees, nodes: list[list]) -> None:
    feature, threshold, left, right, value = zip(*nodes)
    model.feature, model.left, model.right = (np.array(v, np.int32) for v in (feature, left, right))
    model.threshold, model.value = np.array(threshold), np.array(value)
