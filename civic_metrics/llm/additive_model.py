"""Generalised additive model with pairwise interactions, fitted by cyclic boosting.

Every feature is cut into bins. Boosting visits the features in turn and fits a shallow tree on
one feature's bins to the current residuals; the tree's leaves are added to that feature's lookup
table. Afterwards the feature pairs with the largest remaining gain get a two-way table in the same
way. A score is then the sum of one table entry per feature and pair, which numpy adds up for a
whole batch of rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

SMOOTHING = 1.0


@dataclass
class AdditiveModel:
    """Lookup tables by feature and by feature pair; scores are probabilities of label 1."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, f], side="right")
                         for f, e in enumerate(self.edges)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[bins[:, f]]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[bins[:, a], bins[:, b]]
        return _probability(total)


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(logit, -30, 30)))


def _best_cut(grad: np.ndarray, hess: np.ndarray) -> tuple[float, int]:
    """Gain and position of the best two-way cut of a run of bins (0: no cut helps)."""
    if len(grad) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(grad)[:-1], np.cumsum(hess)[:-1]
    all_g, all_h = grad.sum(), hess.sum()
    gain = (left_g ** 2 / (left_h + SMOOTHING) + (all_g - left_g) ** 2 / (all_h - left_h + SMOOTHING)
            - all_g ** 2 / (all_h + SMOOTHING))
    cut = int(np.argmax(gain))
    return (float(gain[cut]), cut + 1) if gain[cut] > 1e-9 else (0.0, 0)


def _shallow_tree(grad: np.ndarray, hess: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Leaf value for every bin, from a tree that always splits the leaf with the most gain."""
    parts = [(0, len(grad))]
    while len(parts) < leaves:
        gain, cut, part = max((*_best_cut(grad[a:b], hess[a:b]), (a, b)) for a, b in parts)
        if not cut:
            break
        parts.remove(part)
        parts += [(part[0], part[0] + cut), (part[0] + cut, part[1])]
    values = np.zeros(len(grad))
    for a, b in parts:
        values[a:b] = grad[a:b].sum() / (hess[a:b].sum() + SMOOTHING)
    return values


def _cross_tree(grad: np.ndarray, hess: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree that cuts both features once (four leaves)."""
    g, h = grad.cumsum(0).cumsum(1), hess.cumsum(0).cumsum(1)
    if min(grad.shape) < 2:
        return 0.0, np.zeros(grad.shape)

    def quarters(s: np.ndarray) -> list[np.ndarray]:
        low = s[:-1, :-1]
        top, side, total = s[:-1, -1:], s[-1:, :-1], s[-1, -1]
        return [low, top - low, side - low, total - top - side + low]

    gain = sum(a ** 2 / (b + SMOOTHING) for a, b in zip(quarters(g), quarters(h), strict=True))
    gain = gain - g[-1, -1] ** 2 / (h[-1, -1] + SMOOTHING)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    values = np.zeros(grad.shape)
    for rows in (slice(None, i + 1), slice(i + 1, None)):
        for columns in (slice(None, j + 1), slice(j + 1, None)):
            values[rows, columns] = (grad[rows, columns].sum()
                                     / (hess[rows, columns].sum() + SMOOTHING))
    return float(gain[i, j]), values


def fit(features: np.ndarray, labels: np.ndarray, *, max_bins: int = 32, rounds: int = 120,
        rate: float = 0.2, interactions: int = 5) -> AdditiveModel:
    """Fit the model on a bounded sample of rows.

    ``features`` is (rows, features) and ``labels`` holds 0 or 1. With no rows, or with one label
    only, every text scores the smoothed share of label 1.
    """
    rows, width = features.shape
    share = (labels.sum() + 1.0) / (rows + 2.0)
    intercept = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(features[:, f], np.linspace(0, 1, max_bins + 1)[1:-1]))
             if rows else np.zeros(0) for f in range(width)]
    model = AdditiveModel(intercept, edges, [np.zeros(len(e) + 1) for e in edges])
    if rows == 0 or labels.min() == labels.max():
        return model
    bins, logit = model.bins(features), np.full(rows, intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = _probability(logit)
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            grad, hess = slopes()
            step = rate * _shallow_tree(np.bincount(bins[:, f], grad, len(table)),
                                        np.bincount(bins[:, f], hess, len(table)))
            table += step
            logit += step[bins[:, f]]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = (len(model.tables[a]), len(model.tables[b]))
        flat = bins[:, a] * shape[1] + bins[:, b]
        grad, hess = slopes()
        return _cross_tree(np.bincount(flat, grad, shape[0] * shape[1]).reshape(shape),
                           np.bincount(flat, hess, shape[0] * shape[1]).reshape(shape))

    ranked = sorted(((grid(a, b)[0], (a, b)) for a, b in combinations(range(width), 2)), reverse=True)
    model.pairs = [pair for gain, pair in ranked[:interactions] if gain > 0]
    model.pair_tables = [np.zeros((len(model.tables[a]), len(model.tables[b])))
                         for a, b in model.pairs]
    for _ in range(rounds // 4):
        for (a, b), table in zip(model.pairs, model.pair_tables, strict=True):
            step = rate * grid(a, b)[1]
            table += step
            logit += step[bins[:, a], bins[:, b]]
    return model
