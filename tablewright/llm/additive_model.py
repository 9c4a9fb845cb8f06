"""A generalised additive model with pairwise interactions, boosted on binned features.

Every feature, and every chosen pair of features, has a lookup table from bins to
log-odds. Boosting goes round them in turn and adds one small tree's steps at a time,
so no feature can crowd out the others. Scoring adds up table entries.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the split of a histogram that fits the gradients best."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
    if not len(gain):
        return 0.0, 0
    cut = int(gain.argmax())
    return float(gain[cut] - _gain(g.sum(), h.sum())), cut + 1


def _gain(g, h):
    return g * g / (h + 1)


def _steps(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values of a tree of ``depth`` splits over the bins of one feature."""
    gain, cut = _best_cut(g, h) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    return np.concatenate([_steps(g[:cut], h[:cut], depth - 1), _steps(g[cut:], h[cut:], depth - 1)])


def _quarters(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that splits one feature of a pair, then the other on each side."""
    best = (-1.0, np.zeros_like(g))
    for cut in range(1, len(g)):
        sides = []
        for part in (slice(None, cut), slice(cut, None)):
            gain, at = _best_cut(g[part].sum(0), h[part].sum(0))
            sides.append((gain + _gain(g[part].sum(), h[part].sum()), part, at))
        if sum(s[0] for s in sides) > best[0]:
            values = np.zeros_like(g)
            for _, part, at in sides:
                for half in (slice(None, at), slice(at, None)):
                    values[part, half] = g[part, half].sum() / (h[part, half].sum() + 1)
            best = sum(s[0] for s in sides), values
    return best


class AdditiveModel:
    """Fit with :meth:`fit`, then :meth:`predict` probabilities of label 1."""

    def __init__(self, bins: int = 32, pairs: int = 6, rounds: int = 150, rate: float = 0.15) -> None:
        self.bins, self.n_pairs, self.rounds, self.rate = bins, pairs, rounds, rate

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        quantiles = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, quantiles)) if len(column) else np.zeros(0) for column in features.T]
        binned = self._bin(features)
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(share / (1 - share)))
        odds = np.full(len(labels), self.base)
        self.tables = [np.zeros(self.bins) for _ in self.edges]
        for _ in range(self.rounds):
            for table, column in zip(self.tables, binned):
                odds += self._boost(table, column, odds, labels, _steps)
        # Pairs that explain most of what single features leave.
        rest, weight = self._gradients(odds, labels)
        cells = {p: binned[p[0]] * self.bins + binned[p[1]] for p in combinations(range(len(binned)), 2)}
        strength = {p: _quarters(*(np.bincount(c, x, self.bins**2).reshape(self.bins, -1) for x in (rest, weight)))[0] for p, c in cells.items()}
        self.pairs = sorted(strength, key=strength.get, reverse=True)[: self.n_pairs]
        self.pair_tables = [np.zeros(self.bins**2) for _ in self.pairs]
        for _ in range(self.rounds // 5):
            for pair, table in zip(self.pairs, self.pair_tables):
                odds += self._boost(table, cells[pair], odds, labels, self._pair_steps)
        return self

    def _pair_steps(self, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return _quarters(g.reshape(self.bins, -1), h.reshape(self.bins, -1))[1].ravel()

    def _bin(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, features.T)]

    @staticmethod
    def _gradients(odds: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-odds))
        return labels - chance, chance * (1 - chance)

    def _boost(self, table, column, odds, labels, tree) -> np.ndarray:
        g, h = (np.bincount(column, x, len(table)) for x in self._gradients(odds, labels))
        step = self.rate * tree(g, h)
        table += step
        return step[column]

    def predict(self, features: np.ndarray) -> np.ndarray:
        binned = self._bin(features)
        odds = self.base + sum(table[column] for table, column in zip(self.tables, binned))
        for (a, b), table in zip(self.pairs, self.pair_tables):
            odds = odds + table[binned[a] * self.bins + binned[b]]
        return 1 / (1 + np.exp(-odds))
