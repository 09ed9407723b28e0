"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke, Hooker, 2013).

The log-odds are summed from lookup tables: one per feature and one per selected feature pair.
Cyclic boosting updates each table in turn with a shallow tree fitted on bin histograms.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 64
CYCLES = 60
LEARNING_RATE = 0.1
TREE_DEPTH = 2
INTERACTIONS = 8

# L2 penalty added to each leaf's Hessian sum, which shrinks leaves with few rows towards zero.
LEAF_PENALTY = 1.0

# The feature indices of a lookup table: one for a main effect, two for an interaction.
Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: each feature's bin `edges` and each term's log-odds contribution per bin."""

    edges: Sequence[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_interactions: int = INTERACTIONS,
    ) -> "AdditiveModel":
        """Fit on a feature matrix and 0/1 labels. With no training rows, the model predicts 0.5."""
        edges = [_compute_bin_edges(column) for column in features.T]
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        booster = _Booster(_bin_features(features, edges), labels, intercept)
        main_effects = booster.boost([(feature,) for feature in range(len(edges))])
        interactions = booster.boost(booster.strongest_pairs(num_interactions))
        return cls(edges, intercept, main_effects | interactions)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile and equal-width bin edges, so that gaps between clusters also get edges."""
    if not len(values):
        return values
    fractions = np.linspace(0, 1, BINS // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(col_edges, column)
        for col_edges, column in zip(edges, features.T)
    ]


class _Booster:
    """Newton boosting for logistic loss. Tracks the current log-odds of the training rows."""

    def __init__(
        self, bins: list[np.ndarray], labels: np.ndarray, intercept: float
    ) -> None:
        self._bins = bins
        self._labels = labels
        self._log_odds = np.zeros(len(labels))
        self._move(intercept)

    def boost(self, terms: Sequence[Term]) -> dict[Term, np.ndarray]:
        """Fit a lookup table per term. Small round-robin updates make term order immaterial."""
        tables = {term: np.zeros((BINS,) * len(term)) for term in terms}
        for _ in range(CYCLES):
            for term, table in tables.items():
                cell_indices = self._cells(term)
                fit_tree = _fit_interval_tree if len(term) == 1 else _fit_quadrant_tree
                update = LEARNING_RATE * fit_tree(
                    *self._histograms(cell_indices, table.shape)
                )
                table += update
                self._move(update.ravel()[cell_indices])
        return tables

    def strongest_pairs(self, top_k: int) -> list[Term]:
        """Return the `top_k` feature pairs by best quadrant split gain on the current residuals."""

        def max_gain(pair: Term) -> float:
            return _quadrant_gains(
                *self._histograms(self._cells(pair), (BINS, BINS))
            ).max()

        return sorted(
            combinations(range(len(self._bins)), 2), key=max_gain, reverse=True
        )[:top_k]

    def _move(self, delta: np.ndarray | float) -> None:
        self._log_odds += delta
        probs = _sigmoid(self._log_odds)
        self._slope, self._curvature = self._labels - probs, probs * (1 - probs)

    def _cells(self, term: Term) -> np.ndarray:
        first_bins = self._bins[term[0]]
        last_bins = self._bins[term[-1]]
        return first_bins if len(term) == 1 else first_bins * BINS + last_bins

    def _histograms(
        self, cell_indices: np.ndarray, shape: tuple[int, ...]
    ) -> list[np.ndarray]:
        return [
            np.bincount(cell_indices, weights, minlength=np.prod(shape)).reshape(shape)
            for weights in (self._slope, self._curvature)
        ]


def _fit_leaf(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return np.full(slope.shape, slope.sum() / (curvature.sum() + LEAF_PENALTY))


def _gain(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return slope**2 / (curvature + LEAF_PENALTY)


def _fit_interval_tree(
    slope: np.ndarray, curvature: np.ndarray, depth: int = TREE_DEPTH
) -> np.ndarray:
    """Fit a tree on one feature with greedy splits and return its value for each bin."""
    if not depth or len(slope) < 2:
        return _fit_leaf(slope, curvature)
    left_slope = slope.cumsum()[:-1]
    left_curvature = curvature.cumsum()[:-1]
    right_gain = _gain(slope.sum() - left_slope, curvature.sum() - left_curvature)
    split = 1 + np.argmax(_gain(left_slope, left_curvature) + right_gain)
    children = (np.s_[:split], np.s_[split:])
    return np.concatenate(
        [_fit_interval_tree(slope[s], curvature[s], depth - 1) for s in children]
    )


def _quadrant_gains(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Return the gain from splitting both features after each pair of bins."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:, :]
        return np.stack(
            [
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ]
        )

    return _gain(sum_quadrants(slope), sum_quadrants(curvature)).sum(axis=0)


def _fit_quadrant_tree(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits each of two features once and return its value per bin pair."""
    row_split, column_split = np.add(
        divmod(_quadrant_gains(slope, curvature).argmax(), BINS), 1
    )
    values = np.empty(slope.shape)
    for rows in (np.s_[:row_split], np.s_[row_split:]):
        for columns in (np.s_[:column_split], np.s_[column_split:]):
            values[rows, columns] = _fit_leaf(
                slope[rows, columns], curvature[rows, columns]
            )
    return values
