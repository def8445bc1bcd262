"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables: one per binned feature, and one for each of a few selected
feature pairs. Training uses cyclic gradient boosting, adding one shallow tree to each table in turn.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

_SINGLE_BINS, _PAIR_BINS = 128, 24
_TREE_DEPTH = 2
_LEARNING_RATE = 0.1

# Added to each leaf's Hessian sum to shrink the values of leaves with few examples.
_L2_REGULARISATION = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` of log-odds with one axis for each of its ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
        """Create a zero-initialised term. ``edges`` holds the bin edges of all features, not just this term's."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(bin_edges, rows[:, feature])
            for feature, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are the ``intercept`` plus the sum of its ``terms``."""

    intercept: float
    terms: tuple[Term, ...] = ()

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, num_rounds: int = 40, pairs: int = 8
    ) -> AdditiveModel:
        """Fit to feature rows with 0/1 labels: main effects first, then the top-ranked pairwise interactions.

        If either class is missing, the model predicts the smoothed positive rate, or 0.5 if there are no examples.
        """
        num_positives = int(labels.sum())
        intercept = float(
            np.log((num_positives + 1) / (len(labels) - num_positives + 1))
        )
        if num_positives in (0, len(labels)):
            return cls(intercept)
        log_odds = np.full(len(labels), intercept)

        fine_edges = [_bin_edges(values, _SINGLE_BINS) for values in rows.T]
        main_effects = [
            Term.blank((feature,), fine_edges) for feature in range(rows.shape[1])
        ]
        _boost(main_effects, rows, labels, log_odds, num_rounds)

        coarse_edges = [_bin_edges(values, _PAIR_BINS) for values in rows.T]
        interactions = [
            Term.blank(pair, coarse_edges)
            for pair in _rank_feature_pairs(
                rows, coarse_edges, _residuals_and_hessians(labels, log_odds)
            )[:pairs]
        ]
        _boost(interactions, rows, labels, log_odds, num_rounds)
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each feature row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _logistic(log_odds)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values, at the quantiles and in the widest gaps, which quantiles miss."""
    distinct = np.unique(values)
    quantile_idx = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    )
    lower_idx = np.union1d(
        quantile_idx, np.argsort(np.diff(distinct), kind="stable")[-(num_bins // 4) :]
    )
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _residuals_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's residual and log-loss Hessian."""
    probabilities = _logistic(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _histogram(
    cells: np.ndarray,
    shape: tuple[int, ...],
    gradient_stats: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Sum the residuals and Hessians in each cell, and stack the two along the first axis."""
    return np.array(
        [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in gradient_stats
        ]
    )


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
) -> None:
    """Run cyclic boosting, updating the terms' tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(rows) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term):
            sums = _histogram(
                cells, term.table.shape, _residuals_and_hessians(labels, log_odds)
            )
            tree = (
                _fit_univariate_tree(sums, _TREE_DEPTH)
                if len(term.features) == 1
                else _fit_pairwise_tree(sums)[0]
            )
            term.table[...] += _LEARNING_RATE * tree
            log_odds += _LEARNING_RATE * tree.take(cells)


def _rank_feature_pairs(
    rows: np.ndarray,
    edges: list[np.ndarray],
    gradient_stats: tuple[np.ndarray, np.ndarray],
) -> list[tuple[int, int]]:
    """Rank pairs of non-constant features by the gain of one pairwise tree fitted to the residuals, highest first."""
    bins = {
        feature: np.searchsorted(bin_edges, rows[:, feature])
        for feature, bin_edges in enumerate(edges)
        if len(bin_edges)
    }

    def compute_pair_gain(pair: tuple[int, int]) -> float:
        shape = tuple(len(edges[feature]) + 1 for feature in pair)
        return _fit_pairwise_tree(
            _histogram(bins[pair[0]] * shape[1] + bins[pair[1]], shape, gradient_stats)
        )[1]

    return sorted(itertools.combinations(bins, 2), key=compute_pair_gain, reverse=True)


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_REGULARISATION)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_univariate_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Greedily fit a tree on one feature and return its value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    if depth == 0 or sums.shape[1] == 1:
        return np.repeat(_leaf_value(total), sums.shape[1])
    left_sums = sums.cumsum(axis=1)[:, :-1]
    split_idx = int(np.argmax(_gain(left_sums) + _gain(total - left_sums))) + 1
    return np.concatenate(
        [
            _fit_univariate_tree(child_sums, depth - 1)
            for child_sums in (sums[:, :split_idx], sums[:, split_idx:])
        ]
    )


def _fit_pairwise_tree(sums: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split on each of two features, and return its per-cell values and gain."""
    prefix_sums = sums.cumsum(axis=1).cumsum(axis=2)
    top_left = prefix_sums[:, :-1, :-1]
    top = prefix_sums[:, :-1, -1:]
    left = prefix_sums[:, -1:, :-1]
    total = prefix_sums[:, -1:, -1:]
    quadrants = [
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    ]
    gains = sum(map(_gain, quadrants))
    split_row, split_column = np.unravel_index(np.argmax(gains), gains.shape)
    leaf_values = np.array(
        [_leaf_value(quadrant[:, split_row, split_column]) for quadrant in quadrants]
    )
    rows, columns = np.indices(sums.shape[1:])
    return leaf_values[2 * (rows > split_row) + (columns > split_column)], float(
        gains[split_row, split_column]
    )
