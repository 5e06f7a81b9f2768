"""A generalised additive model with pairwise interactions, for labels between 0 and 1.

See Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions",
2013. Each term is a lookup table over one or two binned features; the terms sum to the log-odds.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 64
TREE_DEPTH = 2
LEARNING_RATE = 0.05
L2_REGULARIZATION = 2.0
# Minimum deviance reduction required for a split, which stops boosting from fitting noise.
MIN_GAIN = 6.0


@dataclass(frozen=True)
class AdditiveModel:
    """Model with per-feature bin ``edges`` and a lookup table per feature or pair in ``terms``."""

    edges: list[np.ndarray]
    intercept: float
    terms: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, with shape ``(n_features, n_samples)``."""
        return np.stack(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.terms.items():
            log_odds += table[tuple(bins[list(term)])]
        return _sigmoid(log_odds)


def fit_additive(
    features: np.ndarray, labels: np.ndarray, num_rounds: int, num_pairs: int
) -> AdditiveModel:
    """Boost the main effects, then the ``num_pairs`` interactions that best fit the residuals."""
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    edges = [_compute_bin_edges(column) for column in features.T]
    model = AdditiveModel(
        edges, intercept=float(np.log(base_rate / (1 - base_rate))), terms={}
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), model.intercept)

    def build_histogram(term: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's flat cell index, and the gradient and Hessian sums per cell."""
        shape = [len(model.edges[feature]) + 1 for feature in term]
        cells = np.ravel_multi_index(bins[list(term)], shape)
        predicted = _sigmoid(log_odds)
        grad_hess = (labels - predicted, predicted * (1 - predicted))
        sums = [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in grad_hess
        ]
        return cells, np.stack(sums)

    def boost(terms: list[tuple[int, ...]]) -> None:
        """Run cyclic boosting, adding one shallow tree per term per round, with shrinkage."""
        for term in terms * num_rounds:
            cells, sums = build_histogram(term)
            step = LEARNING_RATE * _fit_tree(sums, TREE_DEPTH)
            model.terms[term] = model.terms.get(term, 0) + step
            log_odds[:] += step.ravel()[cells]

    boost([(feature,) for feature in range(len(bins))])
    candidates = combinations(range(len(bins)), 2)
    boost(
        sorted(
            candidates,
            key=lambda pair: -_quadrant_gains(build_histogram(pair)[1]).max(),
        )[:num_pairs]
    )
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Place bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    sorted_values = np.sort(values).astype(np.float64)
    gaps = np.diff(sorted_values)
    quantiles = sorted_values[:: max(len(values) // (BINS * 3 // 4), 1)]
    split_indices = np.r_[
        np.searchsorted(sorted_values, quantiles, "right") - 1,
        np.argsort(-gaps)[: BINS // 4],
    ]
    split_indices = np.intersect1d(split_indices, np.flatnonzero(gaps))
    return sorted_values[split_indices] + gaps[split_indices] / 2


def _fit_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree of at most ``depth`` levels and return the Newton step for each histogram cell.

    For pairs, the root split looks one level ahead, as no single split reveals a pure interaction.
    """
    total = sums.reshape(2, -1).sum(axis=1)
    best_gain = MIN_GAIN + _gain(total)
    best_split = None
    for axis in range(1, sums.ndim if depth else 0):
        axis_sums = np.moveaxis(sums, axis, 1).reshape(2, sums.shape[axis], -1)
        gains = _quadrant_gains(
            axis_sums if depth > 1 else axis_sums.sum(axis=2, keepdims=True)
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (axis, gains.max(axis=1).argmax() + 1)
    if best_split is None:
        return np.full(sums.shape[1:], total[0] / (total[1] + L2_REGULARIZATION))
    axis, split_index = best_split
    steps = [
        _fit_tree(child, depth - 1)
        for child in np.split(sums, [split_index], axis)
        if child.size
    ]
    return np.concatenate(steps, axis - 1)


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting a 2D histogram on both axes immediately after each cell."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return sum(
        map(
            _gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + L2_REGULARIZATION)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
