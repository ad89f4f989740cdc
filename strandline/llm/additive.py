"""A generalised additive model with pairwise interactions, for binary labels (Lou et al., 2013).

The log-odds are a sum of lookup tables, one per feature and one per selected feature pair. They
are fitted by cyclic boosting: each round adds a shallow tree to each table, at a low learning rate.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

_N_BINS = 128
_BINS_PER_PAIR_BIN = 8
_LEARNING_RATE = 0.1
_L2_PENALTY = 2.0
_BOOSTING_ROUNDS = 60
_PAIR_BOOSTING_ROUNDS = 20

Term = tuple[int] | tuple[int, int]


@dataclass(frozen=True)
class AdditiveModel:
    """Per-feature bin ``edges``, and lookup ``tables`` keyed by one or two feature indices."""

    intercept: float
    edges: Sequence[np.ndarray]
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Map an (n_examples, n_features) matrix to (n_features, n_examples) bin indices."""
        return np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log-odds of each example."""
        bins = self.bins(features)
        return np.stack(
            [
                table.take(_cell_indices(bins, term))
                for term, table in self.tables.items()
            ]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each example."""
        return _sigmoid(sum(self.contributions(features), self.intercept))


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, n_pairs: int
) -> AdditiveModel:
    """Fit all main effects, then the ``n_pairs`` interactions that best explain the residuals."""
    intercept = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    model = AdditiveModel(
        intercept, [_compute_bin_edges(values) for values in features.T], {}
    )
    bins = model.bins(features)
    logits = np.full(len(labels), intercept)

    def build_histograms(term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the log-likelihood's gradient and negative Hessian in each cell of a term's table."""
        predicted = _sigmoid(logits)
        shape = _term_shape(term)
        weights = labels - predicted, predicted * (1 - predicted)
        return np.stack(
            [np.bincount(cells, w, math.prod(shape)).reshape(shape) for w in weights]
        )

    def boost(terms: Sequence[Term], n_rounds: int, fit_tree: Callable) -> None:
        cells = {term: _cell_indices(bins, term) for term in terms}
        for _, term in itertools.product(range(n_rounds), terms):
            tree = _LEARNING_RATE * fit_tree(build_histograms(term, cells[term]))
            model.tables[term] = model.tables.get(term, 0) + tree
            logits[:] += tree.take(cells[term])

    def score_interaction(pair: Term) -> float:
        return (
            _leaf_gain(
                _quadrant_sums(build_histograms(pair, _cell_indices(bins, pair)))
            )
            .sum(axis=0)
            .max()
        )

    boost(
        [(feature,) for feature in range(len(bins))],
        _BOOSTING_ROUNDS,
        _fit_single_feature_tree,
    )
    pairs = sorted(
        itertools.combinations(range(len(bins)), 2), key=score_interaction, reverse=True
    )
    boost(pairs[:n_pairs], _PAIR_BOOSTING_ROUNDS, _fit_interaction_tree)
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return roughly equal-frequency bin edges, each placed in the widest gap near its quantile."""
    sorted_values = np.sort(values)
    gaps = np.diff(sorted_values)
    chunks = np.array_split(np.arange(len(gaps)), _N_BINS - 1)
    widest_idx = np.array(
        [chunk[gaps[chunk].argmax()] for chunk in chunks if gaps[chunk].any()], int
    )
    return sorted_values[widest_idx] + gaps[widest_idx] / 2


def _term_shape(term: Term) -> tuple[int, ...]:
    return (_N_BINS,) if len(term) == 1 else (_N_BINS // _BINS_PER_PAIR_BIN,) * 2


def _cell_indices(bins: np.ndarray, term: Term) -> np.ndarray:
    shape = _term_shape(term)
    return np.ravel_multi_index(bins[list(term)] // (_N_BINS // shape[0]), shape)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_PENALTY)


def _fit_single_feature_tree(slopes: np.ndarray) -> np.ndarray:
    """Fit a tree with up to three leaves on one feature's bins and return it as a lookup table."""
    prefix_sums = np.pad(slopes.cumsum(axis=1), ((0, 0), (1, 0)))
    splits = np.array([0, _N_BINS])
    candidates = np.arange(_N_BINS)
    for _ in range(2):
        leaf = np.searchsorted(splits, candidates, "right")
        low = prefix_sums[:, splits[leaf - 1]]
        middle = prefix_sums[:, :-1]
        high = prefix_sums[:, splits[leaf]]
        gains = (
            _leaf_gain(middle - low)
            + _leaf_gain(high - middle)
            - _leaf_gain(high - low)
        )
        splits = np.union1d(splits, gains.argmax())
    return np.repeat(_leaf_value(np.diff(prefix_sums[:, splits])), np.diff(splits))


def _quadrant_sums(slopes: np.ndarray) -> np.ndarray:
    """Return the four quadrant sums for every pair of split points on two features."""
    top_left = slopes.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return np.stack(
        [top_left, top - top_left, left - top_left, total - top - left + top_left],
        axis=1,
    )


def _fit_interaction_tree(slopes: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return it as a lookup table."""
    quadrants = _quadrant_sums(slopes)
    split_row, split_col = np.unravel_index(
        _leaf_gain(quadrants).sum(axis=0).argmax(), slopes.shape[1:]
    )
    rows, columns = np.indices(slopes.shape[1:])
    return _leaf_value(quadrants[:, :, split_row, split_col])[
        2 * (rows > split_row) + (columns > split_col)
    ]
