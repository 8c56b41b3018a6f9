"""A generalised additive classifier with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of a feature or feature pair. Cyclic
boosting adds a shallow tree to each table in turn, which spreads an effect across correlated features.
"""

import itertools
from dataclasses import dataclass

import numpy as np

BINS = 64
PAIR_BINS = 8
LEARNING_RATE = 0.05
LEAF_L2_PENALTY = 2.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: per-feature bin ``edges``, an intercept, and a table of additive log-odds per term."""

    edges: np.ndarray
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(self.edges, features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.ravel()[_cells(bins, term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, rounds: int = 30, interactions: int = 8
) -> AdditiveModel:
    """Boost the main effects, then the feature pairs that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    if not len(labels):
        return AdditiveModel(np.zeros((features.shape[1], BINS - 1)), 0.0, {})
    edges = np.array([_compute_bin_edges(values) for values in features.T])
    bins = _bin_features(edges, features)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    main_effects = [(feature,) for feature in range(len(bins))]
    tables, log_odds = _boost(
        main_effects, bins, labels, np.full(len(labels), intercept), rounds
    )

    grad_hess = _gradients_and_hessians(labels, log_odds)
    gains = {
        pair: _grow_tree(_build_histogram(_cells(bins, pair), pair, grad_hess))[1]
        for pair in itertools.combinations(range(len(bins)), 2)
    }
    pairs = sorted(gains, key=gains.get, reverse=True)[:interactions]
    return AdditiveModel(
        edges, intercept, tables | _boost(pairs, bins, labels, log_odds, rounds)[0]
    )


def _boost(
    terms: list[Term],
    bins: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
) -> tuple[dict[Term, np.ndarray], np.ndarray]:
    cells = {term: _cells(bins, term) for term in terms}
    tables = {term: np.zeros(_term_shape(term)) for term in terms}
    for _, term in itertools.product(range(rounds), terms):
        tree, _ = _grow_tree(
            _build_histogram(
                cells[term], term, _gradients_and_hessians(labels, log_odds)
            )
        )
        tables[term] += LEARNING_RATE * tree
        log_odds = log_odds + LEARNING_RATE * tree.ravel()[cells[term]]
    return tables, log_odds


def _grow_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a depth-two tree and return its leaf values (Newton steps) as a lookup table, and its gain.

    The histogram's last axis holds each cell's gradient and Hessian sums. For a feature pair, the root split
    may have no gain on its own, so each candidate is evaluated with the best splits on the other feature.
    """
    if histogram.ndim == 2:
        root_splits = [(0, min(_find_best_split(histogram, 0), BINS - 1), 0)]
    else:
        root_splits = [
            (axis, split, 1 - axis) for axis in (0, 1) for split in range(1, PAIR_BINS)
        ]
    trees = []
    for axis, split, next_axis in root_splits:
        tables, gains = zip(
            *(
                _fit_stump(child, next_axis)
                for child in np.split(histogram, [split], axis)
            )
        )
        trees.append((np.concatenate(tables, axis), sum(gains)))
    return max(trees, key=lambda tree: tree[1])


def _fit_stump(histogram: np.ndarray, axis: int) -> tuple[np.ndarray, float]:
    leaves = np.split(histogram, [_find_best_split(histogram, axis)], axis)
    sums = np.array([leaf.reshape(-1, 2).sum(axis=0) for leaf in leaves])
    leaf_values = sums[:, 0] / (sums[:, 1] + LEAF_L2_PENALTY)
    table = np.concatenate(
        [np.full(leaf.shape[:-1], value) for leaf, value in zip(leaves, leaf_values)],
        axis,
    )
    return table, _leaf_gain(sums).sum()


def _find_best_split(histogram: np.ndarray, axis: int) -> int:
    left = (
        histogram.swapaxes(0, axis)
        .reshape(histogram.shape[axis], -1, 2)
        .sum(axis=1)
        .cumsum(axis=0)
    )
    return int((_leaf_gain(left) + _leaf_gain(left[-1] - left)).argmax()) + 1


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + LEAF_L2_PENALTY)


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histogram(
    cells: np.ndarray, term: Term, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    shape = _term_shape(term)
    return np.stack(
        [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in grad_hess
        ],
        axis=-1,
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantile bin edges, each moved halfway to the next larger value so splits fall between values."""
    ordered = np.sort(values)
    quantiles = ordered[np.arange(1, BINS) * len(ordered) // BINS]
    next_values = ordered[
        np.minimum(np.searchsorted(ordered, quantiles, "right"), len(ordered) - 1)
    ]
    return (quantiles + next_values) / 2


def _bin_features(edges: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(edges, features.T)
        ]
    )


def _term_shape(term: Term) -> tuple[int, ...]:
    return (BINS,) if len(term) == 1 else (PAIR_BINS, PAIR_BINS)


def _cells(bins: np.ndarray, term: Term) -> np.ndarray:
    shape = _term_shape(term)
    return np.ravel_multi_index(
        [bins[feature] * size // BINS for feature, size in zip(term, shape)], shape
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
