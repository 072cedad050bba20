"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). The log-odds are a sum of table lookups, one per feature and one per selected feature pair.
Boosting cycles through the terms and updates each lookup table with a tree of at most four leaves,
fitted on that term's features only.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from shelfgap.llm.logistic import prior_log_odds, sigmoid

# Number of bins for a single feature, and per axis of a pair's lookup table.
_MAX_BINS = 256
_MAX_PAIR_BINS = 32
# Added to each leaf's Hessian sum to shrink the updates of leaves with few rows.
_L2_REGULARIZATION = 5.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters for the main effects and the pairwise interactions."""

    rounds: int = 60
    n_pairs: int = 8
    pair_rounds: int = 20
    learning_rate: float = 0.1


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin edges (``cuts``) per feature and a flat log-odds table per term."""

    cuts: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def contributions(self, features: np.ndarray) -> dict[Term, np.ndarray]:
        """Return each term's contribution to the log-odds of each row."""
        bins = _bin_features(features, self.cuts)
        return {
            term: table[_get_cell_indices(bins, term)]
            for term, table in self.tables.items()
        }

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        baseline = np.full(len(features), self.intercept)
        return sigmoid(sum(self.contributions(features).values(), baseline))


def fit(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the feature pairs that best explain the residuals."""
    if not len(labels):
        return AdditiveModel([], prior_log_odds(0, 0), {})
    bin_edges = [_compute_bin_edges(column) for column in features.T]
    model = AdditiveModel(bin_edges, prior_log_odds(labels.sum(), len(labels)), {})
    bins = _bin_features(features, bin_edges)
    log_odds = np.full(len(labels), model.intercept)

    def fit_tree(term: Term, cells: np.ndarray) -> tuple[float, np.ndarray]:
        probs = sigmoid(log_odds)
        shape = (_MAX_BINS,) if len(term) == 1 else (_MAX_PAIR_BINS, _MAX_PAIR_BINS)
        weights = labels - probs, probs * (1 - probs)
        sums = np.stack(
            [np.bincount(cells, w, np.prod(shape)).reshape(shape) for w in weights]
        )
        return _fit_feature_tree(sums) if len(term) == 1 else _fit_pair_tree(sums)

    def boost(terms: list[Term], rounds: int) -> None:
        cells = {term: _get_cell_indices(bins, term) for term in terms}
        for term in terms * rounds:
            step = config.learning_rate * fit_tree(term, cells[term])[1].ravel()
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step[cells[term]]

    boost([(feature,) for feature in range(len(bin_edges))], config.rounds)
    gains = {
        pair: fit_tree(pair, _get_cell_indices(bins, pair))[0]
        for pair in combinations(range(len(bin_edges)), 2)
    }
    boost(
        sorted(gains, key=gains.get, reverse=True)[: config.n_pairs], config.pair_rounds
    )
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return equal-frequency bin edges, each midway between a quantile and the next distinct value."""
    distinct = np.unique(values)
    lower = np.quantile(values, np.arange(1, _MAX_BINS) / _MAX_BINS, method="lower")
    upper = np.append(distinct, np.inf)[np.searchsorted(distinct, lower, side="right")]
    return (lower + upper) / 2


def _bin_features(
    features: np.ndarray, bin_edges: list[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)
    ]


def _get_cell_indices(bins: list[np.ndarray], term: Term) -> np.ndarray:
    """Return each row's index into the term's flat lookup table."""
    if len(term) == 1:
        return bins[term[0]]
    row, column = (bins[feature] // (_MAX_BINS // _MAX_PAIR_BINS) for feature in term)
    return row * _MAX_PAIR_BINS + column


def _fit_stumps(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the best single split along the last axis.

    Returns the gain, the last bin left of the split, and each bin's Newton step. The first axis of
    ``sums`` holds the residual and Hessian sums; any middle axes are batch dimensions.
    """
    left_sums = np.cumsum(sums, axis=-1)
    right_sums = left_sums[..., -1:] - left_sums
    left, right = (
        residual / (hessian + _L2_REGULARIZATION)
        for residual, hessian in (left_sums, right_sums)
    )
    gains = left * left_sums[0] + right * right_sums[0]
    best_split = gains.argmax(axis=-1, keepdims=True)
    left, right = (
        np.take_along_axis(steps, best_split, axis=-1) for steps in (left, right)
    )
    return (
        gains.max(axis=-1),
        best_split[..., 0],
        np.where(np.arange(sums.shape[-1]) <= best_split, left, right),
    )


def _fit_feature_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Greedily fit a depth-2 tree on a single feature."""
    is_left = np.arange(_MAX_BINS) <= _fit_stumps(sums)[1]
    gains, _, (left, right) = _fit_stumps(
        np.stack([sums * is_left, sums * ~is_left], axis=1)
    )
    return gains.sum(), np.where(is_left, left, right)


def _fit_pair_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a depth-2 tree with one feature per level, trying every root split of both features."""
    (row_gain, row_steps), (col_gain, col_steps) = map(
        _fit_row_first_tree, (sums, sums.swapaxes(1, 2))
    )
    return (row_gain, row_steps) if row_gain >= col_gain else (col_gain, col_steps.T)


def _fit_row_first_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    left_sums = np.cumsum(sums, axis=1)
    (left_gains, _, left), (right_gains, _, right) = _fit_stumps(
        left_sums
    ), _fit_stumps(left_sums[:, -1:] - left_sums)
    split = np.argmax(left_gains + right_gains)
    is_left = np.arange(_MAX_PAIR_BINS)[:, None] <= split
    return left_gains[split] + right_gains[split], np.where(
        is_left, left[split], right[split]
    )
