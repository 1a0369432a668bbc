"""A generalised additive classifier with pairwise interactions, stored as lookup tables.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise
interactions" (2013). Shallow single-feature trees are boosted round-robin so that feature order
does not bias attribution, and each feature's trees are summed into one table over its bins.
The feature pairs that best explain the residuals are then boosted into 2D tables in the same way.
"""

import itertools
from dataclasses import dataclass

import numpy as np

from platewise.llm.arrays import sigmoid

# Feature bins per row or column of an interaction table, and the L2 penalty on leaf values.
_PAIR_COARSENING = 4
_LEAF_PENALTY = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Maximum bins per feature, number of interaction pairs, boosting cycles and learning rate."""

    bins: int = 64
    pairs: int = 8
    cycles: int = 80
    learning_rate: float = 0.1


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges for each feature, and a log-odds table for each feature and selected pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return every row's bin index for each feature."""
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def cells(
        self, bins: list[np.ndarray], term: Term
    ) -> tuple[np.ndarray, tuple[int, ...]]:
        """Return each row's flat index into the term's lookup table, and the table's shape."""
        width = _PAIR_COARSENING if len(term) > 1 else 1
        shape = tuple(len(self.edges[feature]) // width + 1 for feature in term)
        return (
            np.ravel_multi_index([bins[feature] // width for feature in term], shape),
            shape,
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1, with one lookup and addition per table."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.take(self.cells(bins, term)[0])
        return sigmoid(log_odds)


def fit_additive(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model to 0/1 labels with frequency weights. With no rows, the model predicts 0.5."""
    prior = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
    model = AdditiveModel(
        [_compute_bin_edges(column, config.bins) for column in features.T], prior, {}
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), prior)

    def build_histograms(cells: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        """Sum the negative gradient and the Hessian of the loss in each cell."""
        probs = sigmoid(log_odds)
        stats = weights * (labels - probs), weights * probs * (1 - probs)
        return np.stack(
            [np.bincount(cells, stat, np.prod(shape)).reshape(shape) for stat in stats]
        )

    def boost(terms: list[Term]) -> None:
        layouts = {term: model.cells(bins, term) for term in terms}
        for term in terms * config.cycles:
            step = (
                config.learning_rate
                * _fit_best_tree(build_histograms(*layouts[term]))[1]
            )
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step.take(layouts[term][0])

    def compute_pair_gain(pair: Term) -> float:
        return _fit_best_tree(build_histograms(*model.cells(bins, pair)))[0]

    feature_indices = range(features.shape[1])
    boost([(feature,) for feature in feature_indices])
    pairs = sorted(
        itertools.combinations(feature_indices, 2), key=compute_pair_gain, reverse=True
    )
    boost(pairs[: config.pairs])
    return model


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges, half at quantiles and half uniform, each midway between observed values.

    Quantile bins alone can span a gap in the data, which is often where the class boundary lies.
    """
    unique_values = np.unique(values).astype(np.float64)
    if len(unique_values) < 2:
        return np.empty(0)
    fractions = np.arange(max_bins // 2) / (max_bins // 2)
    candidates = np.append(
        np.quantile(values, fractions),
        unique_values[0] + fractions * (unique_values[-1] - unique_values[0]),
    )
    upper_indices = np.unique(
        np.searchsorted(unique_values, candidates, "right").clip(
            1, len(unique_values) - 1
        )
    )
    return (unique_values[upper_indices - 1] + unique_values[upper_indices]) / 2


def _fit_best_tree(histograms: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and table of Newton steps for the best tree with one split per axis.

    The tree is a stump for a single feature and has four quadrants for a pair. All candidate
    splits are scored using cumulative sums.
    """
    leaves = [histograms]
    for axis in range(1, histograms.ndim):
        left_sums = [leaf.cumsum(axis) for leaf in leaves]
        leaves = [
            side for left in left_sums for side in (left, left.take([-1], axis) - left)
        ]
    gradient, hessian = np.stack(leaves, axis=-1)
    leaf_values = gradient / (hessian + _LEAF_PENALTY)
    gains = (gradient * leaf_values).sum(axis=-1)
    best_split = np.unravel_index(gains.argmax(), gains.shape)
    sides = [
        (np.arange(size) > threshold).astype(int)
        for size, threshold in zip(gains.shape, best_split)
    ]
    return (
        float(gains[best_split]),
        leaf_values[best_split].reshape([2] * len(best_split))[np.ix_(*sides)],
    )
