"""Sparse logistic regression on hashed features, for samples of bounded size."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from platewise.llm.arrays import Ragged, sigmoid

_MAX_STEPS = 200
_TOLERANCE = 1e-5
_MIN_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """Weights for hash buckets (sorted ascending) and dense inputs, plus an intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    input_weights: np.ndarray
    intercept: float

    def probability(
        self, features: Ragged, inputs: np.ndarray | None = None
    ) -> np.ndarray:
        """Predict each row's probability of label 1 from hashed features and any ``inputs``."""
        has_weight = np.zeros(
            max(features.values.max(initial=0), *self.buckets[-1:], 0) + 1, bool
        )
        has_weight[self.buckets] = True
        active_features = features.where(has_weight[features.values])
        weights = self.weights[np.searchsorted(self.buckets, active_features.values)]
        log_odds = active_features.with_values(weights).reduce(np.add)
        if inputs is not None:
            log_odds += (inputs * self.input_weights).sum(axis=1)
        return sigmoid(log_odds + self.intercept)


def fit_logistic(
    features: Ragged,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    inputs: np.ndarray | None = None,
    scales: np.ndarray | None = None,
    l1: float = 0.0,
    l2: float = 1.0,
) -> LinearModel:
    """Minimise the summed log loss plus an elastic-net penalty on the bucket weights.

    Each row of ``features`` lists its active buckets, and its loss is weighted by
    ``sample_weight``. ``scales``, indexed by bucket, overrides the default feature value of 1; a
    larger scale means weaker regularisation. The intercept and the weights of ``inputs`` get only a
    small L2 penalty, which keeps them finite when all labels are the same.
    """
    inputs = np.empty((len(labels), 0)) if inputs is None else inputs
    dense = np.column_stack([inputs, np.ones(len(labels))])
    buckets, columns = np.unique(features.values, return_inverse=True)
    scale = np.ones(len(buckets)) if scales is None else scales[buckets]
    lasso = np.concatenate([l1 / scale, np.zeros(dense.shape[1])])
    ridge = np.concatenate([l2 / scale**2, np.full(dense.shape[1], _MIN_L2_PENALTY)])
    lengths = features.lengths
    num_buckets = len(buckets)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = (
            features.with_values(weights[columns]).reduce(np.add)
            + dense @ weights[num_buckets:]
        )
        errors = sample_weight * (sigmoid(log_odds) - labels)
        gradient = np.append(
            np.bincount(columns, np.repeat(errors, lengths), num_buckets),
            errors @ dense,
        )
        loss = (
            sample_weight @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + ridge @ weights**2 / 2
        )
        return loss, gradient + ridge * weights

    squared_norms = np.append(
        np.bincount(columns, minlength=num_buckets), (dense**2).sum(axis=0)
    )
    weights = _minimise(objective, lasso, curvature=squared_norms / 4 + ridge)
    nonzero = np.flatnonzero(weights[:num_buckets])
    return LinearModel(
        buckets[nonzero], weights[nonzero], weights[num_buckets:-1], float(weights[-1])
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    lasso: np.ndarray,
    curvature: np.ndarray,
) -> np.ndarray:
    """Minimise the objective plus an L1 penalty with OWL-QN (Andrew and Gao, 2007).

    This orthant-wise L-BFGS clips each step so that no L1-penalised weight crosses zero.
    """
    weights = np.zeros(len(lasso))
    loss, gradient = objective(weights)
    history = deque(maxlen=10)
    for _ in range(_MAX_STEPS):
        orthant = np.where(weights != 0, np.sign(weights), -np.sign(gradient))
        is_inactive = (weights == 0) & (np.abs(gradient) <= lasso)
        pseudo_gradient = np.where(is_inactive, 0, gradient + lasso * orthant)
        step = (
            -_apply_inverse_hessian(pseudo_gradient, history, curvature) * ~is_inactive
        )
        for _ in range(30):
            trial_weights = weights + step
            trial_weights[(trial_weights * orthant < 0) & (lasso > 0)] = 0
            trial_loss, trial_gradient = objective(trial_weights)
            trial_loss += lasso @ np.abs(trial_weights)
            if trial_loss < loss:
                break
            step /= 2
        else:
            break
        history.append((trial_weights - weights, trial_gradient - gradient))
        improvement = loss - trial_loss
        weights = trial_weights
        loss = trial_loss
        gradient = trial_gradient
        if improvement < _TOLERANCE * loss:
            break
    return weights


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque, curvature: np.ndarray
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    vector = vector / curvature
    if history:
        step, grad_diff = history[-1]
        vector *= step @ grad_diff / (grad_diff @ (grad_diff / curvature))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector += (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
