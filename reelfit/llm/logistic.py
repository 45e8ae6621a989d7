"""Sparse logistic regression on soft labels, for a bounded number of examples."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

L1_PENALTY = 0.1
L2_PENALTY = 0.03

_TOLERANCE = 1e-10


class Examples(NamedTuple):
    """Grouped training examples with sparse binary features stored as (row, feature) pairs.

    Each group has `n` texts, `positive` of them labelled positive, and a fixed log-odds `offset`.
    """

    row: np.ndarray
    feature: np.ndarray
    offset: np.ndarray
    n: np.ndarray
    positive: np.ndarray


def fit_logistic(examples: Examples, n_features: int) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and an intercept with an elastic-net penalty.

    Uses the projected Newton method (Bertsekas, 1982). Each step takes a few passes over the
    nonzero entries, regardless of the number of features.
    """
    # Add half an example per class so the intercept (last feature) is finite if a class is absent.
    offset, n, positive = map(np.append, examples[2:], (0, 1, 0.5))
    row = np.append(examples.row, np.arange(len(n)))
    feature = np.append(examples.feature, np.full(len(n), n_features))
    used_features, feature = np.unique(feature, return_inverse=True)
    is_penalised = used_features < n_features
    lower_bound = np.where(is_penalised, 0, -np.inf)

    def matvec(values: np.ndarray) -> np.ndarray:
        return np.bincount(row, values[feature], len(n))

    def rmatvec(values: np.ndarray) -> np.ndarray:
        return np.bincount(feature, values[row], len(used_features))

    def loss(weights: np.ndarray) -> float:
        margins = offset + matvec(weights)
        penalised = weights[:-1]
        penalty = L1_PENALTY * penalised.sum() + L2_PENALTY / 2 * (penalised**2).sum()
        return (n * np.logaddexp(0, margins) - positive * margins).sum() + penalty

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(offset + matvec(weights))
        gradient = rmatvec(n * probs - positive)
        gradient += is_penalised * (L1_PENALTY + L2_PENALTY * weights)
        variance = n * probs * (1 - probs)
        hessian_diag = rmatvec(variance) + L2_PENALTY
        is_free = weights - gradient / hessian_diag > lower_bound
        step = _solve(
            lambda x: is_free * (rmatvec(variance * matvec(x)) + L2_PENALTY * x),
            is_free * -gradient,
            hessian_diag,
        )
        return np.where(is_free, step, -gradient / hessian_diag)

    weights = np.zeros(len(used_features))
    current_loss, improvement = loss(weights), np.inf
    while improvement > _TOLERANCE * current_loss:
        step = newton_step(weights)
        while (
            trial_loss := loss(np.maximum(weights + step, lower_bound))
        ) > current_loss:
            step /= 2
        weights, current_loss, improvement = (
            np.maximum(weights + step, lower_bound),
            trial_loss,
            current_loss - trial_loss,
        )
    return np.bincount(used_features[:-1], weights[:-1], n_features).astype(
        float
    ), float(weights[-1])


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def _solve(
    matvec: Callable[[np.ndarray], np.ndarray],
    residual: np.ndarray,
    diagonal: np.ndarray,
) -> np.ndarray:
    """Approximately solve a positive definite system by preconditioned conjugate gradients.

    The solver starts from zero, so pass the right-hand side as the initial `residual`.
    """
    solution = np.zeros(len(residual))
    direction = residual / diagonal
    error = initial_error = (residual * direction).sum()
    while error > 1e-4 * initial_error:
        product = matvec(direction)
        step_size = error / (direction * product).sum()
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, prev_error = (residual**2 / diagonal).sum(), error
        direction = residual / diagonal + error / prev_error * direction
    return solution
