"""Low-dimensional linear models, fitted to a bounded sample using Newton's method."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-7

# Maps signed margins to the loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


class LinearModel(NamedTuple):
    """Linear model with one weight per feature and a bias term."""

    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the margin for each row of ``features``, independent of the rest of the batch."""
        return (features * self.weights).sum(axis=1) + self.bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1. Only valid for ``fit_logistic`` models."""
        return sigmoid(self.margins(features))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> LinearModel:
    """Fit a logistic regression with an L2 ``penalty``. With no training rows, it predicts 0.5."""

    def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        error_probs = sigmoid(-margins)
        return np.logaddexp(0, -margins), -error_probs, error_probs * (1 - error_probs)

    return _minimize(logistic_loss, features, labels, sample_weights, penalty)


def fit_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> LinearModel:
    """Fit a support vector machine in the primal, using the squared hinge loss."""

    def squared_hinge_loss(
        margins: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slack = np.maximum(0, 1 - margins)
        return slack**2, -2 * slack, 2.0 * (slack > 0)

    return _minimize(squared_hinge_loss, features, labels, sample_weights, penalty)


def _minimize(
    loss: Loss,
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> LinearModel:
    signed_features = np.column_stack([features, np.ones(len(features))])
    signed_features *= np.where(labels == 1, 1, -1)[:, None]
    # A small penalty on the bias keeps it finite when all labels are equal.
    ridge = penalty * np.append(np.ones(features.shape[1]), 0.01)

    def objective(params: np.ndarray) -> float:
        return (
            sample_weights @ loss(signed_features @ params)[0] + ridge @ params**2 / 2
        )

    params = np.zeros(len(ridge))
    for _ in range(_MAX_STEPS):
        _, slopes, curvatures = loss(signed_features @ params)
        gradient = signed_features.T @ (sample_weights * slopes) + ridge * params
        hessian_factor = (
            signed_features[curvatures > 0]
            * np.sqrt(sample_weights * curvatures)[curvatures > 0, None]
        )
        step = np.linalg.solve(
            hessian_factor.T @ hessian_factor + np.diag(ridge), gradient
        )
        current_objective = objective(params)
        if gradient @ step <= _TOLERANCE * current_objective:
            break
        while objective(params - step) > current_objective:
            step /= 2
        params -= step
    return LinearModel(params[:-1], float(params[-1]))
