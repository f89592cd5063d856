"""Logistic regression on a sample that fits in memory."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Just enough regularisation to keep the bias finite when there is only one class.
_BIAS_PENALTY = 0.05
_NEWTON_STEPS = 25
_TOLERANCE = 1e-4


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


class LogisticModel(NamedTuple):
    """A linear model of log odds."""

    weights: np.ndarray
    bias: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of each row."""
        return (features @ self.weights.astype(features.dtype)).astype(
            np.float64
        ) + self.bias

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray | float = 1.0,
        *,
        penalty: float = 1.0,
        prior: LogisticModel | None = None,
    ) -> LogisticModel:
        """Minimise the log loss plus `penalty / 2` times the squared L2 distance from `prior` (zero by default)."""
        prior = prior or cls(np.zeros(features.shape[1]))
        prior_params = np.append(prior.weights, prior.bias)
        penalties = np.append(np.full(features.shape[1], penalty), _BIAS_PENALTY)

        def compute_loss(params: np.ndarray) -> float:
            margins = cls(params[:-1], params[-1]).margins(features)
            log_loss = np.sum(
                sample_weight * (np.logaddexp(0, margins) - labels * margins)
            )
            return log_loss + penalties @ (params - prior_params) ** 2 / 2

        params, best_loss = prior_params, compute_loss(prior_params)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(cls(params[:-1], params[-1]).margins(features))
            gradient, hessian = _compute_gradient_and_hessian(
                features,
                sample_weight * (probs - labels),
                sample_weight * probs * (1 - probs),
            )
            step = np.linalg.solve(
                hessian + np.diag(penalties),
                gradient + penalties * (params - prior_params),
            )
            while (new_loss := compute_loss(params - step)) > best_loss:
                step /= 2
            params, improvement, best_loss = (
                params - step,
                best_loss - new_loss,
                new_loss,
            )
            if improvement <= _TOLERANCE * best_loss:
                break
        return cls(params[:-1], float(params[-1]))


def _compute_gradient_and_hessian(
    features: np.ndarray, residuals: np.ndarray, variances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Hessian of the loss, bias last. Works in batches to avoid copying the full feature matrix."""
    num_params = features.shape[1] + 1
    gradient = np.zeros(num_params)
    hessian = np.zeros((num_params, num_params))
    for start in range(0, len(features), 2048):
        rows = slice(start, start + 2048)
        batch = np.pad(
            features[rows].astype(np.float64), ((0, 0), (0, 1)), constant_values=1
        )
        gradient += residuals[rows] @ batch
        batch *= np.sqrt(variances[rows])[:, None]
        hessian += batch.T @ batch
    return gradient, hessian
