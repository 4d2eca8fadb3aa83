"""Logistic regression on a bounded-size table of counts pre-aggregated by Spark."""

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit MAP weights for `targets` in [0, 1] by damped Newton steps, using a unit Gaussian prior with mean `prior`."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + np.square(weights - prior).sum() / 2
        )

    weights = prior
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ weights)
        hessian = features.T @ (
            features * (counts * probs * (1 - probs))[:, None]
        ) + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (counts * (probs - targets)) + weights - prior
        )
        while np.abs(step).max() >= _TOLERANCE and loss(weights - step) > loss(weights):
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            break
        weights = weights - step
    return weights
