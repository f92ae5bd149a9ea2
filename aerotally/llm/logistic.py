"""Sigmoid function and a minimal logistic regression solver."""

import numpy as np

NEWTON_STEPS = 25


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray, is_positive: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit logistic regression weights by Newton's method, with L2 penalty strength ``ridge``."""
    weights = np.zeros(features.shape[1])
    penalty = ridge * np.eye(len(weights))
    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - is_positive) + ridge * weights
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + penalty
        weights -= np.linalg.solve(hessian, gradient)
    return weights
