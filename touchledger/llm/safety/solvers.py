"""Newton solvers for fitting a linear SVM and its calibration, two small convex problems on a bounded sample."""

from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 50


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_linear_svm(
    features: np.ndarray, is_positive: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and return its weights. Rows with zero cost are ignored."""
    labels, costs = np.where(is_positive, 1, -1).astype(features.dtype), costs.astype(
        features.dtype
    )

    def objective(weights: np.ndarray) -> float:
        slack = np.maximum(1 - labels * (features @ weights), 0).astype(np.float64)
        return float(weights @ weights + costs @ slack**2)

    def newton_update(weights: np.ndarray) -> np.ndarray:
        is_support = (costs > 0) & (labels * (features @ weights) < 1)
        scales = np.sqrt(costs[is_support])
        vectors = features[is_support]
        vectors *= scales[:, None]
        hessian = vectors.T @ vectors + np.eye(len(weights))
        return np.linalg.solve(
            hessian, vectors.T @ (scales * labels[is_support])
        ).astype(features.dtype)

    return _minimise(
        objective, newton_update, np.zeros(features.shape[1], dtype=features.dtype)
    )


def fit_calibration(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit Platt scaling (logistic regression with smoothed targets) and return its weights."""
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    ridge = 0.05

    def objective(weights: np.ndarray) -> float:
        logits = features @ weights
        return float(
            np.logaddexp(0, logits).sum()
            - targets @ logits
            + ridge / 2 * weights @ weights
        )

    def newton_update(weights: np.ndarray) -> np.ndarray:
        probs = logistic(features @ weights)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + ridge * np.eye(len(weights))
        return weights + np.linalg.solve(
            hessian, features.T @ (targets - probs) - ridge * weights
        )

    return _minimise(objective, newton_update, np.zeros(features.shape[1]))


def _minimise(
    objective: Callable, newton_update: Callable, weights: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        direction = newton_update(weights) - weights
        best = min(
            (weights + step_size * direction for step_size in (1, 0.5, 0.2, 0.05)),
            key=objective,
        )
        if objective(best) > objective(weights) * (1 - 1e-6):
            break
        weights = best
    return weights
