"""A small ridge-regularised logistic regression, fitted on the driver from a bounded table."""

from __future__ import annotations

import numpy as np


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1.0) -> np.ndarray:
    """Coefficients for the columns of ``x``, the intercept last; ``y`` may be probabilities.

    Without rows, or with one outcome only, the ridge keeps the result finite.
    """
    x = np.column_stack((x, np.ones(len(x))))
    weight = np.ones(len(x)) if weight is None else weight
    beta, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, x.T @ (weight * (y - p)) - penalty @ beta)
        beta += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return beta
