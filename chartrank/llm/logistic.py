"""Logistic regression for a few features and a bounded number of rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from chartrank.session import ship_by_value

ship_by_value(__name__)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> Callable[[np.ndarray], np.ndarray]:
    """A function from feature rows to probabilities, fitted by Newton's method on standardised features."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    design = lambda rows: np.column_stack([np.ones(len(rows)), (rows - mean) / scale])
    a, w = design(x), np.zeros(x.shape[1] + 1)
    penalty = ridge * np.eye(len(w))
    penalty[0, 0] = 1e-6
    for _ in range(steps):
        p = sigmoid(a @ w)
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + penalty, a.T @ (p - y) + penalty @ w)
    return lambda rows: sigmoid(design(rows) @ w)
