"""Logistic regression in numpy for models fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, l2: float = 1e-4,
                 steps: int = 200, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and intercepts of one logistic model for each column of ``y``, fitted together.

    ``weight`` weighs rows.  With no rows, every model answers one half."""
    x, y = np.asarray(x, np.float32), np.asarray(y, np.float32)
    w, b = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
    if not len(x):
        return w, b
    weight = np.ones(len(x), np.float32) if weight is None else np.asarray(weight, np.float32)
    share = (weight / weight.sum())[:, None]
    moments = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(b), np.zeros_like(b)]
    for step in range(1, steps + 1):
        error = (sigmoid(x @ w + b) - y) * share
        for k, (value, slope) in enumerate(((w, x.T @ error + l2 * w), (b, error.sum(0)))):
            m, v = moments[2 * k], moments[2 * k + 1]
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            value -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return w, b


def balanced(y: np.ndarray) -> np.ndarray:
    """Row weights that give both values of a 0/1 label the same total."""
    share = float(np.mean(y)) if len(y) else 0.5
    return np.where(y > 0, 0.5 / max(share, 1e-6), 0.5 / max(1 - share, 1e-6)).astype(np.float32)
