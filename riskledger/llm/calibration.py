"""Logistic calibration of a few features to a probability."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Calibration:
    """Probability of class 1 from standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        z = np.c_[(features - self.mean) / self.scale, np.ones(len(features))] @ self.weights
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_calibration(features: np.ndarray, labels: np.ndarray, sizes: dict[int, int],
                    ridge: float = 1e-2, steps: int = 200) -> Calibration:
    """Ridge logistic regression by Newton steps, each halved until the loss falls.

    ``sizes`` are the class sizes of the population: sampled rows are weighted
    so that the classes keep those shares. The loss has one minimum; not to
    reach it within ``steps`` is an error.
    """
    y = labels.astype(float)
    mean, scale = features.mean(0), features.std(0)
    scale = np.where(scale > 0, scale, 1.0)
    x = np.c_[(features - mean) / scale, np.ones(len(features))]
    total = sum(sizes.values())
    share = np.where(y == 1, sizes.get(1, 0) / total / max(y.sum(), 1),
                     sizes.get(0, 0) / total / max((1 - y).sum(), 1)) * len(y)

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(share @ (np.logaddexp(0, z) - y * z) + ridge / 2 * w @ w)

    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        gradient = x.T @ (share * (y - p)) - ridge * w
        if np.abs(gradient).max() < 1e-6 * len(y):
            return Calibration(mean, scale, w)
        step = np.linalg.solve(x.T @ (x * (share * p * (1 - p))[:, None]) + ridge * np.eye(len(w)), gradient)
        # a step is good if it brings a part of what its slope promises
        while loss(w + step) > loss(w) - 1e-4 * gradient @ step and np.abs(step).max() > 1e-12:
            step = step / 2
        w = w + step
    raise RuntimeError(f"the calibration did not converge in {steps} steps")
