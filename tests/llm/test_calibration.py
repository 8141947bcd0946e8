"""The calibration finds its one minimum, also where full Newton steps would run away."""

from __future__ import annotations

import numpy as np

from riskledger.llm.calibration import fit_calibration


def plain_full_steps(x, y, ridge=1e-2, steps=40):
    """Newton steps without a check, to show that the case is a hard one."""
    x = np.c_[(x - x.mean(0)) / x.std(0), np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return ((x @ w > 0) == y).mean()


def nearly_separable(seed):
    rng = np.random.default_rng(seed)
    y = (rng.random(2000) < 0.5).astype(int)
    x = np.where(y == 1, 1.0, -1.0) + rng.normal(0, 0.05, 2000)
    x[:3] = rng.normal(0, 60, 3)  # a few texts far from all others
    return np.c_[x, x ** 2], y


def test_nearly_separable_classes():
    worst = 1.0
    for seed in range(40):
        x, y = nearly_separable(seed)
        p = fit_calibration(x, y, {0: 1000, 1: 1000})(x)
        assert ((p >= 0.5) == y).mean() > 0.99, seed
        worst = min(worst, plain_full_steps(x, y))
    assert worst < 0.9


def test_shares_of_the_population_and_constant_features():
    y = np.r_[np.zeros(50), np.ones(50)].astype(int)
    p = fit_calibration(np.ones((100, 2)), y, {0: 900, 1: 100})(np.ones((1, 2)))
    assert abs(p[0] - 0.1) < 0.01
