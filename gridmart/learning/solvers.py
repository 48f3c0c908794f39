"""Least squares on normal equations. These run inside tasks, on matrices of one row per feature."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Tasks get these functions along with their closures, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_ridge(
    gram: np.ndarray,
    moments: np.ndarray,
    penalty: float,
    prior: np.ndarray | float = 0.0,
) -> np.ndarray:
    """The coefficients with the least squared error plus ``penalty`` times their squared distance to a prior.

    ``gram`` is X'X and ``moments`` is X'y. A leading axis stacks several independent problems.
    """
    stiffened = gram + penalty * np.eye(gram.shape[-1])
    return np.linalg.solve(stiffened, (moments + penalty * prior)[..., None])[..., 0]


def solve_non_negative_ridge(
    gram: np.ndarray, moments: np.ndarray, penalty: float
) -> np.ndarray:
    """`ridge` with no coefficient below zero, by the active set method of Lawson and Hanson (1974)."""
    best, best_gain = np.zeros_like(moments), 0.0
    while True:
        pull = np.where(best > 0, 0.0, moments - gram @ best)
        if pull.max() <= 0:
            return best
        free, point = best > 0, best
        free[pull.argmax()] = True
        while True:
            goal = np.zeros_like(moments)
            goal[free] = solve_ridge(gram[np.ix_(free, free)], moments[free], penalty)
            blocked = np.flatnonzero(goal < 0)
            if not blocked.size:
                break
            steps = point[blocked] / (point[blocked] - goal[blocked])
            point = np.maximum(point + steps.min() * (goal - point), 0.0)
            free[blocked[steps.argmin()]] = False
        # Every exact step lowers the error, so one that does not is down to floating point.
        if (gain := moments @ goal) <= best_gain:
            return best
        best, best_gain = goal, gain
