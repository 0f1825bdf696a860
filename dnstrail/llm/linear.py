"""Small dense-parameter fits over sparse rows, for models trained on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class Sparse:
    """A matrix held as (row, column, value) triples."""

    def __init__(self, rows, columns, values, shape: tuple[int, int]):
        self.rows, self.columns, self.shape = np.asarray(rows, np.int64), np.asarray(columns, np.int64), shape
        self.values = np.asarray(values, np.float64)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], minlength=self.shape[0])

    def back(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * residuals[self.rows], minlength=self.shape[1])


def sigmoid(x):
    return 0.5 * (1.0 + np.tanh(0.5 * np.asarray(x, np.float64)))


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, steps: int = 100,
             memory: int = 8, tolerance: float = 1e-6) -> np.ndarray:
    """Limited-memory BFGS with a backtracking line search; ``loss`` returns its value and gradient."""
    x, (value, slope) = start, loss(start)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, alphas = slope.copy(), []
        for s, y in reversed(past):
            alphas.append(way @ s / (y @ s))
            way -= alphas[-1] * y
        if past:
            way *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1])
        for (s, y), a in zip(past, reversed(alphas)):
            way += (a - way @ y / (y @ s)) * s
        size, down = 1.0 if past else 1.0 / max(1.0, np.linalg.norm(way)), way @ slope
        while True:
            moved = x - size * way
            new, new_slope = loss(moved)
            if new <= value - 1e-4 * size * down:
                break
            size /= 2
            if size < 1e-12:
                return x
        if (moved - x) @ (new_slope - slope) > 1e-12:
            past = [*past, (moved - x, new_slope - slope)][-memory:]
        done = value - new < tolerance * max(1.0, abs(value))
        x, value, slope = moved, new, new_slope
        if done:
            break
    return x
