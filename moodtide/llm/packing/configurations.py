"""Solve the cutting-stock LP for a few piece sizes (Gilmore and Gomory, 1961).

A *configuration* specifies how many pieces of each size go into one sequence. There are too many
to enumerate, so each simplex iteration generates its entering column by solving a knapsack problem.
"""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-7
_MAX_STEPS_PER_SIZE = 50


def optimize_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (one per row) and the fractional sequence counts that meet `demands`.

    The solution stays feasible throughout, so the iteration limit can only affect optimality.
    """
    configurations = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    solution = basis_inv @ demands
    for _ in range(_MAX_STEPS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = basis_inv @ entering
        eligible = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible[np.argmin(solution[eligible] / direction[eligible])]
        pivot_row = basis_inv[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        solution = np.maximum(solution - direction * step, 0)
        configurations[leaving], basis_inv[leaving], solution[leaving] = (
            entering,
            pivot_row,
            step,
        )
    return configurations, solution


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack, vectorised over blocks of `sizes.min()` capacities."""
    values = np.zeros(capacity + 1)
    choices = np.zeros(capacity + 1, int)
    block_size = sizes.min()
    for start in range(block_size, capacity + 1, block_size):
        capacities = np.arange(start, min(start + block_size, capacity + 1))
        residuals = capacities[:, None] - sizes
        candidates = np.where(residuals >= 0, values[residuals] + prices, 0)
        choices[capacities], values[capacities] = candidates.argmax(
            axis=1
        ), candidates.max(axis=1).clip(0)
    counts = np.zeros(len(sizes), int)
    remaining_capacity = capacity
    while values[remaining_capacity] > 0:
        counts[choices[remaining_capacity]] += 1
        remaining_capacity -= sizes[choices[remaining_capacity]]
    return counts
