"""Cutting stock solver for a size histogram, using column generation (Gilmore and Gomory, 1961).

Running time depends only on the bin capacity, not on the number of items in the histogram.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

# Column generation stops within this relative gap of the linear program (LP) optimum.
TOLERANCE = 1e-4
_EPSILON = 1e-9


def solve_cutting_stock(demand: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of bins for each pattern of slot sizes, given the item count per size.

    A slot may hold a smaller item: the n-th largest slot in the plan fits the n-th largest item.
    The LP solution is rounded down, and the few remaining items are packed by best fit.
    """
    if not demand:
        return Counter()
    sizes = np.array(sorted(demand, reverse=True))
    counts = np.array([demand[size] for size in sizes])
    patterns, amounts = solve_lp_relaxation(sizes, counts, capacity)
    amounts = np.floor(amounts + 1e-6).astype(np.int64)

    plan = Counter[Pattern]()
    for pattern, amount in zip(patterns, amounts.tolist()):
        plan[tuple(np.repeat(sizes, pattern).tolist())] += amount
    shortfall = np.maximum.accumulate(
        np.maximum(np.cumsum(counts - amounts @ patterns), 0)
    )
    plan.update(
        _pack_best_fit(
            np.repeat(sizes, np.diff(shortfall, prepend=0)).tolist(), capacity
        )
    )
    return +plan


def solve_lp_relaxation(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (slot counts per size) and fractional amounts that minimise bin count.

    `sizes` must be in descending order. Runs the revised simplex method on a column pool that the
    knapsack subproblem regenerates from the current dual prices. Zero-cost substitution columns
    reassign a slot to the next smaller size, keeping the duals monotonic and speeding convergence.
    """
    n_sizes = len(sizes)
    substitution_cols = np.eye(n_sizes, k=1) - np.eye(n_sizes)
    items_per_bin = (capacity // sizes).astype(float)
    cost = np.ones(n_sizes)
    basis = np.diag(items_per_bin)
    inverse = np.diag(1 / items_per_bin)
    # Perturb the demand slightly to avoid ties in the ratio test, which can cause cycling.
    perturbed_demand = counts * (1 + 1e-7 * np.random.default_rng(0).random(n_sizes))
    lower_bound = counts @ sizes.astype(float) / capacity
    while True:
        # Use a Newton step to correct rounding errors that pivoting leaves in the inverse. Do not
        # refactorise: multithreaded OpenBLAS can deadlock on it in a process that started a JVM.
        inverse = 2 * inverse - inverse @ basis @ inverse
        amounts = np.maximum(perturbed_demand @ inverse, 0)
        duals = inverse @ cost
        patterns = solve_pricing_problem(sizes, duals, capacity)
        lower_bound = max(lower_bound, amounts @ cost / (patterns @ duals).max())
        if amounts @ cost <= lower_bound * (1 + TOLERANCE):
            return basis[cost > 0].astype(np.int64), amounts[cost > 0]
        for _ in range(n_sizes):
            gains = np.concatenate([patterns @ duals - 1, np.diff(duals, append=0)])
            if gains[entering := gains.argmax()] <= _EPSILON:
                break
            is_pattern = entering < n_sizes
            column = (
                patterns[entering]
                if is_pattern
                else substitution_cols[entering - n_sizes]
            )
            direction = column @ inverse
            candidates = np.flatnonzero(direction > 1e-7)
            leaving = candidates[(amounts[candidates] / direction[candidates]).argmin()]
            step = amounts[leaving] / direction[leaving]
            pivot = inverse[:, leaving].copy()
            pivot /= direction[leaving]
            amounts = np.maximum(amounts - step * direction, 0)
            inverse -= np.outer(pivot, direction)
            amounts[leaving], inverse[:, leaving] = step, pivot
            basis[leaving], cost[leaving] = column, is_pattern
            duals = inverse @ cost


def solve_pricing_problem(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, find the highest-value pattern containing it, via an unbounded knapsack."""
    best_value = np.zeros(capacity + 1)
    best_pattern = np.zeros((capacity + 1, len(sizes)))
    for space in range(sizes[-1], capacity + 1):
        start = np.searchsorted(-sizes, -space)
        candidate_values = best_value[space - sizes[start:]] + duals[start:]
        best = candidate_values.argmax()
        if candidate_values[best] > 0:
            best_value[space], best_pattern[space] = (
                candidate_values[best],
                best_pattern[space - sizes[start + best]],
            )
            best_pattern[space, start + best] += 1
    return best_pattern[capacity - sizes] + np.eye(len(sizes))


def _pack_best_fit(sizes: list[int], capacity: int) -> list[Pattern]:
    bins: list[tuple[int, Pattern]] = []
    for size in sizes:
        best_idx = bisect_left(bins, (size,))
        remaining, items = (
            bins.pop(best_idx) if best_idx < len(bins) else (capacity, ())
        )
        insort(bins, (remaining - size, (*items, size)))
    return [items for _, items in bins]
