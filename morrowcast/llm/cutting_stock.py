"""Solve the cutting-stock problem for a histogram of exact sizes by column generation (Gilmore and Gomory 1961).

A *pattern* specifies how many pieces of each size go into one bin. Running time depends on the number of distinct
sizes and the capacity, not on the number of pieces. Internally, a pattern is an array with one size index per piece.

The cost of a pivot is quadratic in the number of sizes. When there are many sizes, the demand is therefore partitioned
across several linear programs, keeping pieces that pack well together in the same one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Stop when the relative gap to a proven lower bound, or the improvement from a full sweep of pivots, is at most this.
RELATIVE_GAP = 1e-3

_SIZES_PER_PROGRAM = 512
_TOLERANCE = 1e-9
_MIN_SWEEP_LENGTH = 256


class CuttingPlan(NamedTuple):
    """Patterns as ``{size: count}`` with their bin counts, and a ``lower_bound`` on the bins any plan requires."""

    patterns: list[tuple[dict[int, int], int]]
    lower_bound: int

    @property
    def bins(self) -> int:
        return sum(bins for _, bins in self.patterns)

    @property
    def gap(self) -> float:
        """Relative optimality gap: the maximum fraction of bins that a better plan could save."""
        return 1 - self.lower_bound / self.bins if self.patterns else 0.0


class Knapsack:
    """Find the highest-value pattern containing each size, by dynamic programming over the remaining capacity."""

    def __init__(self, sizes: np.ndarray, values: np.ndarray, capacity: int) -> None:
        # Skip dominated pieces: a piece is only useful if its value exceeds that of every smaller piece.
        undominated = np.flatnonzero(
            values > np.maximum.accumulate(np.r_[0, values[:-1]])
        )
        weights = sizes[undominated]
        profits = values[undominated]
        best_values = np.zeros(capacity + 1)
        self._last = np.full(capacity + 1, -1)
        self._rest = np.zeros(capacity + 1, int)
        # Capacities that differ by less than the smallest weight are independent, so compute them as one block.
        for start in (
            range(weights[0], capacity + 1 - sizes[0], weights[0])
            if len(undominated)
            else ()
        ):
            capacities = np.arange(
                start, min(start + weights[0], capacity + 1 - sizes[0])
            )
            remaining = (
                capacities[:, None]
                - weights[: weights.searchsorted(capacities[-1], "right")]
            )
            candidates = np.where(
                remaining >= 0,
                best_values[remaining] + profits[: remaining.shape[1]],
                0,
            )
            best = remaining.shape[1] - 1 - candidates[:, ::-1].argmax(axis=1)
            best_values[capacities], self._last[capacities], self._rest[capacities] = (
                candidates.max(axis=1),
                undominated[best],
                capacities - weights[best],
            )
        self._rooms = capacity - sizes

    def worths(self, values: np.ndarray) -> np.ndarray:
        """Evaluate each size's pattern at ``values``, which may differ from those the knapsack was solved with."""
        total = np.r_[values, 0][self._last]
        remaining = self._rest
        while remaining.any():
            total = total + total[remaining]
            remaining = remaining[remaining]
        return values + total[self._rooms]

    def pattern(self, size_index: int) -> np.ndarray:
        pieces = [size_index]
        remaining = self._rooms[size_index]
        while self._last[remaining] >= 0:
            pieces.append(self._last[remaining])
            remaining = self._rest[remaining]
        return np.array(pieces)


def _find_fullest_pattern(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve a subset sum for the fullest pattern containing the largest remaining piece, saving small pieces for later."""
    available = np.flatnonzero(demand)[::-1]
    free_capacity = capacity - int(sizes[available[0]])
    candidates = available.repeat(
        np.minimum(
            demand[available] - (available == available[0]),
            free_capacity // sizes[available],
        )
    )
    # Bit n of reachable[i] is set if a subset of the first i candidates sums to n.
    reachable = [1]
    weights = sizes[candidates]
    bitmask = (2 << free_capacity) - 1
    for weight in map(int, weights):
        reachable.append((reachable[-1] | reachable[-1] << weight) & bitmask)
        if reachable[-1] >> free_capacity:
            break
    selected = [available[0]]
    target_sum = reachable[-1].bit_length() - 1
    for index in reversed(range(len(reachable) - 1)):
        if not reachable[index] >> target_sum & 1:
            selected.append(candidates[index])
            target_sum -= int(weights[index])
    return np.array(selected)


class _SimplexBasis:
    """Revised simplex state: as many basic patterns as sizes, and their usage. Starts with single-size patterns."""

    def __init__(self, pieces_per_bin: np.ndarray, demand: np.ndarray) -> None:
        self.patterns = [
            np.full(count, index) for index, count in enumerate(pieces_per_bin)
        ]
        self.uses = demand / pieces_per_bin
        self.duals = 1 / pieces_per_bin
        self._inverse = np.diag(1 / pieces_per_bin)

    def enter(self, pattern: np.ndarray) -> int:
        """Pivot ``pattern`` into the basis at its maximum feasible usage and return the index of the leaving pattern."""
        size_indices, counts = np.unique(pattern, return_counts=True)
        direction = (self._inverse[:, size_indices] * counts).sum(axis=1)
        rows = np.flatnonzero(np.abs(direction) > 1e-11)
        direction = direction[rows]
        ratios = np.divide(
            self.uses[rows],
            direction,
            out=np.full(len(rows), np.inf),
            where=direction > 1e-7,
        )
        leaving = rows[ratios.argmin()]
        step = ratios.min()
        pivot_row = self._inverse[leaving] / direction[ratios.argmin()]
        self._inverse[rows] -= np.outer(direction, pivot_row)
        self.uses[rows] = np.maximum(self.uses[rows] - step * direction, 0)
        self.duals += (1 - self.duals[pattern].sum()) * pivot_row
        self._inverse[leaving], self.uses[leaving], self.patterns[leaving] = (
            pivot_row,
            step,
            pattern,
        )
        return leaving


def _simple_lower_bound(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> float:
    """Bound the bin count by the total size and by the number of pieces over half the capacity, which need a bin each."""
    return max((sizes * demand).sum() / capacity, demand[2 * sizes > capacity].sum())


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = RELATIVE_GAP
) -> tuple[list[np.ndarray], np.ndarray, float]:
    """Return patterns, their fractional usage that meets ``demand``, and a lower bound on the bin count of any plan.

    The basis is warm-started with greedy patterns. The knapsack subproblem then prices new columns until none has a
    negative reduced cost, or until Farley's lower bound shows that the relative gap is at most ``gap``. Column
    generation tails off, so it also stops when a sweep of at least one pivot per size improves by no more than that.
    """
    single_size_counts = capacity // sizes
    basis = _SimplexBasis(single_size_counts, demand)
    while (
        remaining := np.ceil(basis.uses * single_size_counts - 1e-6).astype(np.int64)
    ).any():
        single_size_counts[
            basis.enter(_find_fullest_pattern(sizes, remaining, capacity))
        ] = 0

    lower_bound = _simple_lower_bound(sizes, demand, capacity)
    pattern_values = np.zeros(1)
    while True:
        previous_objective = basis.uses.sum()
        for _ in range(max(len(sizes), _MIN_SWEEP_LENGTH)):
            if pattern_values.max() <= 1 + _TOLERANCE:
                dual_prices = np.maximum(basis.duals, 0)
                knapsack = Knapsack(sizes, dual_prices, capacity)
                pattern_values = knapsack.worths(basis.duals)
                lower_bound = max(
                    lower_bound, (dual_prices * demand).sum() / pattern_values.max()
                )
                if (
                    pattern_values.max() <= 1 + _TOLERANCE
                    or basis.uses.sum() - lower_bound <= gap * lower_bound
                ):
                    return basis.patterns, basis.uses, float(lower_bound)
            basis.enter(knapsack.pattern(pattern_values.argmax()))
            pattern_values = knapsack.worths(basis.duals)
        if previous_objective - basis.uses.sum() <= max(gap, _TOLERANCE) * lower_bound:
            return basis.patterns, basis.uses, float(lower_bound)


def _apply_pattern(
    pattern: np.ndarray, demand: np.ndarray, max_bins: float = np.inf
) -> tuple[np.ndarray, int]:
    """Fill as many whole bins with ``pattern`` as ``max_bins`` and ``demand`` allow, reducing ``demand`` in place."""
    size_indices, counts = np.unique(pattern, return_counts=True)
    bins = int(min(max_bins, (demand[size_indices] // counts).min()))
    demand[size_indices] -= bins * counts
    return pattern, bins


def _pack_greedily(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    remaining = demand.copy()
    while remaining.any():
        yield _apply_pattern(
            _find_fullest_pattern(sizes, remaining, capacity), remaining
        )


def _split_demand(
    greedy_plan: list[tuple[np.ndarray, int]], n_sizes: int
) -> np.ndarray:
    """Return the demand of each linear program. Greedy patterns are assigned round-robin to balance the waste."""
    n_nonzeros = sum(len(set(pattern.tolist())) for pattern, _ in greedy_plan)
    demands = np.zeros(
        (
            (
                1
                if n_sizes <= _SIZES_PER_PROGRAM
                else -(-n_nonzeros // _SIZES_PER_PROGRAM)
            ),
            n_sizes,
        ),
        np.int64,
    )
    for index, (pattern, bins) in enumerate(greedy_plan):
        np.add.at(demands[index % len(demands)], pattern, bins)
    return demands[demands.any(axis=1)]


def solve_cutting_stock(
    histogram: Mapping[int, int], capacity: int, gap: float = RELATIVE_GAP
) -> CuttingPlan:
    """Return a plan with integer bin counts that packs exactly the pieces in ``histogram``.

    The LP solutions are rounded down. The residual demand, less than one bin per pattern, is packed greedily.
    """
    if not histogram:
        return CuttingPlan([], 0)
    if min(histogram) < 1 or max(histogram) > capacity:
        raise ValueError(f"Sizes must lie between 1 and {capacity}")
    sizes, demand = np.array(sorted(histogram.items()), np.int64).T
    lp_demands = _split_demand([*_pack_greedily(sizes, demand, capacity)], len(sizes))
    remaining = demand.copy()
    plan, lower_bound = [], _simple_lower_bound(sizes, demand, capacity)
    for lp_demand in lp_demands:
        size_indices = np.flatnonzero(lp_demand)
        patterns, usages, lp_bound = solve_lp_relaxation(
            sizes[size_indices], lp_demand[size_indices], capacity, gap
        )
        plan += (
            _apply_pattern(size_indices[pattern], remaining, usage + 1e-6)
            for pattern, usage in zip(patterns, usages)
            if usage > 1 - 1e-6
        )
        lower_bound = lp_bound if len(lp_demands) == 1 else lower_bound
    plan += _pack_greedily(sizes, remaining, capacity)
    decoded_patterns = [
        (dict(Counter(sizes[pattern].tolist())), bins) for pattern, bins in plan if bins
    ]
    return CuttingPlan(decoded_patterns, math.ceil(lower_bound * (1 - _TOLERANCE)))
