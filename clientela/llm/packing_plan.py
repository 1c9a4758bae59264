"""Compute a bin-packing plan from a histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The configuration LP (Gilmore
and Gomory, 1961) minimizes the number of sequences needed to cover the histogram. It is solved over
size classes by multiplicative weights (Young, "Randomized Rounding without Solving the Linear
Program", 1995) with a knapsack pricing problem, then rounded to an integer solution over the actual
lengths. Runtime depends on the sequence length, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

NUM_SIZE_CLASSES = 128
# Maximum fraction of a class's demand covered per step. Full coverage divides its price by e**DECAY.
STEP = 0.1
DECAY = 2.0

Configuration = tuple[int, ...]


class RoundingStrategy(NamedTuple):
    """Parameters for rounding the fractional LP solution.

    ``halvings`` is the number of times to fix half of the solution and re-solve the remainder.
    The last ``free`` slots of a full configuration are refilled, tolerating a gap of up to
    ``slack``, given as a fraction of the sequence length.
    """

    halvings: int
    free: int
    slack: float


# Tried in order until one reaches the lower bound. Exact fits consume short pieces, which may be scarce.
ROUNDING_STRATEGIES = (
    RoundingStrategy(0, 2, 0),
    RoundingStrategy(5, 2, 0.001),
    RoundingStrategy(5, 1, 0.001),
)


def plan_sequences(counts: np.ndarray) -> list[tuple[Configuration, int]]:
    """Return (configuration, sequence count) pairs that use every piece exactly once.

    ``counts[length]`` is the number of pieces of that length, up to the sequence capacity.
    """
    capacity = len(counts) - 1
    n_classes = min(NUM_SIZE_CLASSES, capacity)
    size_classes = np.maximum(
        np.rint(np.arange(capacity + 1) * n_classes / capacity), 1
    ).astype(int)
    lower_bound = -(-int(counts @ np.arange(capacity + 1)) // capacity)
    plans = []
    for strategy in ROUNDING_STRATEGIES:
        plans.append(plan := Counter())
        for lengths, n_sequences in _round_solution(
            counts.astype(np.int64), size_classes, strategy
        ):
            plan[lengths] += n_sequences
        if plan.total() == lower_bound:
            break
    return list(min(plans, key=Counter.total).items())


def solve_relaxation(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional sequence counts per configuration that cover ``demand[size]`` exactly."""
    sizes = np.arange(len(demand))
    unmet_demand = demand.astype(float)
    solution = Counter()
    while (is_unmet := unmet_demand > 1e-9 * demand).any():
        coverage = 1 - unmet_demand / np.maximum(demand, 1)
        prices = np.where(is_unmet, sizes * np.exp(-DECAY * coverage), 0)
        configuration = solve_pricing_problem(prices)
        size_counts = np.bincount(configuration, minlength=len(demand))
        n_sequences = np.min(
            np.minimum(STEP * demand, unmet_demand)[size_counts > 0]
            / size_counts[size_counts > 0]
        )
        solution[configuration] += n_sequences
        unmet_demand -= n_sequences * size_counts
    return solution


def solve_pricing_problem(prices: np.ndarray) -> Configuration:
    """Solve an unbounded knapsack of capacity ``len(prices) - 1``; return sizes largest first."""
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    last_sizes = [0] * (capacity + 1)
    for space in range(1, capacity + 1):
        values = best_values[:space] + prices[space:0:-1]
        remainder = int(values.argmax())
        best_values[space], last_sizes[space] = values[remainder], space - remainder
    selected, space = [], capacity
    while space:
        selected.append(last_sizes[space])
        space -= last_sizes[space]
    return tuple(sorted((size for size in selected if prices[size] > 0), reverse=True))


def _round_solution(
    available: np.ndarray, size_classes: np.ndarray, strategy: RoundingStrategy
) -> Iterator[tuple[Configuration, int]]:
    """Round the LP solution, longest pieces first, decrementing ``available`` in place.

    Each fractional remainder carries over to the next configuration. In the final pass, a class's
    leftover pieces start new sequences while shorter pieces are still available to fill them.
    """
    for fraction in [0.5] * strategy.halvings + [1]:
        solution, carry = solve_relaxation(np.bincount(size_classes, available)), 0.5
        for size in range(size_classes[-1], 0, -1):
            for configuration in sorted(
                (c for c in solution if c[0] == size), reverse=True
            ):
                n_sequences, carry = divmod(
                    carry + fraction * solution[configuration], 1
                )
                yield from _allocate_sequences(
                    configuration, int(n_sequences), available, size_classes, strategy
                )
            if fraction == 1:
                n_leftover = int(available[size_classes == size].sum())
                yield from _allocate_sequences(
                    (size,), n_leftover, available, size_classes, strategy
                )


def _allocate_sequences(
    configuration: Configuration,
    quota: int,
    available: np.ndarray,
    size_classes: np.ndarray,
    strategy: RoundingStrategy,
) -> Iterator[tuple[Configuration, int]]:
    """Allocate up to ``quota`` sequences for a configuration, until its first class is exhausted.

    Actual lengths vary within a size class, so the last slots of a full configuration (never the
    first slot) go to the pieces that best fill the remaining space.
    """
    is_full = sum(configuration) == size_classes[-1]
    fixed_sizes = (
        configuration[: max(len(configuration) - strategy.free, 1)]
        if is_full
        else configuration
    )
    while quota and available[size_classes == configuration[0]].any():
        remaining = available.copy()
        space = len(available) - 1
        lengths = []
        for slot, size in enumerate(fixed_sizes):
            candidates = np.flatnonzero(
                (size_classes[: space + 1] == size) & (remaining[: space + 1] > 0)
            )
            if len(candidates):
                target_length = space * size / sum(configuration[slot:])
                lengths.append(
                    int(candidates[np.abs(candidates - target_length).argmin()])
                )
                remaining[lengths[-1]] -= 1
                space -= lengths[-1]
        length_counts = Counter(
            lengths
            + _find_best_fill(space, remaining, int(strategy.slack * len(available)))
        )
        n_sequences = min(
            quota,
            *(
                int(available[length]) // count
                for length, count in length_counts.items()
            ),
        )
        for length, count in length_counts.items():
            available[length] -= n_sequences * count
        quota -= n_sequences
        yield tuple(sorted(length_counts.elements(), reverse=True)), n_sequences


def _find_best_fill(space: int, available: np.ndarray, slack: int) -> list[int]:
    """Solve subset sum to fill ``space`` from ``available``, preferring longer pieces."""
    reachable = 1
    capacity_mask = (2 << space) - 1
    steps = []
    lengths = np.flatnonzero(available[: space + 1])[::-1]
    for length in np.repeat(
        lengths, np.minimum(available[lengths], space // lengths)
    ).tolist():
        steps.append((length, reachable))
        reachable = (reachable | reachable << length) & capacity_mask
        if reachable >> max(space - slack, 1):
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected
