"""Plan sequence packing layouts using only a histogram of chunk lengths.

Implements the non-negative least squares packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Runtime and output size scale with the context window, not with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

Combination = tuple[int, ...]


class PackingLayout(NamedTuple):
    """A packing pattern shared by `repeats` sequences, each holding `slots[length]` chunks of each length."""

    slots: dict[int, int]
    repeats: int


def plan_layouts(histogram: np.ndarray) -> list[PackingLayout]:
    """Return layouts totaling exactly `histogram[length]` slots per length. The last index is the window size."""
    remaining = histogram.astype(np.int64)
    layouts = []

    def add_layout(slots: dict[int, int], max_repeats: float) -> None:
        repeats = int(
            min(
                max_repeats,
                *(remaining[length] // count for length, count in slots.items()),
            )
        )
        if repeats:
            layouts.append(PackingLayout(slots, repeats))
            remaining[list(slots)] -= repeats * np.array(list(slots.values()))

    for combination, repeats in sorted(
        solve_repeats(histogram).items(), key=lambda entry: -entry[1]
    ):
        add_layout(Counter(combination), round(repeats))
    while remaining.any():
        add_layout(_greedy_fill_window(remaining), np.inf)
    return layouts


def enumerate_combinations(window_size: int) -> Iterator[np.ndarray]:
    """Yield all combinations of up to three chunk lengths that exactly fill a window.

    Combinations are grouped into one array per longest chunk length. A length of 0 marks an unused slot.
    """
    for longest in range(window_size, (window_size - 1) // 3, -1):
        remaining = window_size - longest
        second = np.arange(
            min(longest, remaining), (remaining - 1) // 2, -1, dtype=np.int32
        )
        yield np.column_stack(
            [np.full_like(second, longest), second, remaining - second]
        )


def solve_repeats(
    histogram: np.ndarray, max_iterations: int = 60, tolerance: float = 1e-3
) -> dict[Combination, float]:
    """Solve for the non-negative repeat counts whose slots fit the histogram with the least squared error.

    Coordinate descent over a working set keeps the solution sparse, which limits rounding error. Each iteration
    adds the combination with the steepest gradient for each longest chunk length, then minimizes along every
    coordinate in the working set. The solver stops once the relative improvement is at most `tolerance`.
    """
    groups = list(enumerate_combinations(len(histogram) - 1))
    residual, repeats = histogram.astype(float), {}

    def update_coordinate(combination: Combination) -> None:
        curvature = sum(map(combination.count, combination))
        old_repeats = repeats.pop(combination, 0.0)
        new_repeats = max(
            old_repeats + sum(residual[length] for length in combination) / curvature,
            0.0,
        )
        for length in combination:
            residual[length] -= new_repeats - old_repeats
        if new_repeats:
            repeats[combination] = new_repeats

    for _ in range(max_iterations):
        previous_error = residual @ residual
        for group in groups:
            steepest = group[residual[group].sum(axis=1).argmax()]
            update_coordinate(tuple(steepest[steepest > 0].tolist()))
        for combination in list(repeats):
            update_coordinate(combination)
        if previous_error - residual @ residual <= tolerance * max(previous_error, 1):
            break
    return repeats


def _greedy_fill_window(remaining: np.ndarray) -> dict[int, int]:
    """Greedily fill one window with the longest remaining chunks that fit."""
    capacity, slots = len(remaining) - 1, {}
    max_length = capacity
    while len(candidate_lengths := np.flatnonzero(remaining[: max_length + 1])):
        length = int(candidate_lengths[-1])
        slots[length] = int(min(remaining[length], capacity // length))
        capacity -= length * slots[length]
        max_length = min(capacity, length - 1)
    return slots
