"""Build a packing plan from a length histogram. Cost scales with capacity, not corpus size.

Follows Krell et al., "Efficient sequence packing without cross-contamination" (2021): enumerate
the patterns of up to three lengths that fill a sequence, fit their repeat counts to the histogram
by non-negative least squares, and round. Remaining pieces are packed by best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from math import ceil

import numpy as np

# Patterns include all exact-fit pairs, plus an evenly spaced sample of about this many triples.
MAX_TRIPLES = 1 << 16
FIT_STEPS = 600

# Maps each layout (the ordered piece lengths in a sequence) to the number of sequences using it.
PackingPlan = Counter[tuple[int, ...]]


def plan_packing(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Return a plan that covers the histogram exactly, with no layout exceeding ``capacity``."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    remaining = Counter(histogram)
    target = np.array([remaining[length] for length in range(capacity + 1)], float)
    patterns = generate_exact_fit_patterns(capacity)
    patterns = patterns[((target[patterns] > 0) | (patterns == 0)).all(axis=1)]
    # Round the cumulative sum so that each remainder carries over to the next, similar pattern.
    repeats = np.diff(
        np.rint(np.cumsum(fit_pattern_counts(patterns, target))), prepend=0
    )

    plan = PackingPlan()
    for index in sorted(np.flatnonzero(repeats), key=lambda index: -patterns[index, 0]):
        layout = tuple(length for length in patterns[index].tolist() if length)
        available = (remaining[length] // layout.count(length) for length in layout)
        plan[layout] = min(int(repeats[index]), *available)
        for length in layout:
            remaining[length] -= plan[layout]
    return _pack_best_fit(+plan, remaining, capacity)


def generate_exact_fit_patterns(capacity: int) -> np.ndarray:
    """Return descending length triples that sum to ``capacity``; 0 marks an unused position."""
    stride = ceil(capacity**2 / 12 / MAX_TRIPLES)
    blocks = []
    for third in range(capacity // 3 + 1):
        seconds = np.arange(third, (capacity - third) // 2 + 1)
        seconds = seconds[third // stride % stride :: stride] if third else seconds
        blocks.append(
            [capacity - seconds - third, seconds, np.full_like(seconds, third)]
        )
    return np.hstack(blocks).T


def fit_pattern_counts(patterns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the ``target`` histogram by non-negative least squares.

    Squared errors are weighted by length, since short pieces are easy to pack afterwards.
    The solver is accelerated projected gradient descent (Beck and Teboulle, 2009).
    """
    weights = np.arange(len(target)) / len(target)
    columns = np.ascontiguousarray(patterns.T)

    def to_histogram(repeats: np.ndarray) -> np.ndarray:
        return sum(np.bincount(lengths, repeats, len(target)) for lengths in columns)

    def sum_by_pattern(counts: np.ndarray) -> np.ndarray:
        return sum((weights * counts).take(lengths) for lengths in columns)

    step_sizes = 1 / sum_by_pattern(to_histogram(np.ones(len(patterns))))
    repeats = lookahead = np.zeros(len(patterns))
    for step in range(FIT_STEPS):
        updated = np.maximum(
            lookahead + step_sizes * sum_by_pattern(target - to_histogram(lookahead)), 0
        )
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats


def _pack_best_fit(
    plan: PackingPlan, residuals: Counter[int], capacity: int
) -> PackingPlan:
    """Pack the residuals by best-fit decreasing, filling sequences with the same layout in bulk."""
    bins = sorted(
        (capacity - sum(layout), layout, count) for layout, count in plan.items()
    )
    for length, remaining in sorted(residuals.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, (length,))
            is_new = index == len(bins)
            free_space, layout, count = (
                (capacity, (), remaining) if is_new else bins.pop(index)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    layout + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < count and not is_new:
                insort(bins, (free_space, layout, count - n_filled))
            remaining -= n_filled * per_sequence
    final_plan = PackingPlan()
    for _, layout, count in bins:
        final_plan[layout] += count
    return final_plan
