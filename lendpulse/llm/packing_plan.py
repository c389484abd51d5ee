"""Plan sequence packing from the length histogram alone, so planning cost does not scale with corpus size.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PRICING_ROUNDS = 30
_DESCENT_STEPS = 40


class Slot(NamedTuple):
    """Space for `per_sequence` pieces of one length, starting at `offset` in each of a range of sequences."""

    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


def plan_slots(histogram: np.ndarray) -> list[Slot]:
    """Allocate slots for exactly `histogram[n]` pieces of each length n. The last index is the sequence capacity.

    Rounded repeat counts can require more pieces than exist. Patterns with the longest pieces are allocated first,
    so the pieces left for `pack_best_fit_decreasing` are mostly short and pack well.
    """
    patterns, repeats = fit_repeat_counts(histogram)
    active = np.flatnonzero(repeats.round())
    remaining = histogram.tolist()
    slots = []
    next_sequence = 0
    for index in active[np.lexsort((-repeats[active], -patterns[0, active]))]:
        lengths = [length for length in patterns[:, index].tolist() if length]
        n_sequences = min(
            round(repeats[index]),
            *(remaining[length] // lengths.count(length) for length in lengths)
        )
        if n_sequences:
            for position, length in enumerate(lengths):
                slots.append(
                    Slot(length, next_sequence, n_sequences, 1, sum(lengths[:position]))
                )
                remaining[length] -= n_sequences
            next_sequence += n_sequences
    return slots + pack_best_fit_decreasing(remaining, next_sequence)


def find_best_patterns(
    values: np.ndarray, above: float
) -> Iterator[tuple[int, int, int]]:
    """For each longest-piece length, yield the full pattern with the highest sum of `values`, if it exceeds `above`.

    A full pattern is three lengths in descending order that sum to the capacity, with 0 marking an unused position.
    The exhaustive search is quadratic in the capacity, but holds the patterns for only one longest length at a time.
    """
    capacity = len(values) - 1
    for longest in (
        length
        for length in range(-(-capacity // 3), capacity + 1)
        if values[length] > -np.inf
    ):
        remaining = capacity - longest
        low = max(remaining - longest, 0)
        high = remaining // 2
        pair_sums = (
            values[low : high + 1]
            + values[remaining - high : remaining - low + 1][::-1]
        )
        best_idx = int(pair_sums.argmax())
        if values[longest] + pair_sums[best_idx] > above:
            yield longest, remaining - low - best_idx, low + best_idx


def fit_repeat_counts(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per column) and their repeat counts, fitted to the histogram by non-negative least squares.

    Squared errors are weighted by length, since short leftover pieces fit almost anywhere. Each column generation round
    adds the pattern with the steepest gradient for each longest-piece length, using only observed lengths, then runs
    gradient descent on the working set. The solution is sparse, so rounding the counts loses little.
    """
    is_eligible = np.append(True, histogram[1:] > 0)
    patterns, repeats = np.zeros((3, 0), np.intp), np.zeros(0)
    for _ in range(_PRICING_ROUNDS):
        gains = np.where(
            is_eligible, _compute_token_residuals(patterns, repeats, histogram), -np.inf
        )
        active = {
            tuple(pattern): count
            for pattern, count in zip(patterns.T.tolist(), repeats, strict=True)
            if count
        }
        working_set = (
            dict.fromkeys(find_best_patterns(gains, above=len(histogram) / 100), 0.0)
            | active
        )
        patterns = np.array([*working_set], np.intp).reshape(-1, 3).T
        repeats = _run_projected_gradient(
            patterns, np.array([*working_set.values()]), histogram
        )
    return patterns, repeats


def _compute_token_residuals(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the unallocated token count for each piece length, negative where the patterns over-allocate."""
    return (
        histogram - np.bincount(patterns.ravel(), np.tile(repeats, 3), len(histogram))
    ) * np.arange(len(histogram))


def _run_projected_gradient(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent. A pattern's step size shrinks as more patterns share its lengths."""
    weighted_usage = np.bincount(
        patterns.ravel(), minlength=len(histogram)
    ) * np.arange(len(histogram))
    step_size = 1 / weighted_usage[patterns].sum(axis=0)
    lookahead = repeats
    for iteration in range(_DESCENT_STEPS):
        updated = np.maximum(
            lookahead
            + step_size
            * _compute_token_residuals(patterns, lookahead, histogram)[patterns].sum(
                axis=0
            ),
            0,
        )
        lookahead = updated + iteration / (iteration + 3) * (updated - repeats)
        repeats = updated
    return repeats


def pack_best_fit_decreasing(
    histogram: list[int], first_sequence: int = 0
) -> list[Slot]:
    """Assign each piece, longest first, to the fullest sequence with enough free space.

    Sequences with identical contents are filled together as a run, so a billion equal-length pieces take a few steps.
    """
    capacity, slots = len(histogram) - 1, []
    runs = [(capacity, first_sequence, sum(histogram))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, run_start, run_size = runs.pop(bisect_left(runs, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_filled = min(run_size, remaining // per_sequence)
            slots.append(
                Slot(length, run_start, n_filled, per_sequence, capacity - free_space)
            )
            insort(runs, (free_space - per_sequence * length, run_start, n_filled))
            if n_filled < run_size:
                insort(runs, (free_space, run_start + n_filled, run_size - n_filled))
            remaining -= n_filled * per_sequence
    return slots
