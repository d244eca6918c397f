"""Plan sequence packing from a length histogram, whose size is independent of the corpus size.

Based on Krell, Kosec, Perez and Fitzgibbon, "Efficient Sequence Packing without
Cross-contamination" (2021), with best-fit decreasing for pieces not covered by the patterns.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np


class PlacementRun(NamedTuple):
    """A run of equal-length pieces, identified by zero-based rank, assigned to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int


def enumerate_patterns(
    total: int, depth: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield all partitions of ``total`` into ``depth`` non-increasing parts up to ``max_part``; 0 means no piece."""
    if depth == 1:
        yield (total,)
        return
    for first in range(-(-total // depth), min(total, max_part) + 1):
        for rest in enumerate_patterns(total - first, depth - 1, first):
            yield (first, *rest)


def fit_repeats(
    patterns: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> dict[int, float]:
    """Fit repeat counts to ``demand`` by weighted non-negative least squares (NNLS), keyed by row of ``patterns``.

    Uses the Lawson-Hanson active-set method, which selects no more patterns than there are lengths.
    The inverse Gram matrix is updated incrementally as patterns are added and removed.
    """
    target = demand * weights
    tolerance = 1e-7 * np.abs(target).max()
    parts = np.ascontiguousarray(patterns.T)
    selected, repeats = np.zeros(0, int), np.zeros(0)
    columns = np.zeros((0, len(demand)))
    gram_inv = np.zeros((0, 0))
    for _ in range(4 * len(demand)):
        neg_gradient = ((target - repeats @ columns) * weights)[parts].sum(axis=0)
        best_row = neg_gradient.argmax()
        column = np.bincount(patterns[best_row], minlength=len(demand)) * weights
        projection_coeffs = gram_inv @ (columns @ column)
        schur_complement = np.square(column - projection_coeffs @ columns).sum()
        if neg_gradient[best_row] <= tolerance or schur_complement < 1e-9:
            break
        update_vector = np.append(-projection_coeffs, 1)
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            update_vector, update_vector / schur_complement
        )
        selected = np.append(selected, best_row)
        repeats = np.append(repeats, 0)
        columns = np.vstack([columns, column])
        while (unconstrained := gram_inv @ (columns @ target)).min() < 0:
            step_sizes = np.divide(
                repeats,
                repeats - unconstrained,
                out=np.full(len(unconstrained), np.inf),
                where=unconstrained < 0,
            )
            drop_index = step_sizes.argmin()
            keep_mask = np.arange(len(unconstrained)) != drop_index
            gram_inv = (
                gram_inv
                - np.outer(
                    gram_inv[drop_index],
                    gram_inv[drop_index] / gram_inv[drop_index, drop_index],
                )
            )[keep_mask][:, keep_mask]
            selected = selected[keep_mask]
            repeats = (repeats + step_sizes[drop_index] * (unconstrained - repeats))[
                keep_mask
            ]
            columns = columns[keep_mask]
        repeats = unconstrained
    return dict(zip(selected.tolist(), repeats.tolist()))


class _PackingPlan:
    """Packing state: the placement runs so far, the unplaced pieces and the remaining capacity."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.histogram = histogram
        self.capacity = capacity
        self.left = Counter(histogram)
        self.runs: list[PlacementRun] = []
        self.sequences = 0
        # Sorted (free tokens, first sequence, sequence count) tuples.
        self.gaps: list[tuple[int, int, int]] = []

    def open(self, count: int) -> tuple[int, int, int]:
        self.sequences += count
        return self.capacity, self.sequences - count, count

    def fill(
        self, gap: tuple[int, int, int], length: int, per_sequence: int
    ) -> tuple[tuple[int, int, int], ...]:
        """Add ``per_sequence`` pieces to as many of a gap's sequences as possible; return its filled and unfilled parts."""
        free_tokens, first_sequence, count = gap
        n_filled = min(count, self.left[length] // per_sequence)
        self.runs.append(
            PlacementRun(
                length,
                self.histogram[length] - self.left[length],
                n_filled * per_sequence,
                first_sequence,
                per_sequence,
            )
        )
        self.left[length] -= n_filled * per_sequence
        return (free_tokens - per_sequence * length, first_sequence, n_filled), (
            free_tokens,
            first_sequence + n_filled,
            count - n_filled,
        )

    def repeat(self, pattern: list[range], max_repeats: int) -> None:
        """Create up to ``max_repeats`` sequences with one piece from each length range, limited by available pieces."""
        available_repeats = (
            sum(self.left[length] for length in lengths) // occurrences
            for lengths, occurrences in Counter(pattern).items()
        )
        gaps = [self.open(min(max_repeats, *available_repeats))]
        for lengths in pattern:
            pending_gaps, gaps = gaps, []
            for gap in pending_gaps:
                while gap[2]:
                    filled_gap, gap = self.fill(
                        gap, max(length for length in lengths if self.left[length]), 1
                    )
                    gaps.append(filled_gap)
        self.gaps += gaps

    def repeat_exactly(self, pattern: list[range], max_repeats: int) -> None:
        """Like :meth:`repeat`, but create only full sequences: the last piece must exactly fill the remaining capacity."""
        for prefix_lengths in product(*map(reversed, pattern[:-1])):
            lengths = [*prefix_lengths, self.capacity - sum(prefix_lengths)]
            if count := min(
                max_repeats,
                *(
                    self.left[length] // occurrences
                    for length, occurrences in Counter(lengths).items()
                ),
            ):
                gap = self.open(count)
                for length in lengths:
                    gap, _ = self.fill(gap, length, 1)
                max_repeats -= count

    def best_fit(self) -> None:
        """Pack the remaining pieces by best-fit decreasing: longest first, into the smallest gap that fits."""
        self.gaps.sort()
        for length in sorted(self.histogram, reverse=True):
            while remaining := self.left[length]:
                gap_index = bisect_left(self.gaps, (length,))
                fits = gap_index < len(self.gaps)
                gap = (
                    self.gaps.pop(gap_index)
                    if fits
                    else self.open(-(-remaining // (self.capacity // length)))
                )
                for new_gap in self.fill(gap, length, min(remaining, gap[0] // length)):
                    if new_gap[2]:
                        insort(self.gaps, new_gap)


def _fit_plan(
    histogram: Mapping[int, int], capacity: int, depth: int, width: int, exact: bool
) -> _PackingPlan:
    """Build a plan from patterns over length classes of size ``width``. Lengths are rounded up unless ``exact``."""
    max_class = capacity // width
    offset = (width - 1) // 2 if exact else 0
    boundaries = [0, 0, *range(width + offset, max_class * width, width), capacity]
    length_ranges = [
        range(lower + 1, upper + 1) for lower, upper in pairwise(boundaries)
    ]
    demand = np.array(
        [
            sum(histogram.get(length, 0) for length in lengths)
            for lengths in length_ranges
        ],
        float,
    )
    # Pieces that fill a sequence by themselves need no pattern.
    demand[max_class] = 0
    patterns = np.array(list(enumerate_patterns(max_class, depth, max_class)))
    # Short leftover pieces are easier to place than long ones, so their error gets a lower weight.
    repeats = fit_repeats(
        patterns, demand, np.sqrt(np.arange(max_class + 1) / max_class)
    )
    plan = _PackingPlan(histogram, capacity)
    apply_pattern = plan.repeat_exactly if exact else plan.repeat
    for row in sorted(repeats, key=repeats.get, reverse=True):
        apply_pattern(
            [
                length_ranges[length_class]
                for length_class in patterns[row]
                if length_class
            ],
            round(repeats[row]),
        )
    plan.best_fit()
    return plan


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, depth: int = 3, classes: int = 512
) -> list[PlacementRun]:
    """Return placement runs covering every piece in a histogram of lengths from 1 to ``capacity``.

    Lengths are binned into at most ``classes`` classes, and a pattern combines up to ``depth`` classes to fill
    a sequence. Packing the leftovers can produce sequences with more pieces. Using only exact fits minimises
    padding when there are short pieces to pack with the leftovers; otherwise rounding up may do better.
    """
    width = -(-capacity // classes)
    plans = [_fit_plan(histogram, capacity, depth, width, exact=True)]
    if (
        plans[0].sequences * capacity
        - sum(length * count for length, count in histogram.items())
        >= capacity
    ):
        plans.append(_fit_plan(histogram, capacity, depth, width, exact=False))
    return min(plans, key=lambda plan: plan.sequences).runs
