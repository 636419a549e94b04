"""Histogram-based sequence packing: choose length combinations and their repeat counts (after Krell et al., 2021).

The plan uses only the length histogram, so its size and cost depend on the window rather than on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many buckets for the least-squares problem.
_NUM_LENGTH_BUCKETS = 256


class Pack(NamedTuple):
    """A layout shared by `repeats` sequences, given as `runs` of (length, number of pieces)."""

    runs: tuple[tuple[int, int], ...]
    repeats: int

    @property
    def tokens(self) -> int:
        return sum(length * num_pieces for length, num_pieces in self.runs)


def plan_packs(
    histogram: Mapping[int, int], window: int, max_depth: int = 3
) -> list[Pack]:
    """Return packs that hold exactly `histogram[length]` pieces of each length from 1 to `window`.

    Non-negative least squares gives the repeat count for each combination of up to `max_depth` lengths that fills the
    window. Pieces remaining after the solution is rounded are placed with best-fit decreasing.
    """
    remaining = Counter(histogram)
    bucket_width = ceil(window / _NUM_LENGTH_BUCKETS)
    lengths_by_bucket = defaultdict(list)
    for length in sorted(remaining):
        lengths_by_bucket[ceil(length / bucket_width)].append(length)
    bucket_counts = {
        size: sum(remaining[length] for length in lengths)
        for size, lengths in lengths_by_bucket.items()
    }

    packs = []
    for combination, repeats in _solve_repeats(
        bucket_counts, window // bucket_width, max_depth
    ):
        while repeats and (
            runs := _select_longest_available(combination, lengths_by_bucket, remaining)
        ):
            pack = Pack(
                tuple(runs.items()),
                min(repeats, *(remaining[length] // n for length, n in runs.items())),
            )
            remaining.subtract(
                {length: num_pieces * pack.repeats for length, num_pieces in pack.runs}
            )
            repeats -= pack.repeats
            packs.append(pack)
    return _add_best_fit(packs, +remaining, window)


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes the norm of `matrix @ x - target`, using the Lawson-Hanson active-set method.

    The solution has at most as many non-zero entries as `matrix` has rows, which keeps the error from rounding it small.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.empty(0, np.int64)
    tolerance = 1e-9 * (target @ matrix).max(initial=0)
    for _ in range(10 * len(target)):
        negative_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        negative_gradient[passive_set] = 0
        if negative_gradient.max(initial=0) <= tolerance or len(passive_set) == len(
            target
        ):
            break
        passive_set = np.append(passive_set, negative_gradient.argmax())
        while len(passive_set):
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            unconstrained = np.linalg.solve(
                columns.T @ columns + 1e-12 * np.eye(len(passive_set)), target @ columns
            )
            if unconstrained.min() > 0:
                solution[passive_set] = unconstrained
                break
            step_sizes = np.where(
                unconstrained > 0,
                np.inf,
                current / np.maximum(current - unconstrained, 1e-12),
            )
            solution[passive_set] = np.where(
                step_sizes == step_sizes.min(),
                0,
                current + step_sizes.min() * (unconstrained - current),
            ).clip(0)
            passive_set = passive_set[solution[passive_set] > 0]
    return solution


def _solve_repeats(
    bucket_counts: dict[int, int], capacity: int, max_depth: int
) -> list[tuple[tuple[int, ...], int]]:
    sizes = sorted(bucket_counts)
    combinations = list(_iter_exact_fit_combinations(capacity, sizes, max_depth))
    # Weight residuals by piece length, since short pieces are easy to place afterwards.
    matrix = np.zeros((len(sizes), len(combinations)))
    for column, combination in enumerate(combinations):
        for size in combination:
            matrix[bisect_left(sizes, size), column] += size / capacity
    target = np.array([bucket_counts[size] * size / capacity for size in sizes])
    repeats = np.rint(non_negative_least_squares(matrix, target))
    return [
        (combinations[column], int(repeats[column]))
        for column in np.flatnonzero(repeats)
    ]


def _iter_exact_fit_combinations(
    capacity: int, sizes: list[int], max_depth: int
) -> Iterator[tuple[int, ...]]:
    """Yield each non-increasing combination of up to `max_depth` `sizes` (sorted ascending) that sums to `capacity`."""
    for index in range(
        bisect_left(sizes, capacity / max_depth), bisect_left(sizes, capacity + 1)
    ):
        size = sizes[index]
        if size == capacity:
            yield (size,)
        else:
            yield from (
                (size, *rest)
                for rest in _iter_exact_fit_combinations(
                    capacity - size, sizes[: index + 1], max_depth - 1
                )
            )


def _select_longest_available(
    combination: tuple[int, ...], lengths_by_bucket: dict, remaining: Counter
) -> Counter | None:
    runs = Counter()
    for size in combination:
        available = [
            length
            for length in lengths_by_bucket[size]
            if remaining[length] > runs[length]
        ]
        if not available:
            return None
        runs[available[-1]] += 1
    return runs


def _add_best_fit(packs: list[Pack], remaining: Counter, window: int) -> list[Pack]:
    packs_by_free_space = sorted((window - pack.tokens, pack) for pack in packs)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            index = bisect_left(packs_by_free_space, (length,))
            free_space, pack = (
                packs_by_free_space.pop(index)
                if index < len(packs_by_free_space)
                else (window, Pack((), count))
            )
            num_pieces = min(free_space // length, count)
            num_sequences = min(pack.repeats, count // num_pieces)
            insort(
                packs_by_free_space,
                (
                    free_space - num_pieces * length,
                    Pack((*pack.runs, (length, num_pieces)), num_sequences),
                ),
            )
            if pack.runs and pack.repeats > num_sequences:
                insort(
                    packs_by_free_space,
                    (free_space, Pack(pack.runs, pack.repeats - num_sequences)),
                )
            count -= num_sequences * num_pieces
    return [pack for _, pack in packs_by_free_space]
