"""Plan which piece lengths are packed into the same window, using only the length histogram.

The cost depends on the window size, not on the number of documents.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9


class PackingPattern(NamedTuple):
    """A window layout with one piece per entry in ``sizes``, used ``repeats`` times."""

    sizes: tuple[int, ...]
    repeats: int


def plan_packing(histogram: np.ndarray, depth: int = 3) -> list[PackingPattern]:
    """Return patterns that together hold exactly ``histogram[s]`` pieces of each size s >= 1.

    The last index of ``histogram`` is the window capacity. Repeat counts for exact-fit combinations
    of at most ``depth`` sizes are solved by non-negative least squares, then rounded and capped by
    the available pieces. Any remaining pieces are packed greedily.
    """
    remaining = histogram.astype(np.int64)
    combinations = list(iter_exact_fit_combinations(histogram, depth))
    patterns = []
    if combinations:
        padded = np.array(
            [sizes + (0,) * (depth - len(sizes)) for sizes in combinations]
        )
        repeats = solve_repeats(padded, histogram)
        for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            patterns.append(
                _allocate_pattern(remaining, combinations[index], round(repeats[index]))
            )
    while remaining.any():
        patterns.append(
            _allocate_pattern(remaining, _longest_first(remaining), remaining.max())
        )
    return [pattern for pattern in patterns if pattern.repeats]


def iter_exact_fit_combinations(
    histogram: np.ndarray, depth: int
) -> Iterator[tuple[int, ...]]:
    """Yield every descending tuple of at most ``depth`` observed sizes that sums to capacity."""

    def fill(free_space: int, max_size: int, slots: int) -> Iterator[tuple[int, ...]]:
        for size in range(min(free_space, max_size), (free_space - 1) // slots, -1):
            if histogram[size] and size == free_space:
                yield (size,)
            elif histogram[size]:
                yield from (
                    (size, *rest) for rest in fill(free_space - size, size, slots - 1)
                )

    return fill(len(histogram) - 1, len(histogram) - 1, depth)


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that best fit ``histogram`` by least squares.

    Each row of ``combinations`` is a zero-padded list of sizes. Uses the Lawson-Hanson active set
    method, which selects no more combinations than there are sizes, so rounding error stays small.
    """
    target = histogram / histogram.max()
    selected = np.empty(0, np.int64)
    weights = np.empty(0)
    columns = np.empty((0, len(target)))
    gram_inv = np.empty((0, 0))
    for _ in range(10 * len(target)):
        gains = (target - weights @ columns)[combinations.T].sum(axis=0)
        gains[selected] = 0
        best = gains.argmax()
        column = np.bincount(combinations[best], combinations[best] > 0, len(target))
        projection_coeffs = gram_inv @ (columns @ column)
        schur_complement = column @ (column - projection_coeffs @ columns)
        if gains[best] < _TOLERANCE or schur_complement < _TOLERANCE:
            break
        # Extend the inverse Gram matrix of the selected columns by one row and one column.
        border = np.append(-projection_coeffs, 1)
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            border, border / schur_complement
        )
        selected = np.append(selected, best)
        weights = np.append(weights, 0)
        columns = np.vstack([columns, column])
        while (trial_weights := gram_inv @ (columns @ target)).min() < 0:
            negative = np.flatnonzero(trial_weights < 0)
            step_sizes = weights[negative] / (
                weights[negative] - trial_weights[negative]
            )
            weights = weights + step_sizes.min() * (trial_weights - weights)
            drop_index = negative[step_sizes.argmin()]
            gram_inv = gram_inv - np.outer(
                gram_inv[drop_index],
                gram_inv[drop_index] / gram_inv[drop_index, drop_index],
            )
            keep_mask = np.arange(len(selected)) != drop_index
            selected = selected[keep_mask]
            weights = weights[keep_mask]
            columns = columns[keep_mask]
            gram_inv = gram_inv[keep_mask][:, keep_mask]
        weights = trial_weights
    repeats = np.zeros(len(combinations))
    repeats[selected] = weights * histogram.max()
    return repeats


def _longest_first(remaining: np.ndarray) -> tuple[int, ...]:
    """Fill one window greedily, always taking the longest remaining piece that fits."""
    free_space, sizes = len(remaining) - 1, []
    for size in np.flatnonzero(remaining)[::-1].tolist():
        count = min(free_space // size, remaining[size])
        sizes += [size] * count
        free_space -= size * count
    return tuple(sizes)


def _allocate_pattern(
    remaining: np.ndarray, sizes: tuple[int, ...], max_repeats: int
) -> PackingPattern:
    """Allocate up to ``max_repeats`` windows of ``sizes``, decrementing ``remaining`` in place."""
    unique_sizes, counts = np.unique(sizes, return_counts=True)
    repeats = int(min(max_repeats, (remaining[unique_sizes] // counts).min()))
    remaining[unique_sizes] -= counts * repeats
    return PackingPattern(sizes, repeats)
