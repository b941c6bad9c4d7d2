"""Plan sequence packing by fitting combinations of lengths with non-negative least squares (NNLS).

Based on Krell et al. (2021). The plan is built from a length histogram, so its size and cost depend
only on the context window, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Add a combination to the solution only if the improvement exceeds floating-point rounding error.
_TOLERANCE = 1e-9


class PackingPattern(NamedTuple):
    """A sequence layout (piece counts by size) shared by ``repeats`` sequences."""

    sizes: Counter[int]
    repeats: int


def plan_packing(histogram: np.ndarray, depth: int = 3) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[s]`` pieces of each size ``s >= 1``.

    The largest size is the sequence capacity. Combinations of up to ``depth`` sizes are fitted to
    the histogram, and their repeat counts are rounded and capped by the available pieces. The
    remaining pieces are packed greedily.
    """
    capacity = len(histogram) - 1
    combinations = np.array(list(iter_exact_fit_combinations(capacity, depth)))
    # Weight residuals by token count: a long leftover piece wastes more than a short one.
    fitted_repeats = fit_repeats(
        combinations, histogram, weights=np.arange(capacity + 1) / capacity
    )

    remaining = histogram.copy()
    plan = []
    for index in np.flatnonzero(np.rint(fitted_repeats)):
        sizes = Counter(size for size in combinations[index].tolist() if size)
        plan.append(_allocate_pieces(remaining, sizes, round(fitted_repeats[index])))
    while remaining[1:].any():
        plan.append(
            _allocate_pieces(
                remaining, _build_greedy_combination(remaining), remaining.max()
            )
        )
    return [pattern for pattern in plan if pattern.repeats]


def iter_exact_fit_combinations(
    capacity: int, depth: int, max_size: int | None = None
) -> Iterator[tuple]:
    """Yield all non-increasing tuples of ``depth`` sizes summing to ``capacity``, allowing zeros."""
    if depth == 1:
        yield (capacity,)
        return
    upper_bound = capacity if max_size is None else min(capacity, max_size)
    for size in range(upper_bound, -(-capacity // depth) - 1, -1):
        for tail in iter_exact_fit_combinations(capacity - size, depth - 1, size):
            yield (size, *tail)


def fit_repeats(
    combinations: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a non-negative repeat count per combination, minimizing the weighted squared error.

    Uses the Lawson-Hanson active-set method. The solution uses no more combinations than there are
    sizes, so rounding the counts adds little error.
    """
    target = weights * histogram
    selected = np.empty(0, np.int64)
    repeats = np.empty(0)
    basis = np.empty((len(histogram), 0))
    for _ in range(10 * len(histogram)):
        gains = (weights * (target - basis @ repeats))[combinations].sum(axis=1)
        gains[selected] = 0
        best = gains.argmax()
        if gains[best] <= _TOLERANCE * target.max():
            break
        column = weights * np.bincount(combinations[best], minlength=len(histogram))
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0)
        basis = np.column_stack([basis, column])
        while (
            unconstrained := np.linalg.solve(basis.T @ basis, basis.T @ target)
        ).min() < 0:
            # Step toward the unconstrained solution until a count hits 0, then drop its column.
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            repeats = np.maximum(
                repeats + step_sizes.min() * (unconstrained - repeats), 0
            )
            keep_mask = np.arange(len(selected)) != negative[step_sizes.argmin()]
            selected = selected[keep_mask]
            repeats = repeats[keep_mask]
            basis = basis[:, keep_mask]
        repeats = unconstrained
    return np.bincount(selected, repeats, minlength=len(combinations))


def _build_greedy_combination(remaining: np.ndarray) -> Counter[int]:
    """Fill one sequence by repeatedly adding the largest remaining piece that fits."""
    free_space = len(remaining) - 1
    sizes: Counter[int] = Counter()
    for size in range(free_space, 0, -1):
        if count := min(int(remaining[size]), free_space // size):
            sizes[size] = count
            free_space -= count * size
    return sizes


def _allocate_pieces(
    remaining: np.ndarray, sizes: Counter[int], max_repeats: int
) -> PackingPattern:
    """Allocate pieces for up to ``max_repeats`` sequences, decrementing ``remaining`` in place."""
    repeats = int(
        min(max_repeats, *(remaining[size] // count for size, count in sizes.items()))
    )
    for size, count in sizes.items():
        remaining[size] -= repeats * count
    return PackingPattern(sizes, repeats)
