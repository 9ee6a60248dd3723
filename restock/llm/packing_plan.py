"""Plan sequence packing from a histogram of piece lengths, independently of corpus size."""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Maximum number of length bins in the least-squares problem, which gives about 5,600 combinations.
LENGTH_STEPS = 256


class PackingPattern(NamedTuple):
    """A sequence layout with ``pieces[length]`` pieces of each length, used ``repeats`` times."""

    pieces: Mapping[int, int]
    repeats: int


def plan_patterns(histogram: Mapping[int, int], window: int) -> list[PackingPattern]:
    """Return packing patterns that together hold exactly ``histogram[length]`` pieces of each length.

    Non-negative least squares (NNLS) assigns a repeat count to every combination of up to three lengths
    that fills the window. The counts are rounded, and any remaining pieces are packed greedily.
    """
    if not all(1 <= length <= window for length in histogram):
        raise ValueError(f"every piece must have between 1 and {window} tokens")
    remaining = np.zeros(window + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    return [*_solve_nnls_patterns(remaining), *_build_greedy_patterns(remaining)]


def enumerate_length_combinations(total: int) -> list[tuple[int, ...]]:
    """Return all ways to write ``total`` as a sum of one, two or three positive integers."""
    return [
        tuple(part for part in (total - middle - smallest, middle, smallest) if part)
        for smallest in range(total // 3 + 1)
        for middle in range(smallest, (total - smallest) // 2 + 1)
    ]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the ``x >= 0`` that minimises ``||matrix @ x - target||`` using the Lawson-Hanson active set method."""
    solution = np.zeros(matrix.shape[1])
    passive_set = np.empty(0, np.int64)
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    for _ in range(3 * matrix.shape[1]):
        neg_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            trial = np.linalg.solve(columns.T @ columns, target @ columns)
            if (trial >= 0).all():
                solution[passive_set] = trial
                break
            # Step toward the unconstrained solution until a coefficient reaches zero, then drop that column.
            current = solution[passive_set]
            step_sizes = np.divide(
                current,
                current - trial,
                out=np.full(len(passive_set), np.inf),
                where=trial < 0,
            )
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (trial - current), 0
            )
            solution[passive_set[step_sizes.argmin()]] = 0
            passive_set = np.delete(passive_set, step_sizes.argmin())
    return solution


def _solve_nnls_patterns(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Yield the patterns of the NNLS solution, subtracting their pieces from ``remaining`` in place."""
    window = len(remaining) - 1
    n_bins = min(window, LENGTH_STEPS)
    # Round lengths up when binning, so that every combination is guaranteed to fit the window.
    length_to_bin = -(-np.arange(window + 1) * n_bins // window)
    combinations = enumerate_length_combinations(n_bins)
    matrix = np.stack(
        [np.bincount(parts, minlength=n_bins + 1) for parts in combinations],
        dtype=float,
    ).T
    counts = non_negative_least_squares(
        matrix, np.bincount(length_to_bin, remaining, n_bins + 1)
    )
    for column in np.argsort(-counts, kind="stable"):
        repeats = round(counts[column])
        while repeats and (
            pieces := _select_longest_pieces(
                combinations[column], length_to_bin, remaining
            )
        ):
            pattern = _allocate_pattern(pieces, remaining, repeats)
            repeats -= pattern.repeats
            yield pattern


def _select_longest_pieces(
    combination: tuple[int, ...], length_to_bin: np.ndarray, remaining: np.ndarray
) -> Counter:
    """Select the longest remaining piece for each bin of a combination. The result is empty if any bin is exhausted."""
    pieces = Counter()
    for bin_id in combination:
        lengths = [
            length
            for length in np.flatnonzero(length_to_bin == bin_id).tolist()
            if remaining[length] > pieces[length]
        ]
        if not lengths:
            return Counter()
        pieces[lengths[-1]] += 1
    return pieces


def _build_greedy_patterns(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Pack all remaining pieces greedily, longest first, repeating each pattern as often as possible."""
    while remaining.any():
        pieces, capacity = {}, len(remaining) - 1
        max_length = capacity
        while (
            candidates := np.flatnonzero(remaining[: min(capacity, max_length) + 1])
        ).size:
            length = int(candidates[-1])
            pieces[length] = min(int(remaining[length]), capacity // length)
            capacity = capacity - pieces[length] * length
            max_length = length - 1
        yield _allocate_pattern(pieces, remaining, int(remaining.max()))


def _allocate_pattern(
    pieces: Mapping[int, int], remaining: np.ndarray, max_repeats: int
) -> PackingPattern:
    repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in pieces.items()),
    )
    for length, count in pieces.items():
        remaining[length] -= repeats * count
    return PackingPattern(pieces, repeats)
