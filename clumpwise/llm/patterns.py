"""Plan sequence packing using only the length histogram (Krell et al., 2021).

A *pattern* lists the piece lengths in one sequence, and a *plan* maps each pattern to the number
of sequences that use it. The cost depends on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

from clumpwise.llm.kernels.ragged import run_start_mask

PackingPlan = Counter[tuple[int, ...]]

# Number of most frequent lengths used to seed patterns; other lengths can only complete a pattern.
MAX_LENGTHS = 2048
PRICING_PASSES, GRADIENT_STEPS = 12, 80


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return exact-fit patterns of up to three pieces as a zero-padded array of shape (3, n)."""
    capacity = len(histogram) - 1
    top_lengths = np.argsort(-histogram, kind="stable")[:MAX_LENGTHS]
    lengths = np.append(
        0, top_lengths[(histogram[top_lengths] > 0) & (top_lengths <= capacity // 2)]
    )
    short, middle = (grid.ravel() for grid in np.meshgrid(lengths, lengths))
    patterns = np.stack([capacity - short - middle, middle, short])
    patterns = patterns[:, (short <= middle) & (middle <= patterns[0])]
    return patterns[:, histogram[patterns[0]] > 0]


def _count_slots_by_length(
    patterns: np.ndarray, counts: np.ndarray, n_lengths: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.tile(counts, len(patterns)), n_lengths)


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the count of each pattern to the histogram by non-negative least squares.

    Residuals are weighted by length, since long leftover pieces waste the most space. Each pass
    adds patterns that would reduce the error to the active set and runs accelerated projected
    gradient descent on that set only, which keeps the solution sparse enough to round.
    """
    n = len(histogram)
    weight = np.arange(n) / n
    rng = np.random.default_rng(0)
    counts = np.zeros(patterns.shape[1])
    active_idx = np.empty(0, np.int64)
    for _ in range(PRICING_PASSES):
        residual = weight * (
            histogram
            - _count_slots_by_length(patterns[:, active_idx], counts[active_idx], n)
        )
        gain = residual[patterns].sum(axis=0)
        candidates = np.flatnonzero(gain > 0)
        # Sample weighted by gain, because the top-k patterns would all share the same few lengths.
        sampled = candidates[
            np.argsort(rng.exponential(size=len(candidates)) / gain[candidates])[
                : 2 * n
            ]
        ]
        active_idx = np.sort(np.concatenate([active_idx, sampled]))
        active_idx = active_idx[run_start_mask(active_idx)]

        active = patterns[:, active_idx]
        step_size = 1 / (
            weight * _count_slots_by_length(active, np.ones(len(active_idx)), n)
        )[active].sum(axis=0)
        current = lookahead = counts[active_idx]
        for k in range(GRADIENT_STEPS):
            neg_gradient = (
                weight * (histogram - _count_slots_by_length(active, lookahead, n))
            )[active].sum(axis=0)
            current, previous = (
                np.maximum(lookahead + step_size * neg_gradient, 0),
                current,
            )
            lookahead = current + k / (k + 3) * (current - previous)
        counts[active_idx] = current
        active_idx = active_idx[current > 0]
    return counts


def best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Assign each piece, longest first, to the fullest sequence with enough free space.

    Sequences with the same pattern are processed as one group.
    """
    capacity = len(histogram) - 1
    groups = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, pattern, count = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < count:
                insort(groups, (free_space, pattern, count - n_filled))
            remaining -= n_filled * per_sequence
    return Counter({pattern: count for _, pattern, count in groups if pattern})


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Return a plan with exactly ``histogram[n]`` slots for each length ``n``.

    The last index of ``histogram`` is the sequence capacity.
    """
    patterns = enumerate_patterns(histogram)
    fitted_counts = fit_pattern_counts(patterns, histogram)
    plan, remaining = Counter(), histogram.copy()
    for index in np.argsort(-fitted_counts, kind="stable")[
        : np.count_nonzero(fitted_counts > 0.5)
    ]:
        pattern = tuple(length for length in patterns[:, index].tolist() if length)
        length_counts = Counter(pattern).items()
        count = int(
            min(
                round(fitted_counts[index]),
                *(remaining[length] // n for length, n in length_counts)
            )
        )
        np.subtract.at(remaining, list(pattern), count)
        plan[pattern] = count
    return plan + best_fit_decreasing(remaining)
