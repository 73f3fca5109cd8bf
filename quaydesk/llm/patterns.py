"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

A pattern is a combination of piece lengths packed into one sequence. The plan records how often each pattern is used,
so its size depends on the sequence capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

MAX_PIECES = 5
PATTERN_VARIANTS = 4
FIT_STEPS = 200

# Pairs of (pattern, number of sequences that use it), where a pattern maps piece length to piece count.
PackingPlan = list[tuple[dict[int, int], int]]


def plan_packing(histogram: np.ndarray, max_pieces: int = MAX_PIECES) -> PackingPlan:
    """Pack exactly ``histogram[length]`` pieces of each length into sequences of ``len(histogram) - 1`` tokens."""
    patterns = enumerate_patterns(histogram, max_pieces)
    plan, residual = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return plan + pack_residual(residual)


def enumerate_patterns(
    histogram: np.ndarray, max_pieces: int, variants: int = PATTERN_VARIANTS
) -> np.ndarray:
    """Return patterns of observed lengths that fill a sequence exactly, sorted longest piece first and zero-padded.

    All one- and two-piece patterns are listed. Larger ones are too numerous, so ``variants`` candidates are sampled per
    first length and piece count. Middle pieces are sampled from the histogram, and the last fills the remaining space.
    """
    capacity = len(histogram) - 1
    rng = np.random.default_rng(0)
    cumulative_counts = np.cumsum(histogram)
    first_lengths = np.repeat(np.flatnonzero(histogram), variants)
    exact_fits = []
    for n_pieces in range(1, max_pieces + 1):
        patterns = np.zeros((len(first_lengths), max_pieces), np.int64)
        patterns[:, 0] = first_lengths
        for i in range(1, n_pieces - 1):
            n_eligible = cumulative_counts[
                np.maximum(capacity - patterns.sum(axis=1) - 1, 0)
            ]
            patterns[:, i] = np.searchsorted(
                cumulative_counts, rng.random(len(first_lengths)) * n_eligible, "right"
            )
        patterns[:, n_pieces - 1] += np.maximum(capacity - patterns.sum(axis=1), 0)
        exact_fits.append(
            patterns[
                (patterns.sum(axis=1) == capacity)
                & (histogram[patterns[:, n_pieces - 1]] > 0)
            ]
        )
    return np.unique(np.sort(np.vstack(exact_fits))[:, ::-1], axis=0)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS
) -> np.ndarray:
    """Fit non-negative pattern repeat counts to the histogram by weighted least squares.

    Each length is weighted by the tokens a misplaced piece wastes, divided by its piece count. The solver uses
    multiplicative updates, which keep the repeat counts non-negative and reduce the error at each step.
    """
    weights = np.arange(len(histogram)) / np.maximum(histogram, 1)
    columns = np.ascontiguousarray(patterns.T)
    weighted_targets = (weights * histogram)[columns].sum(axis=0)
    repeats = np.ones(len(patterns))
    for _ in range(steps):
        fitted_counts = sum(
            np.bincount(column, repeats, len(histogram)) for column in columns
        )
        repeats *= weighted_targets / (weights * fitted_counts)[columns].sum(axis=0)
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[PackingPlan, np.ndarray]:
    """Round the repeat counts without exceeding the available pieces. Return the plan and the residual histogram.

    Rounding the cumulative sum carries each fractional part over to the next pattern, whose longest piece is similar.
    """
    rounded = np.diff(np.rint(np.cumsum(repeats)), prepend=0).astype(np.int64)
    plan, remaining = [], histogram.tolist()
    for row in np.flatnonzero(rounded)[::-1]:
        pattern = Counter(length for length in patterns[row].tolist() if length)
        if n_sequences := min(
            int(rounded[row]),
            *(remaining[length] // count for length, count in pattern.items()),
        ):
            plan.append((dict(pattern), n_sequences))
            for length, count in pattern.items():
                remaining[length] -= count * n_sequences
    return plan, np.array(remaining)


def pack_residual(histogram: np.ndarray) -> PackingPlan:
    """Apply best-fit decreasing bin packing to groups of identical sequences rather than one piece at a time."""
    capacity = len(histogram) - 1
    groups_by_free_space: dict[int, PackingPlan] = defaultdict(list)
    free_spaces: list[int] = []

    def add_group(free_space: int, pattern: dict[int, int], n_sequences: int) -> None:
        if n_sequences and pattern:
            groups_by_free_space[free_space].append((pattern, n_sequences))
            insort(free_spaces, free_space)

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            if (best_fit_idx := bisect_left(free_spaces, length)) < len(free_spaces):
                free_space = free_spaces.pop(best_fit_idx)
                pattern, n_sequences = groups_by_free_space[free_space].pop()
            else:
                free_space, pattern, n_sequences = capacity, {}, remaining
            n_pieces = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // n_pieces)
            add_group(free_space, pattern, n_sequences - n_filled)
            add_group(
                free_space - n_pieces * length,
                pattern | {length: pattern.get(length, 0) + n_pieces},
                n_filled,
            )
            remaining -= n_pieces * n_filled
    return [group for groups in groups_by_free_space.values() for group in groups]
