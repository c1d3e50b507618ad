"""Histogram-based bin packing that plans which chunk lengths share a sequence.

The planner enumerates all patterns of up to three lengths that fill a sequence exactly, then uses
non-negative least squares to fit pattern counts that reproduce the histogram. The counts are
rounded, and the remaining chunks are packed with best-fit decreasing.

Run time and plan size depend only on the sequence length, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import sizes_to_offsets

_FIT_ITERATIONS = 150

# A pattern is a tuple of (chunk length, number of adjacent chunks of that length) pairs.
PackingPattern = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class PackingPlan:
    """Runs of equal-length chunks that occupy the same position in consecutive sequences.

    Chunks are ranked from 0 by ascending length, and each run starts at ``first_rank``. Starting at
    ``first_sequence``, each sequence holds ``abreast`` adjacent chunks of the run from ``offset``.
    """

    sequences: int
    first_rank: np.ndarray
    first_sequence: np.ndarray
    abreast: np.ndarray
    offset: np.ndarray

    def place(
        self, rank: np.ndarray, length: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and offset of each chunk."""
        run = np.searchsorted(self.first_rank, rank, "right") - 1
        sequence_index, slot = np.divmod(rank - self.first_rank[run], self.abreast[run])
        return (
            self.first_sequence[run] + sequence_index,
            self.offset[run] + slot * length,
        )


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Plan sequences of ``len(histogram) - 1`` tokens, given ``histogram[n]`` chunks of n tokens."""
    remaining = histogram.astype(np.int64).tolist()
    patterns = enumerate_exact_patterns(histogram)
    selected_patterns = list(
        _round_pattern_counts(
            patterns, fit_pattern_counts(patterns, histogram), remaining
        )
    )
    runs, num_sequences = [], 0
    for pattern, repeats in [*selected_patterns, *_pack_best_fit_decreasing(remaining)]:
        offset = 0
        for length, per_sequence in pattern:
            runs.append(
                (length, num_sequences, offset, per_sequence, repeats * per_sequence)
            )
            offset += length * per_sequence
        num_sequences += repeats
    _, first_sequence, offset, per_sequence, run_sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    return PackingPlan(
        num_sequences,
        sizes_to_offsets(run_sizes)[:-1],
        first_sequence,
        per_sequence,
        offset,
    )


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all triples of observed lengths that fill a sequence exactly, one per column.

    Each triple is in descending order, with 0 marking an unused slot.
    """
    capacity = len(histogram) - 1
    is_present = np.concatenate([[True], histogram[1:] > 0])
    triples = [np.empty((3, 0), np.intp)]
    for first in np.flatnonzero(is_present):
        free_space = capacity - first
        second = np.arange((free_space + 1) // 2, min(first, free_space) + 1)
        second = second[is_present[second] & is_present[free_space - second]]
        triples.append(
            np.stack([np.full_like(second, first), second, free_space - second])
        )
    return np.concatenate(triples, axis=1)


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern counts whose usage of each length best matches the histogram.

    Each squared error is divided by the length's count, so that rare lengths matter as much as
    common ones. The multiplicative update keeps the counts positive and reduces the error on every
    iteration, at a cost of three lookups per pattern.
    """
    target_counts = np.maximum(histogram, 1).astype(np.float64)
    target_counts[0] = target_counts.sum() / 2
    repeats, chunks_per_pattern = target_counts[patterns].prod(
        axis=0
    ), np.count_nonzero(patterns, axis=0)
    for _ in range(_FIT_ITERATIONS):
        usage_ratio = (
            sum(
                np.bincount(lengths, repeats, len(target_counts))
                for lengths in patterns
            )
            / target_counts
        )
        usage_ratio[0] = 0
        repeats *= chunks_per_pattern / sum(
            usage_ratio[lengths] for lengths in patterns
        )
    return repeats


def _round_pattern_counts(
    patterns: np.ndarray, repeats: np.ndarray, remaining: list[int]
) -> Iterator[tuple[PackingPattern, int]]:
    """Yield patterns with integer counts, capped by the chunks available in ``remaining``.

    Used chunks are subtracted from ``remaining`` in place. Each rounding error is carried over to
    the next pattern, so that small fractional counts accumulate instead of being lost.
    """
    rounded = np.diff(np.rint(np.cumsum(repeats)), prepend=0).astype(np.int64)
    longest_first = np.flatnonzero(rounded)[::-1]
    for lengths, count in zip(
        patterns.T[longest_first].tolist(), rounded[longest_first].tolist()
    ):
        pattern = tuple((n, lengths.count(n)) for n in dict.fromkeys(lengths) if n)
        if count := min(
            count,
            *(remaining[length] // per_sequence for length, per_sequence in pattern),
        ):
            for length, per_sequence in pattern:
                remaining[length] -= count * per_sequence
            yield pattern, count


def _pack_best_fit_decreasing(histogram: list[int]) -> list[tuple[PackingPattern, int]]:
    """Pack chunks with best-fit decreasing, handling identical sequences as one group."""
    capacity = len(histogram) - 1
    groups: list[tuple[int, int, PackingPattern]] = [(capacity, sum(histogram), ())]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, repeats, pattern = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // per_sequence)
            remaining -= num_filled * per_sequence
            insort(
                groups,
                (
                    free_space - length * per_sequence,
                    num_filled,
                    (*pattern, (length, per_sequence)),
                ),
            )
            if num_filled < repeats:
                insort(groups, (free_space, repeats - num_filled, pattern))
    return [(pattern, repeats) for _, repeats, pattern in groups if pattern]
