"""Find all maximal periodic runs of a sequence using its enhanced suffix array.

Implements the branching tandem repeat test (Stoye and Gusfield, 2002) without a suffix tree (Abouelhoda, Kurtz and
Ohlebusch, 2004). A square `ww` at i is *branching* if the symbol after it differs from its first. The suffixes i and
i + |w| then share exactly |w| symbols, so they lie in different children of an LCP interval of that depth. Testing only
the suffixes of the smaller child finds them all in O(n log n). Left-rotating such a square as far as possible gives its
run.
"""

from typing import NamedTuple

import numpy as np

from draftlens.llm.batches import (
    lengths_to_offsets,
    concatenate_ranges,
    run_starts,
    runs,
)

# Maximum number of suffixes tested, or symbols compared, per step.
_STEP = 1 << 20


class Runs(NamedTuple):
    """Periodic runs, sorted by start and then by period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


class EnhancedSuffixArray(NamedTuple):
    """A suffix array (`order`) with its inverse (`rank`) and its LCP array (`shared`)."""

    order: np.ndarray
    rank: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> "EnhancedSuffixArray":
        """Build the arrays by prefix doubling. The integer `symbols` must end with a unique sentinel."""
        order = np.argsort(symbols)
        rank = np.empty(len(symbols), np.int64)
        positions = np.arange(len(symbols))
        keys, prefix_length = symbols[order], 1
        while len(positions):
            group_starts = run_starts(keys)
            sizes = np.diff(group_starts, append=len(positions))
            rank[order[positions]] = np.repeat(positions[group_starts], sizes)
            tied = order[positions := positions[np.repeat(sizes > 1, sizes)]]
            keys = rank[tied] * len(symbols) + rank[tied + prefix_length]
            by_key = np.argsort(keys)
            order[positions], keys, prefix_length = (
                tied[by_key],
                keys[by_key],
                2 * prefix_length,
            )
        return cls(order, rank, _compute_lcp(symbols, order, rank))


def find_runs(symbols: np.ndarray) -> Runs:
    """Find every substring that is at least twice as long as its smallest period and can't be extended with that period.

    The integer `symbols` must start and end with unique sentinels.
    """
    ends, periods = _find_branching_squares(EnhancedSuffixArray.of(symbols))
    by_end = np.lexsort((periods, ends))
    ends = ends[by_end]
    periods = periods[by_end]
    results = [np.empty((3, 0), np.int64)]
    while len(ends):
        shortest = run_starts(ends)
        end, period = ends[shortest], periods[shortest]
        length = 2 * period + _longest_common_extension(
            symbols, end - 2 * period - 1, end - period - 1, direction=-1
        )
        results.append(np.stack((end - length, length, period)))
        # Skip longer squares within this run: they describe the same run with a multiple of its period.
        exceeds_run = 2 * periods > np.repeat(
            length, np.diff(shortest, append=len(ends))
        )
        ends = ends[exceeds_run]
        periods = periods[exceeds_run]
    start, length, period = np.concatenate(results, axis=1)
    by_start = np.lexsort((period, start))
    return Runs(start[by_start], length[by_start], period[by_start])


def _find_branching_squares(
    suffixes: EnhancedSuffixArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end and period of each branching square.

    Every rank with a nonzero LCP starts a child of an LCP interval of that depth. The child is compared with all its
    earlier siblings combined, iterating over the smaller side and looking up matching suffixes in the larger one.
    """
    order, rank, lcp = suffixes
    boundary = np.flatnonzero(lcp)
    depth, num_suffixes = lcp[boundary], len(lcp)
    low = _find_previous_smaller(lcp, boundary, depth)
    high = num_suffixes - _find_previous_smaller(
        np.append(lcp, 0)[::-1], num_suffixes - boundary, depth + 1
    )
    left_is_smaller = boundary - low <= high - boundary
    smaller_start = np.where(left_is_smaller, low, boundary)
    sizes = np.minimum(boundary - low, high - boundary)
    larger_start = np.where(left_is_smaller, boundary, low)
    larger_end = np.where(left_is_smaller, high, boundary)
    ends, periods = [boundary[:0]], [boundary[:0]]
    for first, end in runs(lengths_to_offsets(sizes)[:-1] // _STEP):
        interval = np.repeat(np.arange(first, end), sizes[first:end])
        starts = order[concatenate_ranges(smaller_start[first:end], sizes[first:end])]
        period = depth[interval]
        for candidates in (starts + period, np.maximum(starts - period, 0)):
            is_square = (larger_start[interval] <= rank[candidates]) & (
                rank[candidates] < larger_end[interval]
            )
            ends.append((np.maximum(starts, candidates) + period)[is_square])
            periods.append(period[is_square])
    return np.concatenate(ends), np.concatenate(periods)


def _compute_lcp(
    symbols: np.ndarray, order: np.ndarray, rank: np.ndarray
) -> np.ndarray:
    """Compute the LCP array, comparing symbols only for irreducible values.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the suffixes starting
    one position earlier.
    """
    positions = np.arange(len(symbols))
    predecessors = order[rank - 1]
    irreducible = np.flatnonzero(
        (symbols[predecessors] == symbols)
        & (symbols[predecessors - 1] != np.roll(symbols, 1))
    )
    ends = positions.copy()
    ends[irreducible] += 1 + _longest_common_extension(
        symbols, irreducible + 1, predecessors[irreducible] + 1, direction=1
    )
    return (np.maximum.accumulate(ends) - positions)[order]


def _longest_common_extension(
    symbols: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Return the match length for each pair of positions, scanning in `direction` with exponentially growing strides."""
    match_lengths, active_pairs, stride = (
        np.zeros(len(left_starts), np.int64),
        np.arange(len(left_starts)),
        1,
    )
    while len(active_pairs):
        offsets = direction * (match_lengths[active_pairs, None] + np.arange(stride))
        left, right = (
            symbols.take(starts[active_pairs, None] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        num_matched = np.logical_and.accumulate(left == right, axis=1).sum(axis=1)
        match_lengths[active_pairs] += num_matched
        active_pairs = active_pairs[num_matched == stride]
        stride = min(2 * stride, _STEP // (len(active_pairs) + 1) + 1)
    return match_lengths


def _find_previous_smaller(
    values: np.ndarray, positions: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each position, return the nearest earlier index whose value is below that position's threshold.

    The first value must be below every threshold. The search climbs a min segment tree until a node's minimum is below
    the threshold, then descends to the matching leaf.
    """
    size = 1 << len(values).bit_length()
    min_tree = np.zeros(2 * size, np.int32)
    min_tree[size : size + len(values)] = values
    for level_size in (size >> level for level in range(1, size.bit_length())):
        min_tree[level_size : 2 * level_size] = np.minimum(
            *min_tree[2 * level_size : 4 * level_size].reshape(-1, 2).T
        )
    nodes = positions + size - 1
    ascending = np.arange(len(positions))
    while len(
        ascending := ascending[min_tree[nodes[ascending]] >= thresholds[ascending]]
    ):
        previous = nodes[ascending] - 1
        nodes[ascending] = previous >> (previous & 1)
    descending = np.arange(len(positions))
    while len(descending := descending[nodes[descending] < size]):
        right_child = 2 * nodes[descending] + 1
        nodes[descending] = right_child - (
            min_tree[right_child] >= thresholds[descending]
        )
    return nodes - size
