"""A prefix tree for the Jaccard similarity join of two blocks of sets within a single task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from draftlens.llm.batches import lengths_to_offsets


class _TrieNode(NamedTuple):
    """A node of a path-compressed trie, with statistics that bound the similarity of any set in its subtree."""

    edge: np.ndarray
    ending: np.ndarray
    longest_rest: int
    least_size: int
    children: list


class _RankedSets:
    """Sets encoded as trie paths: the ranks of their elements in a global ordering.

    An element unique to one set cannot contribute to an overlap, so it counts towards the set's size but not its path.
    """

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        _, codes, counts = np.unique(elements, return_inverse=True, return_counts=True)
        is_shared = counts[codes] > 1
        set_ids = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
        self.sizes = sizes
        self.lengths = np.bincount(set_ids, minlength=len(sizes))
        self._ranks = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
        self._offsets = lengths_to_offsets(self.lengths)
        self._keys = set_ids << 32 | self._ranks
        self._bits = np.zeros(
            (np.count_nonzero(counts > 1) // 64 + 1, len(sizes)), np.uint64
        )
        np.bitwise_or.at(
            self._bits, (self._ranks >> 6, set_ids), _rank_bitmask(self._ranks)
        )

    def path(self, set_id: int) -> np.ndarray:
        return self._ranks[self._offsets[set_id] : self._offsets[set_id + 1]]

    def overlaps(self, set_ids: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Count the ranks on `edge` that each set contains."""
        word_indices, word_starts = np.unique(edge >> 6, return_index=True)
        masks = np.bitwise_or.reduceat(_rank_bitmask(edge), word_starts)
        return np.bitwise_count(
            self._bits[np.ix_(word_indices, set_ids)] & masks[:, None]
        ).sum(axis=0, dtype=np.int64)

    def remaining(self, set_ids: np.ndarray, rank: int) -> np.ndarray:
        """Count the ranks greater than `rank` in each set."""
        return self._offsets[set_ids + 1] - np.searchsorted(
            self._keys, set_ids << 32 | rank, side="right"
        )


def find_similar_pairs(
    elements: np.ndarray,
    sizes: np.ndarray,
    build_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold_percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return all (build, probe) pairs of sets with a Jaccard similarity of at least `threshold_percent`.

    Sets are identified by index; `elements` concatenates them, each in ascending order. All probes traverse the trie
    of build-side sets together. The overlap with an edge is computed once for all sets below it, and a subtree is
    pruned for a probe as soon as matching the shorter of the two remaining suffixes could not reach the threshold.
    """
    sets = _RankedSets(elements, sizes)
    pairs = [np.empty((2, 0), np.int64)]
    if len(build_ids):
        pairs += _search_trie(
            _build_trie(sets, build_ids), sets, probe_ids, threshold_percent
        )
    return tuple(np.concatenate(pairs, axis=1))


def _build_trie(sets: _RankedSets, set_ids: np.ndarray) -> _TrieNode:
    set_ids = np.array(
        sorted(set_ids, key=lambda set_id: sets.path(set_id).astype(">u4").tobytes())
    )
    lcp = np.array(
        [
            _common_prefix_length(sets.path(left), sets.path(right))
            for left, right in pairwise(set_ids)
        ],
        np.int64,
    )
    roots: list[_TrieNode] = []
    stack = [(roots, 0, len(set_ids), 0)]
    while stack:
        siblings, low, high, parent_depth = stack.pop()
        subtree_ids = set_ids[low:high]
        subtree_lcp = lcp[low : high - 1]
        lengths = sets.lengths[subtree_ids]
        depth = subtree_lcp.min(initial=lengths[0])
        terminal_ids = subtree_ids[lengths == depth]
        node = _TrieNode(
            sets.path(subtree_ids[0])[parent_depth:depth],
            terminal_ids,
            lengths.max() - depth,
            sets.sizes[subtree_ids].min(),
            [],
        )
        siblings.append(node)
        child_bounds = [low, *(low + 1 + np.flatnonzero(subtree_lcp == depth)), high][
            len(terminal_ids) :
        ]
        stack += [
            (node.children, start, end, depth) for start, end in pairwise(child_bounds)
        ]
    return roots[0]


def _search_trie(
    root: _TrieNode, sets: _RankedSets, probe_ids: np.ndarray, threshold_percent: int
) -> Iterator[np.ndarray]:
    def meets_threshold(
        overlap: np.ndarray, active_ids: np.ndarray, size: int
    ) -> np.ndarray:
        return 100 * overlap >= threshold_percent * (
            sets.sizes[active_ids] + size - overlap
        )

    stack = [
        (root, probe_ids, np.zeros(len(probe_ids), np.int64), sets.lengths[probe_ids])
    ]
    while stack:
        node, active_ids, overlap, remaining = stack.pop()
        is_candidate = meets_threshold(
            overlap + np.minimum(remaining, len(node.edge) + node.longest_rest),
            active_ids,
            node.least_size,
        )
        active_ids, overlap, remaining = (
            active_ids[is_candidate],
            overlap[is_candidate],
            remaining[is_candidate],
        )
        if not len(active_ids):
            continue
        if len(node.edge):
            overlap, remaining = overlap + sets.overlaps(
                active_ids, node.edge
            ), sets.remaining(active_ids, node.edge[-1])
        for set_id in node.ending:
            matched_ids = active_ids[
                meets_threshold(overlap, active_ids, sets.sizes[set_id])
            ]
            yield np.stack((np.full(len(matched_ids), set_id), matched_ids))
        stack += [(child, active_ids, overlap, remaining) for child in node.children]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return np.flatnonzero(left[:length] != right[:length]).min(initial=length)


def _rank_bitmask(ranks: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (ranks & 63).astype(np.uint64)
