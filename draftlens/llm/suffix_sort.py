"""Byte suffix arrays built by two-stage sorting (Itoh and Tanaka, 1999, with the suffix types of Ko and Aluru, 2003).

Only S-type suffixes, which are smaller than the suffix starting one byte later, are sorted by comparison. Each L-type
suffix is one byte followed by a smaller suffix, so its position is induced by scanning the first-byte buckets.

Suffixes are ordered by their first `depth` bytes, treating the text as zero-padded. This keeps the work linear even on
text with many long repeats.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from draftlens.llm.batches import lengths_to_offsets, concatenate_ranges, run_starts

# Maximum number of suffix bytes copied at once for comparison.
_KEY_BYTES = 16 << 20
_COMPARE_CHUNK_BYTES = 1 << 20
_WORD_BYTES = 8


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, sorted ascending by their first `depth` bytes."""
    run_offsets = run_starts(text)
    run_lengths = np.diff(run_offsets, append=len(text))
    # A run of equal bytes is S-type if the next run's byte is greater.
    is_s_type = np.repeat(
        np.diff(text[run_offsets].astype(np.int16), append=-1) > 0, run_lengths
    )
    position_in_run = np.arange(len(text)) - np.repeat(run_offsets, run_lengths)
    return _induced_sort(
        text, _sort_directly(text, np.flatnonzero(is_s_type), depth), position_in_run
    )


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with the previous entry, capped at `depth`; 0 for the first."""
    width = -(-depth // _WORD_BYTES) * _WORD_BYTES
    prefixes = _prefix_view(text, width)
    lcp = np.zeros(len(suffix_array), np.int64)
    for start in range(
        1, len(suffix_array), step := max(_COMPARE_CHUNK_BYTES // width, 1)
    ):
        words = prefixes[suffix_array[start - 1 : start + step]].view("<u8")
        first_mismatch = (words[1:] != words[:-1]).argmax(axis=1)
        pairs = np.arange(len(words) - 1)
        diff_bits = words[pairs + 1, first_mismatch] ^ words[pairs, first_mismatch]
        equal_bytes = np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) // 8
        lcp[start : start + step] = np.where(
            diff_bits == 0, depth, _WORD_BYTES * first_mismatch + equal_bytes
        )
    return np.minimum(lcp, depth)


def _sort_directly(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first word, then repeatedly break ties on as many more bytes as memory allows."""
    prefixes = _prefix_view(text, max(depth, _WORD_BYTES))
    first_words = prefixes[starts, :_WORD_BYTES].view(">u8").ravel().astype(np.uint64)
    by_word = np.argsort(first_words)
    order = starts[by_word]
    positions = np.arange(len(starts))
    group_starts = run_starts(first_words[by_word])
    sorted_depth = _WORD_BYTES
    while sorted_depth < depth and len(group_starts) < len(positions):
        sizes = np.diff(group_starts, append=len(positions))
        positions = concatenate_ranges(
            positions[group_starts[sizes > 1]], sizes[sizes > 1]
        )
        group_ids = np.repeat(group_starts, sizes * (sizes > 1))
        width = min(
            depth - sorted_depth, max(_KEY_BYTES // len(positions), _WORD_BYTES)
        )
        next_bytes = prefixes[order[positions], sorted_depth : sorted_depth + width]
        keys = (
            np.hstack((group_ids.astype(">u4")[:, None].view(np.uint8), next_bytes))
            .view(f"V{4 + width}")
            .ravel()
        )
        by_key = np.argsort(keys, kind="stable")
        order[positions] = order[positions[by_key]]
        if (sorted_depth := sorted_depth + width) < depth:
            group_starts = run_starts(keys[by_key])
    return order


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, position_in_run: np.ndarray
) -> np.ndarray:
    """Induce the full suffix array from the sorted S-type suffixes.

    L-type suffixes come first in each bucket. Scanning a bucket appends every suffix's predecessor that starts with a
    greater byte to that byte's bucket, in sorted order. Each of those ends a run of that byte; the suffixes that start
    earlier in the runs follow in the same order, by increasing distance from the end of the run.
    """
    s_offsets = lengths_to_offsets(np.bincount(text[s_suffixes], minlength=256))
    counts = np.bincount(text, minlength=256)
    bucket_offsets = lengths_to_offsets(counts)
    suffix_array = np.empty(len(text), np.int64)
    write_offsets = bucket_offsets[:-1].copy()

    def append_to_buckets(suffixes: np.ndarray) -> None:
        added_counts = np.bincount(text[suffixes], minlength=256)
        suffix_array[concatenate_ranges(write_offsets, added_counts)] = suffixes[
            np.argsort(text[suffixes], kind="stable")
        ]
        write_offsets[:] += added_counts

    append_to_buckets(np.arange(len(text))[-1:])
    for byte in np.flatnonzero(counts):
        run_ends = suffix_array[bucket_offsets[byte] : write_offsets[byte]]
        distances = concatenate_ranges(
            np.ones_like(run_ends), position_in_run[run_ends]
        )
        inside_runs = (np.repeat(run_ends, position_in_run[run_ends]) - distances)[
            np.argsort(distances, kind="stable")
        ]
        bucket = suffix_array[bucket_offsets[byte] : bucket_offsets[byte + 1]]
        bucket[len(run_ends) :] = np.concatenate(
            (inside_runs, s_suffixes[s_offsets[byte] : s_offsets[byte + 1]])
        )
        append_to_buckets(bucket[(bucket > 0) & (text[bucket - 1] > byte)] - 1)
    return suffix_array


def _prefix_view(text: np.ndarray, width: int) -> np.ndarray:
    """Return a view whose row i is the first `width` bytes of suffix i."""
    return sliding_window_view(np.concatenate((text, np.zeros(width, np.uint8))), width)
