"""Suffix array construction within a single task, by two-stage sorting (Itoh and Tanaka, 1999).

Suffixes are sorted and compared by their first ``depth`` bytes, treating the data as zero-padded.
"""

from __future__ import annotations

import numpy as np

_BYTE_BOUNDS = np.array([1 << bits for bits in range(0, 64, 8)], np.uint64)


def uint64_prefixes(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a big-endian uint64 sort key at each byte offset, plus ``padding`` offsets past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, ">u8", padded, strides=(1,)).astype(
        np.uint64
    )


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, in lexicographic order of the suffixes.

    Only S-type suffixes (those smaller than their successor, about half) need a comparison sort.
    """
    diffs = np.diff(data.astype(np.int16), append=np.int16(-1))
    run_ends = np.flatnonzero(diffs)
    is_s_type = np.repeat(diffs[run_ends] > 0, np.diff(run_ends, prepend=-1))
    sorted_s_suffixes = _sort_by_prefix(
        uint64_prefixes(data, depth), np.flatnonzero(is_s_type), depth
    )
    return _induced_sort(data, sorted_s_suffixes, is_s_type)


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, up to ``depth``."""
    words = uint64_prefixes(data, depth)
    lcp = np.full(len(suffix_array), depth, np.int32)
    lcp[:1] = 0
    is_equal = np.ones(len(suffix_array), bool)[1:]
    for offset in range(0, depth, 8):
        current_words = words[offset:].take(suffix_array)
        diff_bits = current_words[1:] ^ current_words[:-1]
        mismatch_idx = np.flatnonzero(is_equal & (diff_bits != 0))
        remaining_bytes = np.searchsorted(
            _BYTE_BOUNDS, diff_bits[mismatch_idx], "right"
        )
        lcp[mismatch_idx + 1] = np.minimum(offset + 8 - remaining_bytes, depth)
        is_equal[mismatch_idx] = False
    return lcp


def _sort_by_prefix(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes, then break ties a few bytes at a time."""
    order = starts[np.argsort(words[starts])]
    keys = words[order]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = keys[1:] != keys[:-1]
    step = (64 - len(order).bit_length()) // 8
    for offset in range(8, depth, step):
        keys = words[offset:].take(order) >> (64 - 8 * step)
        mismatch_idx = np.flatnonzero((keys[1:] != keys[:-1]) & ~is_group_start[1:])
        if len(mismatch_idx):
            group_ids = np.cumsum(is_group_start, dtype=np.int32)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[mismatch_idx]] = True
            unsorted_idx = np.flatnonzero(needs_sort[group_ids])
            keys = (group_ids[unsorted_idx].astype(np.uint64) << (8 * step)) | keys[
                unsorted_idx
            ]
            permutation = np.argsort(keys)
            order[unsorted_idx], keys = (
                order[unsorted_idx[permutation]],
                keys[permutation],
            )
            is_group_start[unsorted_idx[1:]] = keys[1:] != keys[:-1]
    return order


def _induced_sort(
    data: np.ndarray, sorted_s_suffixes: np.ndarray, is_s_type: np.ndarray
) -> np.ndarray:
    """Build the full suffix array by inducing the L-type order from the sorted S-type suffixes.

    Within each first-byte bucket, L-type suffixes come first, ordered by their successors. Those
    successors are smaller, so a left-to-right scan reaches each one before it is needed.
    """
    suffix_array = np.empty(len(data), np.int64)
    bucket_sizes = np.bincount(data, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)

    def append_to_buckets(suffixes: np.ndarray, next_free: np.ndarray) -> None:
        """Append suffixes to their buckets. They must already be grouped by first byte."""
        counts = np.bincount(data[suffixes], minlength=256)
        next_free += counts
        suffix_array[
            np.repeat(next_free - np.cumsum(counts), counts) + np.arange(len(suffixes))
        ] = suffixes

    append_to_buckets(
        sorted_s_suffixes,
        bucket_ends - np.bincount(data[sorted_s_suffixes], minlength=256),
    )
    next_free = bucket_ends - bucket_sizes
    append_to_buckets(np.arange(len(data))[-1:], next_free)
    follows_l_type = np.concatenate([[False], ~is_s_type])
    scan_pos = 0
    for byte in np.flatnonzero(bucket_sizes):
        while scan_pos < bucket_ends[byte]:
            scan_end = (
                next_free[byte] if scan_pos < next_free[byte] else bucket_ends[byte]
            )
            successors = suffix_array[scan_pos:scan_end]
            scan_pos = scan_end
            induced = successors[follows_l_type[successors]] - 1
            append_to_buckets(
                induced[np.argsort(data[induced], kind="stable")], next_free
            )
    return suffix_array
