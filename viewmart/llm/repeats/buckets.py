"""Suffix sorting to a fixed depth by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from viewmart.llm.arrays import flag_changes, sliding_uint64, concat_ranges
from viewmart.llm.texts import Texts

_GRAM_BYTES = 8


def compute_bucket_pointers(texts: Texts, depth: int) -> np.ndarray:
    """Return each position's bucket start in the suffix array sorted to ``depth`` bytes.

    Two suffixes of at least that length have equal pointers if and only if their first ``depth``
    bytes match; otherwise the smaller suffix has the lower pointer. Suffixes never cross texts.

    Suffixes are first bucketed by their leading q-gram. Each bucket is then split by sorting on the
    pointers at a later offset. Those were refined in the previous iteration, so every iteration
    doubles the sorted depth (prefix doubling). Singleton buckets are skipped in later iterations.
    """
    size = len(texts.data)
    suffix_lengths = np.repeat(texts.offsets[1:], texts.lengths) - np.arange(size)
    pointers = np.zeros(size, np.int64)
    sorted_depth = min(_GRAM_BYTES, depth)
    suffixes = np.flatnonzero(suffix_lengths >= sorted_depth)
    grams = sliding_uint64(texts.data)[suffixes].byteswap() >> 8 * (
        _GRAM_BYTES - sorted_depth
    )
    suffixes = _split_buckets(pointers, suffixes, grams)
    while sorted_depth < depth:
        offset = min(sorted_depth, depth - sorted_depth)
        sorted_depth += offset
        suffixes = suffixes[suffix_lengths[suffixes] >= sorted_depth]
        keys = pointers[suffixes] * size + pointers[suffixes + offset]
        suffixes = _split_buckets(pointers, suffixes, keys)
    return pointers


def flag_duplicate_windows(segments: Texts, length: int) -> np.ndarray:
    """Flag each ``length``-byte window in the segments that duplicates an earlier window."""
    unique_segments, inverse = segments.distinct()
    window_starts = concat_ranges(
        unique_segments.offsets[inverse], segments.lengths - length + 1
    )
    buckets = compute_bucket_pointers(unique_segments, length)[window_starts]
    window_indices = np.arange(len(window_starts))
    first_occurrence = np.full(len(unique_segments.data), len(window_starts))
    np.minimum.at(first_occurrence, buckets, window_indices)
    return first_occurrence[buckets] < window_indices


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort suffixes by key, update ``pointers`` in place and return those still sharing a bucket."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    is_start = flag_changes(keys[order])
    old_pointers = pointers[suffixes]
    pointers[suffixes] = (
        old_pointers
        + _find_run_starts(is_start)
        - _find_run_starts(flag_changes(old_pointers))
    )
    return suffixes[~(is_start & np.roll(is_start, -1))]


def _find_run_starts(is_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_start)) * is_start)
