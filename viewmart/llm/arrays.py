"""NumPy helpers for the vectorized kernels: ragged ranges, 64-bit hashes and sliding windows."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_group_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the group that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def flag_changes(values: np.ndarray) -> np.ndarray:
    """Flag each value that differs from the previous one. The first value is always flagged."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true flags within each group."""
    is_boundary = np.zeros(len(flags) + 1, bool)
    is_boundary[offsets] = True
    padded = np.concatenate([[False], flags, [False]])
    before, after = padded[:-1], padded[1:]
    return np.flatnonzero(after & (is_boundary | ~before)), np.flatnonzero(
        before & (is_boundary | ~after)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1).copy()


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) << 3
    remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunks = sliding_uint64(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
    chunks &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        mix64(chunks + remaining.view(np.uint64) * _HASH_INCREMENT),
        counts_to_offsets(chunk_counts)[:-1],
    )


def hash_ngrams(values: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Hash every complete n-gram of ``width`` values spaced ``stride`` apart."""
    count = max(len(values) - (width - 1) * stride, 0)
    hashes = values[:count].copy()
    for offset in range(stride, width * stride, stride):
        hashes *= _HASH_INCREMENT
        hashes += values[offset : offset + count]
    return mix64(hashes)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
