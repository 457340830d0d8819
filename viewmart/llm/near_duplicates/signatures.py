"""Shingle sets and the compact signatures used for similarity search."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewmart.llm.arrays import (
    flag_changes,
    hash_ngrams,
    mix64,
    counts_to_offsets,
    concat_ranges,
)
from viewmart.llm.texts import Words, to_list_array

# Space and the ASCII control characters from tab through carriage return.
WHITESPACE = b" \t\n\v\f\r"

PARITY_WORDS = 16
SIGNATURE_SCHEMA = (
    "n_shingles long, digest array<long>, halves array<long>, parity array<long>"
)


class ShingleSets(NamedTuple):
    """Sets of sorted 64-bit shingle hashes; set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Shingle each text. Fewer than ``width`` words yield one shingle; no words yield none."""
        words = Words.of(texts, WHITESPACE)
        padded_offsets = counts_to_offsets(words.counts + width)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = hash_ngrams(padded, width)[concat_ranges(padded_offsets[:-1], counts)]
        offsets = counts_to_offsets(counts)
        for doc_hashes in cls(hashes, offsets).each():
            doc_hashes.sort()
        is_first_occurrence = flag_changes(hashes)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return cls(
            hashes[is_first_occurrence], counts_to_offsets(is_first_occurrence)[offsets]
        )

    def each(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.hashes[start:end] for start, end in zip(bounds, bounds[1:])]

    def signatures(self, num_half_keys: int, hashes_per_half: int) -> dict[str, object]:
        """Compute the columns of ``SIGNATURE_SCHEMA``.

        Identical sets have identical digests. Each half key is a hash of ``hashes_per_half``
        minhashes. Each parity bit records whether its bin holds an odd number of shingles, so the
        Hamming distance between two parity vectors is a lower bound on the size of the sets'
        symmetric difference.
        """
        sizes = np.diff(self.offsets)
        digest = [
            self._reduce(np.add, values) for values in (self.hashes, mix64(self.hashes))
        ]

        hashes32 = (self.hashes >> 32).astype(np.uint32)
        seeds = mix64(
            np.arange(1, num_half_keys * hashes_per_half + 1, dtype=np.uint64)
        )
        multipliers = seeds.astype(np.uint32) | 1
        minhashes = np.stack(
            [
                self._reduce(np.minimum, hashes32 * multiplier)
                for multiplier in multipliers
            ],
            axis=1,
        )
        half_keys = (
            mix64(minhashes + seeds)
            .reshape(len(sizes), num_half_keys, hashes_per_half)
            .sum(axis=2)
        )

        num_bins = 64 * PARITY_WORDS
        bin_indices = (
            np.repeat(np.arange(len(sizes)) * num_bins, sizes)
            + self.hashes.view(np.int64) % num_bins
        )
        parity_bits = (
            np.bincount(bin_indices, minlength=len(sizes) * num_bins).astype(np.uint8)
            & 1
        )
        return {
            "n_shingles": sizes,
            "digest": _matrix_to_list_array(np.stack(digest, axis=1)),
            "halves": _matrix_to_list_array(half_keys),
            "parity": _matrix_to_list_array(
                np.packbits(parity_bits).view(np.uint64).reshape(-1, PARITY_WORDS)
            ),
        }

    def _reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` to one value per set, using zero for empty sets."""
        is_nonempty = self.offsets[:-1] < self.offsets[1:]
        reduced = np.zeros(len(is_nonempty), values.dtype)
        reduced[is_nonempty] = operation.reduceat(
            values, self.offsets[:-1][is_nonempty]
        )
        return reduced


def compute_overlap_sizes(
    left: ShingleSets, right: ShingleSets
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for each pair of corresponding sets."""
    pairs = zip(left.each(), right.each())
    intersection_sizes = np.array(
        [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
    )
    return (
        intersection_sizes,
        np.diff(left.offsets) + np.diff(right.offsets) - intersection_sizes,
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(
        matrix.ravel().view(np.int64), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
