"""Texts stored in one contiguous byte buffer, so vectorized kernels can avoid Python loops."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewmart.llm.arrays import (
    flag_changes,
    hash_spans,
    counts_to_offsets,
    concat_ranges,
    find_true_runs,
)

# Kernels allocate several 64-bit values per input byte, so blocks are kept small.
BLOCK_BYTES = 1 << 19


class Texts(NamedTuple):
    """A byte buffer with offsets, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty texts."""
        _, offsets, data = (
            filled := column.cast(pa.large_binary()).fill_null(b"")
        ).buffers()
        offsets = np.frombuffer(offsets, np.int64)[filled.offset :][: len(filled) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        array = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return array.cast(pa.binary())

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract the given byte spans as separate texts."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            counts_to_offsets(ends - starts),
        )

    def distinct(self) -> tuple["Texts", np.ndarray]:
        """Dictionary-encode the texts, returning the unique values and each text's index."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode UTF-8 into code points and their byte offsets, with the end offset appended."""
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        return code_points, np.flatnonzero(np.append(self.data & 0xC0 != 0x80, True))


class Words(NamedTuple):
    """Word spans for a block of texts. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, separators: bytes) -> "Words":
        """Lowercase ASCII letters, then split on runs of separator bytes."""
        original = Texts.of(column)
        lowered = original.data.tobytes().lower()
        word_mask = lowered.translate(
            bytes(value not in separators for value in range(256))
        )
        starts, ends = find_true_runs(np.frombuffer(word_mask, bool), original.offsets)
        texts = Texts(np.frombuffer(lowered, np.uint8), original.offsets)
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spellings(self) -> Texts:
        return self.texts.cut(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.texts.data, self.starts, self.ends)

    def lists(self, start_indices: np.ndarray, end_indices: np.ndarray) -> pa.Array:
        """Return one list of words for each half-open index range ``[start, end)``."""
        indices = concat_ranges(start_indices, end_indices - start_indices)
        words = self.texts.cut(self.starts[indices], self.ends[indices]).to_arrow()
        return to_list_array(words, counts_to_offsets(end_indices - start_indices))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_block_slices(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a column into row slices of about ``size`` bytes, keeping each text whole."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    block_starts = np.flatnonzero(
        flag_changes(counts_to_offsets(lengths)[:-1] // size)
    ).tolist()
    return map(slice, block_starts, [*block_starts[1:], len(column)])


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``size`` bytes of the given text column."""
    for batch in batches:
        for rows in iter_block_slices(batch[column], size):
            yield batch[rows]
