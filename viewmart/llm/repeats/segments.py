"""Executor-side steps of substring deduplication: find runs, extract their segments and sort them.

A window is any substring of ``length`` bytes. Its anchor is its minimizer, the lowest hash among
its n-grams, so equal windows have equal anchors. A run is a sequence of consecutive windows with
the same anchor, and its segment is the bytes that they cover.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewmart.llm.arrays import (
    flag_changes,
    sliding_uint64,
    hash_ngrams,
    hash_spans,
    mix64,
    counts_to_offsets,
    find_group_indices,
    concat_ranges,
    sliding_min,
    find_true_runs,
)
from viewmart.llm.repeats.buckets import flag_duplicate_windows
from viewmart.llm.texts import Texts, rebatch_by_size

RUNS_SCHEMA = "anchor long, doc_id long, start long, windows long"
SEGMENTS_SCHEMA = f"{RUNS_SCHEMA}, bytes binary"

# Periodic text keeps the same anchor indefinitely, so runs are split after this many windows.
_MAX_RUN_LENGTH = 256
# Segments overlap, so extract them in batches to bound memory use on very long documents.
_RUNS_PER_BATCH = 1 << 13
# Hashing makes many passes over its arrays and is fastest when they fit in the CPU cache.
_HASH_BATCH_BYTES = 1 << 15


def find_runs(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Group all windows of the batch's documents into runs.

    The ``place`` column is the run's start offset within the batch. Only runs flagged ``periodic``
    can contain the same window twice.
    """
    texts = Texts.of(batch["text"])
    change_points, anchors, recurrences = _find_anchor_changes(texts.data, length)
    limits = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    bounds = np.sort(np.concatenate([change_points, texts.offsets, limits]))
    bounds = bounds[flag_changes(bounds)]
    row_idx = find_group_indices(texts.offsets, bounds[:-1])
    run_counts = np.where(
        bounds[:-1] < limits[row_idx], -(-np.diff(bounds) // _MAX_RUN_LENGTH), 0
    )
    starts = (
        np.repeat(bounds[:-1], run_counts)
        + concat_ranges(0, run_counts) * _MAX_RUN_LENGTH
    )
    ends = np.minimum(np.repeat(bounds[1:], run_counts), starts + _MAX_RUN_LENGTH)
    row_idx = np.repeat(row_idx, run_counts)
    return pa.record_batch(
        {
            "anchor": anchors[find_group_indices(change_points, starts)].view(np.int64),
            "doc_id": batch["doc_id"].take(row_idx),
            "start": starts - texts.offsets[row_idx],
            "windows": ends - starts,
            "place": starts,
            "periodic": np.searchsorted(recurrences, starts)
            < np.searchsorted(recurrences, ends),
        }
    )


def extract_segments(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the segments of the runs whose start offsets are in each document's ``shared`` column.

    Runs also listed in ``hot`` would overload the task that owns their anchor, so they are sorted
    and deduplicated locally first. Their duplicates are emitted with null bytes, and each remaining
    window is re-keyed by its own hash.
    """
    texts = Texts.of(batch["text"])

    def get_batch_offsets(column: str) -> np.ndarray:
        row_idx = np.repeat(np.arange(len(batch)), pc.list_value_length(batch[column]))
        return texts.offsets[row_idx] + batch[column].flatten().to_numpy()

    starts = get_batch_offsets("shared")
    runs = find_runs(batch, length)
    runs = runs.take(np.searchsorted(runs["place"], starts)).drop_columns(
        ["place", "periodic"]
    )
    ends = starts + runs["windows"].to_numpy() + length - 1
    hot_mask = np.isin(starts, get_batch_offsets("hot"))
    for chunk_start in range(0, len(runs), _RUNS_PER_BATCH):
        chunk = slice(chunk_start, chunk_start + _RUNS_PER_BATCH)
        content = texts.cut(starts[chunk], ends[chunk])
        is_hot = hot_mask[chunk]
        segments = runs[chunk].append_column("bytes", content.to_arrow())
        yield segments.filter(~is_hot)

        hot_segments, is_duplicate = _sort_windows(segments.filter(is_hot), length)
        repeats = _flags_to_runs(hot_segments, is_duplicate)
        yield repeats.append_column("bytes", pa.nulls(len(repeats), pa.binary()))
        yield from _split_into_window_segments(hot_segments, ~is_duplicate, length)


def find_repeats(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of duplicate windows, given segments sorted by anchor.

    When an anchor may continue into the next batch, only its segments that contain a window's first
    occurrence are carried over.
    """
    carryover = []
    for batch in rebatch_by_size(batches, "bytes"):
        is_known_repeat = batch["bytes"].is_null()
        yield batch.filter(is_known_repeat).drop_columns("bytes")
        combined = pa.concat_batches(
            [*carryover, batch.filter(pc.invert(is_known_repeat))]
        )
        segments, is_duplicate = _sort_windows(combined, length)
        yield _flags_to_runs(segments, is_duplicate)
        window_offsets = counts_to_offsets(segments["windows"].to_numpy())[:-1]
        is_last_anchor = segments["anchor"].to_numpy() == batch["anchor"][-1].as_py()
        carryover = [
            segments.filter(
                is_last_anchor & ~np.logical_and.reduceat(is_duplicate, window_offsets)
            )
        ]


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets where the anchor changes, the new anchors, and the recurrence offsets.

    A recurrence is where the anchor stays the same even though its n-gram leaves the window.
    """
    gram_words = max(length // 24, 1)
    results = []
    for start in range(0, len(data) + 1, _HASH_BATCH_BYTES):
        word_hashes = mix64(
            sliding_uint64(data[start : start + _HASH_BATCH_BYTES + length])
        )
        gram_hashes = hash_ngrams(word_hashes, gram_words, stride=8)
        min_hashes = sliding_min(gram_hashes, length - 8 * gram_words + 1)[
            : _HASH_BATCH_BYTES + 1
        ]
        is_new = flag_changes(min_hashes)
        change_idx = np.flatnonzero(is_new[:_HASH_BATCH_BYTES])
        is_recurrence = (gram_hashes[: len(min_hashes)] == min_hashes)[:-1] & ~is_new[
            1:
        ]
        results.append(
            (
                start + change_idx,
                min_hashes[change_idx],
                start + np.flatnonzero(is_recurrence),
            )
        )
    change_points, anchors, recurrences = map(np.concatenate, zip(*results))
    return (
        change_points[flag_changes(anchors)],
        anchors[flag_changes(anchors)],
        recurrences,
    )


def _sort_windows(
    segments: pa.RecordBatch, length: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the deduplicated segments in corpus order and a mask of their duplicate windows."""
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_ids = segments["doc_id"].to_numpy()
    starts = segments["start"].to_numpy()
    segments = segments.filter(flag_changes(doc_ids) | flag_changes(starts))
    return segments, flag_duplicate_windows(Texts.of(segments["bytes"]), length)


def _flags_to_runs(segments: pa.RecordBatch, flags: np.ndarray) -> pa.RecordBatch:
    """Group flagged windows into runs, with synthetic anchors that spread them across partitions."""
    offsets = counts_to_offsets(segments["windows"].to_numpy())
    run_starts, run_ends = find_true_runs(flags, offsets)
    row_idx = find_group_indices(offsets, run_starts)
    doc_ids = segments["doc_id"].to_numpy()[row_idx]
    starts = segments["start"].to_numpy()[row_idx] + run_starts - offsets[row_idx]
    anchors = mix64(doc_ids.view(np.uint64)).view(np.int64) + starts
    return pa.record_batch(
        {
            "anchor": anchors,
            "doc_id": doc_ids,
            "start": starts,
            "windows": run_ends - run_starts,
        }
    )


def _split_into_window_segments(
    segments: pa.RecordBatch, flags: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each flagged window as a segment whose anchor is the hash of all its bytes."""
    content = Texts.of(segments["bytes"])
    offsets = counts_to_offsets(segments["windows"].to_numpy())
    flagged_idx = np.flatnonzero(flags)
    for chunk in np.array_split(
        flagged_idx, 1 + len(flagged_idx) * length // (1 << 20)
    ):
        row_idx = find_group_indices(offsets, chunk)
        relative_starts = chunk - offsets[row_idx]
        starts = content.offsets[row_idx] + relative_starts
        windows = content.cut(starts, starts + length)
        hashes = hash_spans(windows.data, windows.offsets[:-1], windows.offsets[1:])
        yield pa.record_batch(
            {
                "anchor": hashes.view(np.int64),
                "doc_id": segments["doc_id"].take(row_idx),
                "start": segments["start"].to_numpy()[row_idx] + relative_starts,
                "windows": np.ones(len(chunk), np.int64),
                "bytes": windows.to_arrow(),
            }
        )
