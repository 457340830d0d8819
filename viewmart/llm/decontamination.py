"""Detect benchmark contamination in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The word k-gram with the lowest hash in each window is selected as its fingerprint. Two texts that
share a window select the same k-gram from it, so joining on fingerprints has no false negatives.
Each fingerprint is stored with its context words. Matches are extended over that context, which
makes the result exact and avoids a second pass over the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    inline,
    reverse,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from viewmart.llm.arrays import (
    hash_ngrams,
    find_group_indices,
    concat_ranges,
    sliding_min,
)
from viewmart.llm.columns import merge_spans, span
from viewmart.llm.prefilter import build_hash_bitmap, might_contain
from viewmart.llm.texts import Words, to_list_array, rebatch_by_size
from viewmart.operators.skew import skew_join
from viewmart.sources.scratch import materialize

# All ASCII characters except digits and lowercase letters.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_FINGERPRINT_SCHEMA = (
    "fingerprint long, position long, window long,"
    " before array<binary>, gram array<binary>, after array<binary>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    ngram_size: int = 5,
) -> DataFrame:
    """Find every occurrence of ``window_size`` consecutive words from a benchmark item.

    Expects ``doc_id, text`` and ``item_id, text``; other columns are ignored. A shorter item is
    treated as a single window. For each document row, returns ``doc_id``, ``n_words``, the maximal
    runs of matched words in ``hit_spans``, the sorted matching ``item_ids``, and a ``row_key``.

    Null or empty text has no words and matches nothing. Each row is checked on its own text, even
    if its id is null or duplicated. Duplicate items count once, and an item with a null id still
    matches but is omitted from ``item_ids``. An empty benchmark produces no matches.
    """
    if not 0 < ngram_size <= window_size:
        raise ValueError("gram must lie between 1 and window")
    items_df = materialize(
        _fingerprint_benchmark(benchmark, window_size, ngram_size), "item-fingerprints"
    )
    scanned_df = materialize(
        _scan_documents(documents, items_df, ngram_size), "document-fingerprints"
    )

    item_lookup_df = items_df.select(
        "fingerprint", "item_id", struct(items_df["*"]).alias("item")
    )
    candidates_df = skew_join(
        scanned_df.select("row_key", inline("found")), item_lookup_df, "fingerprint"
    )
    left_extent = _common_prefix_length(reverse("before"), reverse("item.before"))
    right_extent = F.size("gram") + _common_prefix_length(
        col("after"), col("item.after")
    )
    matches_df = (
        candidates_df.filter("gram = item.gram")
        .withColumn(
            "hit", span(col("position") - left_extent, col("position") + right_extent)
        )
        .filter("hit.end - hit.start >= item.window")
        .groupBy("row_key")
        .agg(collect_set("hit").alias("hits"), collect_set("item_id").alias("item_ids"))
    )
    return scanned_df.join(matches_df, "row_key", "left").select(
        "row_key.doc_id",
        "n_words",
        coalesce(merge_spans(col("hits")), array()).alias("hit_spans"),
        coalesce(sort_array("item_ids"), array()).alias("item_ids"),
        "row_key",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    ngram_size: int = 5,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    report_df = find_contamination(documents, benchmark, window_size, ngram_size)
    contaminated_df = materialize(
        report_df.filter("size(hit_spans) > 0").select("row_key"), "contaminated"
    )
    return documents.join(
        contaminated_df, _row_key(documents) == contaminated_df["row_key"], "left_anti"
    )


def winnow(
    words: Words, hashes: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and fingerprints of each window's minimum-hash k-grams, including ties."""
    ngram_size = min(ngram_size, window_size)
    ngram_hashes = hash_ngrams(hashes, ngram_size)
    min_hashes = sliding_min(ngram_hashes, window_size - ngram_size + 1)
    within_text = np.zeros(len(min_hashes), bool)
    within_text[
        concat_ranges(words.offsets[:-1], np.maximum(words.counts - window_size + 1, 0))
    ] = True
    is_selected = np.zeros(len(ngram_hashes), bool)
    for shift in range(window_size - ngram_size + 1):
        shifted = slice(shift, shift + len(min_hashes))
        is_selected[shifted] |= within_text & (ngram_hashes[shifted] == min_hashes)
    positions = np.flatnonzero(is_selected)
    return positions, ngram_hashes[positions].view(np.int64) ^ window_size


def _fingerprint_benchmark(
    benchmark: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    def fingerprint_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = Words.of(batch["text"], SEPARATORS)
            hashes = words.hashes()
            item_window_sizes = np.minimum(words.counts, window_size)
            for size in set(item_window_sizes.tolist()) - {0}:
                positions, fingerprints = winnow(words, hashes, size, ngram_size)
                item_indices = find_group_indices(words.offsets, positions)
                size_mask = item_window_sizes[item_indices] == size
                records = _attach_context(
                    words,
                    positions[size_mask],
                    fingerprints[size_mask],
                    size,
                    ngram_size,
                )
                yield records.append_column(
                    "item_id", batch["item_id"].take(item_indices[size_mask])
                )

    schema = f"{_FINGERPRINT_SCHEMA}, item_id {benchmark.schema['item_id'].dataType.simpleString()}"
    return (
        benchmark.select("item_id", "text")
        .mapInArrow(fingerprint_items, schema)
        .distinct()
    )


def _scan_documents(
    documents: DataFrame, items_df: DataFrame, ngram_size: int
) -> DataFrame:
    """Return each row's word count and its fingerprints that pass the benchmark bitmap prefilter."""
    window_sizes = [
        size for (size,) in items_df.select("window").distinct().collect()
    ] or [ngram_size]
    bitmap = documents.sparkSession.sparkContext.broadcast(
        build_hash_bitmap(items_df, "fingerprint")
    )

    def fingerprint_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = Words.of(batch["text"], SEPARATORS)
            hashes = words.hashes()
            candidate_positions = []
            candidates = []
            for size in window_sizes:
                positions, fingerprints = winnow(words, hashes, size, ngram_size)
                is_candidate = might_contain(bitmap.value, fingerprints)
                candidate_positions.append(positions[is_candidate])
                candidates.append(
                    _attach_context(
                        words,
                        candidate_positions[-1],
                        fingerprints[is_candidate],
                        size,
                        ngram_size,
                    )
                )
            candidate_positions = np.concatenate(candidate_positions)
            sorted_candidates = (
                pa.concat_batches(candidates)
                .to_struct_array()
                .take(np.argsort(candidate_positions))
            )
            candidates_by_row = to_list_array(
                sorted_candidates,
                np.searchsorted(np.sort(candidate_positions), words.offsets),
            )
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "n_words": words.counts,
                    "found": candidates_by_row,
                }
            )

    keyed_df = documents.select(_row_key(documents).alias("row_key"), "text")
    key_type = keyed_df.schema["row_key"].dataType.simpleString()
    schema = (
        f"row_key {key_type}, n_words long, found array<struct<{_FINGERPRINT_SCHEMA}>>"
    )
    return keyed_df.mapInArrow(fingerprint_documents, schema)


def _attach_context(
    words: Words,
    positions: np.ndarray,
    fingerprints: np.ndarray,
    window_size: int,
    ngram_size: int,
) -> pa.RecordBatch:
    """Return each fingerprint with its k-gram and all context words that share a window with it."""
    ngram_size = min(ngram_size, window_size)
    text_indices = find_group_indices(words.offsets, positions)
    text_starts = words.offsets[text_indices]
    text_ends = words.offsets[text_indices + 1]
    return pa.record_batch(
        {
            "fingerprint": fingerprints,
            "position": positions - text_starts,
            "window": np.full(len(positions), window_size),
            "before": words.lists(
                np.maximum(positions + ngram_size - window_size, text_starts), positions
            ),
            "gram": words.lists(positions, positions + ngram_size),
            "after": words.lists(
                positions + ngram_size, np.minimum(positions + window_size, text_ends)
            ),
        }
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1


def _row_key(documents: DataFrame) -> Column:
    """Build a join key from the id and text hash to distinguish rows with null or duplicate ids."""
    return struct(documents["doc_id"], xxhash64(documents["text"]).alias("text_hash"))
