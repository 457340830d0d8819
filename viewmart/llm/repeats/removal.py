"""Exact substring deduplication using a distributed suffix array.

Suffixes are partitioned by the anchor of their leading bytes (see ``segments``), so any that could
share a bucket are co-located and each task refines its own buckets. A suffix whose anchor is unique
in the corpus is already in a singleton bucket, so its bytes are not shuffled. Hashes are used only
for partitioning; duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sha2,
    substr,
    unhex,
    when,
    zip_with,
)

from viewmart.llm.columns import merge_spans, span
from viewmart.llm.repeats.segments import (
    RUNS_SCHEMA,
    SEGMENTS_SCHEMA,
    extract_segments,
    find_repeats,
    find_runs,
)
from viewmart.llm.texts import rebatch_by_size
from viewmart.operators.skew import skew_join
from viewmart.sources.scratch import materialize


def remove_repeats(
    documents: DataFrame, length: int = 100, skew_threshold: int = 8192
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same ``text``.
    Substrings are matched against the original input, may overlap, and never cross documents. An
    anchor with more than ``skew_threshold`` runs is treated as a hot key and spread over many
    tasks, which does not affect the result.

    Returns for each row its ``doc_id``, ``n_bytes``, the maximal ``removed`` spans of its UTF-8
    bytes, and the ``kept`` bytes, which may end inside a character. Other columns are ignored.

    Null text is treated as empty. Duplicate rows count as one document and get the same result. A
    row whose id is null or shared with a different text cannot be ordered, so it is excluded from
    matching and its text is kept in full.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    docs_df = documents.selectExpr("doc_id", "binary(coalesce(text, '')) AS text")
    with_id_df = docs_df.filter("doc_id IS NOT NULL")
    # Shuffle the texts once; all later steps reuse this exchange.
    partitioned_df = with_id_df.repartition("doc_id")
    flagged_df = partitioned_df.join(
        materialize(_find_excluded_ids(with_id_df), "copies"), "doc_id", "left"
    )
    originals_df = flagged_df.filter("is_copy IS NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )

    run_span = span(col("start"), col("start") + col("windows") + (length - 1))
    repeats_df = _find_repeated_runs(originals_df, length, skew_threshold)
    spans_df = repeats_df.groupBy("doc_id").agg(collect_list(run_span).alias("spans"))
    null_id_df = docs_df.filter("doc_id IS NULL")
    annotated_df = flagged_df.join(spans_df, "doc_id", "left").unionByName(
        null_id_df, allowMissingColumns=True
    )

    n_bytes = F.length("text").cast("long")
    full_text_span = when(
        col("is_copy") & (n_bytes >= length), array(span(n_bytes * 0, n_bytes))
    )
    removed = coalesce(full_text_span, merge_spans(col("spans")), array())
    return annotated_df.withColumn("removed", removed).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "removed",
        _remove_spans(col("text"), col("removed")).alias("kept"),
    )


def _find_excluded_ids(df: DataFrame) -> DataFrame:
    """Return the ids that skip suffix sorting: exact duplicates and ids with conflicting texts."""
    digests_df = df.select(
        "doc_id", unhex(sha2("text", 256)).alias("digest")
    ).distinct()
    per_id_df = digests_df.groupBy("doc_id").agg(
        expr("min(digest) digest"), expr("count(*) texts")
    )
    per_id_df = materialize(per_id_df, "digests")
    valid_df = per_id_df.filter("texts = 1")
    groups_df = valid_df.groupBy("digest").agg(
        expr("min(doc_id) first"), expr("count(*) size")
    )
    duplicates_df = skew_join(valid_df, groups_df.filter("size > 1"), "digest").filter(
        "doc_id > first"
    )
    conflicts_df = per_id_df.filter("texts > 1").selectExpr(
        "doc_id", "false AS is_copy"
    )
    return duplicates_df.selectExpr("doc_id", "true AS is_copy").unionByName(
        conflicts_df
    )


def _find_repeated_runs(
    originals_df: DataFrame, length: int, skew_threshold: int
) -> DataFrame:
    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            runs = find_runs(batch, length)
            yield pa.concat_batches([runs, runs.filter(runs["periodic"])]).select(
                ["anchor"]
            )

    def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            yield find_runs(batch, length).select(["anchor", "doc_id", "start"])

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            segments
            for batch in rebatch_by_size(batches)
            for segments in extract_segments(batch, length)
        )

    def emit_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_repeats(batches, length)

    counts_df = (
        originals_df.mapInArrow(emit_anchors, "anchor long").groupBy("anchor").count()
    )
    shared_df = counts_df.filter("count > 1").select(
        "anchor", (col("count") > skew_threshold).alias("hot")
    )
    runs_df = originals_df.mapInArrow(emit_runs, "anchor long, doc_id long, start long")
    # Join on the bitwise complement so skewed partitions can be split without shuffling a second key.
    same_anchor = bitwise_not(runs_df["anchor"]) == bitwise_not(shared_df["anchor"])
    run_starts_df = (
        runs_df.join(shared_df, same_anchor)
        .groupBy("doc_id")
        .agg(
            expr("collect_set(start) shared"),
            expr("collect_set(if(hot, start, NULL)) hot"),
        )
    )
    segments_df = originals_df.join(run_starts_df, "doc_id").mapInArrow(
        emit_segments, SEGMENTS_SCHEMA
    )
    sorted_df = segments_df.repartition("anchor").sortWithinPartitions("anchor")
    return sorted_df.mapInArrow(emit_repeats, RUNS_SCHEMA)


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans. Casting to string and back preserves any bytes."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], F.length(content).cast("long"))
    fragments = zip_with(
        starts,
        ends,
        lambda start, end: substr(content, start + 1, end - start).cast("string"),
    )
    return array_join(fragments, "").cast("binary")
