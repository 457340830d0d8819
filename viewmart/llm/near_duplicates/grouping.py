"""Verify candidate pairs, group them into connected components, and deduplicate documents."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, expr, row_number, struct

from viewmart.llm.near_duplicates.candidates import (
    generate_hub_pairs,
    open_buckets,
    open_pairs,
    find_shared_buckets,
    select_sketches,
)
from viewmart.llm.near_duplicates.signatures import (
    SIGNATURE_SCHEMA,
    ShingleSets,
    compute_overlap_sizes,
)
from viewmart.llm.prefilter import prefilter_by_keys
from viewmart.llm.texts import rebatch_by_size
from viewmart.operators.components import connected_components
from viewmart.operators.skew import skew_join
from viewmart.session import run_concurrently
from viewmart.sources.scratch import materialize


class SimilarityConfig(NamedTuple):
    """Shingle size, Jaccard threshold (in percent), and the LSH parameters that control recall."""

    shingle_words: int = 5
    percent: int = 75
    halves: int = 24
    hashes_per_half: int = 3

    def miss_chance(self, jaccard: float) -> float:
        """Return the LSH false negative probability: by default 4e-5 at 0.75 and 9e-7 at 0.8."""
        half_match_prob = jaccard**self.hashes_per_half
        return (1 - half_match_prob) ** (self.halves - 1) * (
            1 + (self.halves - 1) * half_match_prob
        )


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents whose word shingle sets are similar, directly or transitively.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row with its
    ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ID in its connected component), and
    ``kept`` (whether it has that ID). Every edge is verified against the full shingle sets.

    Text that is null or has no words matches nothing. Rows that share an ID are treated as one
    document with the union of their edges. Rows with a null ID are excluded from matching: they
    have a null component and are kept.
    """
    signatures = materialize(_compute_signatures(documents, similarity), "signatures")
    valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    signature_groups = valid_signatures.groupBy(
        "digest", "n_shingles", "halves", "parity"
    )
    distinct_signatures = materialize(
        signature_groups.agg(F.min("doc_id").alias("doc_id")), "sets"
    )
    buckets = find_shared_buckets(distinct_signatures)

    def filter_to_candidates(df: DataFrame) -> DataFrame:
        return materialize(prefilter_by_keys(df, buckets, "doc_id"), "candidates")

    texts, sketches = run_concurrently(
        documents.sparkSession,
        lambda: filter_to_candidates(
            documents.selectExpr("bigint(doc_id) AS doc_id", "text")
        ),
        lambda: filter_to_candidates(select_sketches(distinct_signatures)),
    )
    exact_match_edges = skew_join(
        valid_signatures.selectExpr("digest", "doc_id AS node"),
        distinct_signatures.selectExpr("digest", "doc_id AS neighbour"),
        "digest",
    ).drop("digest")
    edges = _verify_pairs(
        generate_hub_pairs(buckets, sketches, similarity.percent), texts, similarity
    )
    components = _compute_components(exact_match_edges.unionByName(edges))

    labeled_sketches = sketches.join(components, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )
    members = _prune_large_buckets(
        open_buckets(buckets, labeled_sketches), labeled_sketches, texts, similarity
    )
    edges = _verify_pairs(
        open_pairs(members, labeled_sketches, similarity.percent), texts, similarity
    )
    components = _compute_components(
        components.toDF("node", "neighbour").unionByName(edges)
    )

    min_doc_ids = components.groupBy("component").agg(expr("min(doc_id) AS lowest"))
    labels = skew_join(components, min_doc_ids, "component")
    return signatures.join(labels, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(lowest, doc_id) AS component_id",
        "lowest IS NULL OR lowest = doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` group, preserving all columns.

    Among rows that share an ID, the one whose text sorts first is kept. All rows with a null ID
    are kept.
    """
    groups = group_near_duplicates(documents, similarity)
    duplicate_ids = materialize(
        groups.filter("NOT kept").select("doc_id"), "near-duplicates"
    )
    packed_rows = documents.select("doc_id", struct("*").alias("row"))
    row_num = row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    )
    retained_rows = packed_rows.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = (
        retained_rows.withColumn("place", row_num).filter("place = 1").select("row.*")
    )
    return deduplicated.union(documents.filter("doc_id IS NULL"))


def _compute_signatures(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
            columns = shingle_sets.signatures(
                similarity.halves, similarity.hashes_per_half
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(
        compute_batch_signatures, f"doc_id long, {SIGNATURE_SCHEMA}"
    )


def _prune_large_buckets(
    members: DataFrame,
    labeled_sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Drop members of multi-slice buckets that provably cannot gain an edge in that bucket.

    A new edge requires enough of the member's shingles to occur in other components. Counting them
    takes linear time and filters out documents that share only a common passage.
    """
    large_bucket_members = members.filter("slices > 1")
    if large_bucket_members.isEmpty():
        return members

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            hashes, offsets = ShingleSets.of(batch["text"], similarity.shingle_words)
            repeated_rows = batch.drop_columns("text").take(
                np.arange(len(batch)).repeat(np.diff(offsets))
            )
            yield repeated_rows.append_column("shingle", hashes.view(np.int64))

    docs = labeled_sketches.join(
        large_bucket_members.select("doc_id").distinct(), "doc_id"
    ).join(texts, "doc_id")
    shingles = docs.select("doc_id", "component", "n_shingles", "text").mapInArrow(
        explode_shingles, "doc_id long, component long, n_shingles long, shingle long"
    )
    spans_components = expr("min(component) < max(component) AS crosses")
    shared_shingles = (
        shingles.groupBy("shingle").agg(spans_components).filter("crosses")
    )
    shared_counts = (
        skew_join(shingles, shared_shingles, "shingle")
        .groupBy("doc_id", "n_shingles")
        .count()
    )
    min_union_size = "greatest(n_shingles, n_shingles + fewest - count)"
    candidates = large_bucket_members.join(shared_counts, "doc_id").filter(
        f"100 * count >= {similarity.percent} * {min_union_size}"
    )
    return materialize(
        members.filter("slices = 1").union(candidates.select(members.columns)), "open"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter pairs by exact Jaccard similarity. Shuffles texts, as shingle sets are larger."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "node_text"):
            intersection_sizes, union_sizes = compute_overlap_sizes(
                ShingleSets.of(batch["node_text"], similarity.shingle_words),
                ShingleSets.of(batch["neighbour_text"], similarity.shingle_words),
            )
            meets_threshold = (
                100 * intersection_sizes >= similarity.percent * union_sizes
            )
            yield batch.select(["node", "neighbour"]).filter(
                meets_threshold & (union_sizes > 0)
            )

    for join_key in ("node", "neighbour"):
        pairs = skew_join(pairs, texts.toDF(join_key, f"{join_key}_text"), join_key)
    return pairs.mapInArrow(verify_batches, "node long, neighbour long")


def _compute_components(edges: DataFrame) -> DataFrame:
    return materialize(
        connected_components(edges).toDF("doc_id", "component"), "components"
    )
