"""Trigram similarity join: MinHash LSH generates candidates, verified by exact Jaccard similarity.

Texts that share only boilerplate can skew a single LSH bucket. Instead of cross joining or
truncating an oversized bucket, it is split by its texts' rarest trigrams, which preserves every
similar pair (prefix filtering; Bayardo, Ma and Srikant, WWW 2007).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from viewmart.functions.evaluation import evaluate_once
from viewmart.functions.minhash import lsh_band_buckets
from viewmart.functions.text import trigrams
from viewmart.operators.skew import skew_join, repartition_across_cores
from viewmart.sources.scratch import materialize

_EPSILON = 1e-9

# Columns shuffled with each bucket row. Their size is fixed regardless of text length.
_SIGNATURE_COLUMNS = ("is_left", "id", "size", "low_bits", "high_bits")


def similar_pairs(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    miss_rate: float = 0.04,
    bucket_size: int = 512,
) -> DataFrame:
    """Join two DataFrames on ``text`` where the Jaccard similarity is at least ``threshold``.

    Returns ``left_text``, ``right_text`` and the exact ``similarity``. ``miss_rate`` is the false
    negative rate for pairs exactly at the threshold; it is much lower for more similar pairs and
    zero for identical sets. Buckets with more than ``bucket_size`` left texts are split, which
    affects performance only.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    combined_df = left.selectExpr("true AS is_left", "text").union(
        right.selectExpr("false", "text")
    )
    texts = _with_trigrams(repartition_across_cores(combined_df.distinct(), "text"))
    texts = texts.withColumn("buckets", lsh_band_buckets("grams", threshold, miss_rate))
    texts = materialize(
        texts.withColumn("id", monotonically_increasing_id()), "gram-sets"
    )

    bucketed_df = texts.select(*_SIGNATURE_COLUMNS, explode("buckets").alias("bucket"))
    bucket_counts = bucketed_df.filter("is_left").groupBy("bucket").count()
    oversized_buckets = materialize(
        bucket_counts.filter(col("count") > bucket_size), "crowded-bands"
    )
    if not oversized_buckets.isEmpty():
        oversized_df = materialize(
            bucketed_df.join(oversized_buckets, "bucket", "left_semi"), "crowded-texts"
        )
        rebucketed_df = materialize(
            _split_buckets(oversized_df, texts, threshold), "refiled-texts"
        )
        bucketed_df = bucketed_df.join(
            oversized_buckets, "bucket", "left_anti"
        ).unionByName(rebucketed_df)

    return _compute_jaccard(_generate_candidates(bucketed_df, threshold), texts).filter(
        col("similarity") >= threshold
    )


def _with_trigrams(texts: DataFrame) -> DataFrame:
    """Add hashed trigrams (``grams``) and their 128-bit sketch, dropping texts with no trigrams."""

    def build_sketch(condition: str) -> Column:
        bit_expr = f"if({condition}, shiftleft(1L, int(gram & 63)), 0L)"
        return expr(f"aggregate(grams, 0L, (bits, gram) -> bits | {bit_expr})")

    gram_hashes = transform(trigrams("text"), lambda gram: xxhash64(gram))
    return (
        texts.filter("length(text) >= 3")
        .withColumn("grams", evaluate_once(gram_hashes))
        .withColumn("size", size("grams"))
        .withColumns(
            {
                "low_bits": build_sketch("gram < 0"),
                "high_bits": build_sketch("gram >= 0"),
            }
        )
    )


def _generate_candidates(bucketed_df: DataFrame, threshold: float) -> DataFrame:
    """Join on bucket, pruning pairs whose sizes or sketches prove they are below the threshold."""
    diff_lower_bound = expr(
        "greatest(abs(l.size - r.size),"
        " bit_count(l.low_bits ^ r.low_bits) + bit_count(l.high_bits ^ r.high_bits))"
    )
    max_allowed_diff = expr("l.size + r.size") * (
        (1 - threshold) / (1 + threshold) + _EPSILON
    )
    left = bucketed_df.filter("is_left").alias("l")
    right = bucketed_df.filter("NOT is_left").alias("r")
    return (
        left.join(right.hint("merge"), "bucket")
        .filter(diff_lower_bound <= max_allowed_diff)
        .selectExpr("l.id AS left_id", "r.id AS right_id")
        .distinct()
    )


def _compute_jaccard(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    for side, side_filter in {"left": "is_left", "right": "NOT is_left"}.items():
        aliased_cols = (f"{name} AS {side}_{name}" for name in ("id", "text", "grams"))
        pairs = pairs.join(
            texts.filter(side_filter).selectExpr(*aliased_cols), f"{side}_id"
        )
    intersection_size = size(array_intersect("left_grams", "right_grams"))
    return pairs.withColumn("shared", evaluate_once(intersection_size)).selectExpr(
        "left_text",
        "right_text",
        "shared / (size(left_grams) + size(right_grams) - shared) AS similarity",
    )


def _split_buckets(
    oversized_df: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Split oversized buckets by adding each of a text's rarest trigrams to the bucket key.

    The rarest trigram shared by a similar pair lies within a long prefix of the larger set and a
    short prefix of the smaller. Either side may be the smaller, so the key also includes ``lane``:
    lane 0 joins the short left prefix to the long right prefix, and lane 1 joins the rest of the
    long left prefix to the short right prefix.
    """
    texts_to_split = texts.join(oversized_df.select("id").distinct(), "id")
    grams_df = texts_to_split.selectExpr(
        "is_left", "id", "size", "explode(grams) AS gram"
    )
    grams_with_counts = skew_join(grams_df, grams_df.groupBy("gram").count(), "gram")
    rarity_rank = row_number().over(Window.partitionBy("id").orderBy("count", "gram"))

    def is_in_prefix(min_overlap: float) -> Column:
        return expr("size - rarity + 1") >= col("size") * (min_overlap - _EPSILON)

    in_short_prefix = is_in_prefix(2 * threshold / (1 + threshold))
    lanes = (
        when(col("is_left"), array(when(in_short_prefix, 0).otherwise(1)))
        .when(in_short_prefix, lit([0, 1]))
        .otherwise(lit([0]))
    )
    prefix_grams = grams_with_counts.withColumn("rarity", rarity_rank).filter(
        is_in_prefix(threshold)
    )
    rebucketed_df = oversized_df.join(
        prefix_grams.select("id", "gram", explode(lanes).alias("lane")), "id"
    )
    return rebucketed_df.select(
        *_SIGNATURE_COLUMNS, xxhash64("bucket", "gram", "lane").alias("bucket")
    )
