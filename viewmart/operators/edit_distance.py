"""Find the exact nearest dictionary entry within two edits, without a cross join.

Each entry is split into five segments, of which two edits can affect at most two. Entries are
indexed under every way of masking two segments, and each query probes the buckets it would share
with an entry of similar length. The number of buckets per text does not depend on its length.

    entry   br|as|s+|ki|ln
    query   br|s |s+|ki|lm
    bucket  br|**|s+|ki|**    for entries of length 10

Queries and entries in a bucket are compared directly only if one side is small. When both sides
are large, as with a long series of near-duplicate names, they differ only in the masked text, so
the search recurses on that text. Once only two characters remain, each masked character is one
that an edit substitutes or deletes. All entries in the bucket are then equidistant, and the one
with the smallest id is selected.
"""

from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, levenshtein, lit

from viewmart.functions.evaluation import evaluate_once
from viewmart.operators.ranking import first_per_key
from viewmart.operators.skew import repartition_across_cores
from viewmart.sources.scratch import materialize

MAX_EDITS = 2

_NUM_SEGMENTS = 2 * MAX_EDITS + 1
_IS_SPLITTABLE = f"length(rest) > {MAX_EDITS}"


def nearest_entries(
    queries: DataFrame, entries: DataFrame, bucket_size: int = 64
) -> DataFrame:
    """Match each ``query`` text to the nearest ``entry`` text; ties go to the smallest ``id``.

    Returns ``query``, ``id`` and ``distance`` (Levenshtein, in code points), with one row per query
    that has an entry within two edits. ``bucket_size`` affects performance only.
    """
    texts = (
        queries.selectExpr("query AS text", "true AS is_asked")
        .unionByName(
            entries.selectExpr("entry AS text", "id"), allowMissingColumns=True
        )
        .groupBy("text")
        .agg(bool_or("is_asked").alias("is_asked"), F.min("id").alias("id"))
    )
    texts = materialize(repartition_across_cores(texts, "text", "id"), "texts")
    exact_matches = texts.filter("is_asked AND id IS NOT NULL").select(
        "text", "id", lit(0)
    )

    distance = evaluate_once(levenshtein("query", "entry", MAX_EDITS)).alias("distance")
    fuzzy_matches = (
        _generate_candidates(texts, bucket_size)
        .select("query", "id", distance)
        .filter("distance >= 0")
    )
    return first_per_key(fuzzy_matches, ["query"], ["distance", "id"]).union(
        exact_matches
    )


def _generate_candidates(texts: DataFrame, bucket_size: int) -> DataFrame:
    """Generate query-entry pairs that include the nearest entry for each text with a null id.

    Each search level holds texts with their current ``bucket`` and the remaining substring to
    compare, ``rest``.
    """
    levels = [texts.selectExpr("text", "id", "0L AS bucket", "text AS rest")]
    while (
        next_level := _filter_oversized_buckets(levels[-1], bucket_size)
    ) is not None:
        levels.append(next_level)

    search = reduce(DataFrame.unionByName, levels)
    indexed_entries = _index_entries(search.filter(_IS_SPLITTABLE))
    if len(levels) > 1:
        split_buckets = reduce(DataFrame.union, levels[1:]).select("bucket").distinct()
        indexed_entries = indexed_entries.join(split_buckets, "bucket", "left_anti")
    leaf_entries = first_per_key(
        _index_entries(search.filter(f"NOT {_IS_SPLITTABLE}")), ["bucket"], ["id"]
    )
    candidate_entries = indexed_entries.unionByName(leaf_entries).selectExpr(
        "bucket", "text AS entry", "id"
    )
    probes = _generate_probes(search).selectExpr("bucket", "text AS query")
    # Force a sort-merge join: Spark misses the fan-out from masking and may broadcast either side.
    return probes.join(candidate_entries.hint("merge"), "bucket")


def _filter_oversized_buckets(search: DataFrame, bucket_size: int) -> DataFrame | None:
    """Return texts in buckets where both entries and queries exceed ``bucket_size``, or None."""

    def find_oversized_buckets(df: DataFrame) -> DataFrame:
        bucket_counts = df.groupBy("bucket").count()
        return materialize(
            bucket_counts.filter(col("count") > bucket_size), "crowded-buckets"
        )

    entries = _index_entries(search.filter(_IS_SPLITTABLE))
    large_entry_buckets = find_oversized_buckets(entries)
    if large_entry_buckets.isEmpty():
        return None
    queries = _generate_probes(search).join(large_entry_buckets, "bucket", "left_semi")
    oversized_buckets = find_oversized_buckets(queries)
    if oversized_buckets.isEmpty():
        return None
    texts_to_split = queries.unionByName(entries).join(
        oversized_buckets, "bucket", "left_semi"
    )
    return materialize(texts_to_split, "crowded-texts")


def _index_entries(search: DataFrame) -> DataFrame:
    """Explode each entry into one row per index bucket."""
    return _apply_masks(search.filter("id IS NOT NULL"), _generate_masks(0))


def _generate_probes(search: DataFrame) -> DataFrame:
    """Explode each query into one row per bucket that could contain a matching entry."""
    return _apply_masks(search.filter("id IS NULL"), _generate_masks(MAX_EDITS))


def _generate_masks(max_edits: int) -> list[tuple[int, ...]]:
    """Enumerate all two-segment masks whose lengths change by at most ``max_edits`` in total.

    A mask is four segment boundaries followed by the length deltas of its two spans. Adjacent
    segments are merged into a single span.
    """
    length_deltas = range(-max_edits, max_edits + 1)
    masks = []
    for first, second in combinations(range(_NUM_SEGMENTS), 2):
        end = second + 1
        if second == first + 1:
            masks += [(first, end, end, end, delta, 0) for delta in length_deltas]
        else:
            masks += [
                (first, first + 1, second, end, first_delta, second_delta)
                for first_delta, second_delta in product(length_deltas, repeat=2)
                if abs(first_delta) + abs(second_delta) <= max_edits
            ]
    return masks


def _apply_masks(texts: DataFrame, masks: list[tuple[int, ...]]) -> DataFrame:
    """Explode by mask, hashing unmasked text into ``bucket`` and leaving the masked in ``rest``."""

    def boundary_offset(index_col: str) -> str:
        """Round to the nearest offset, so very short texts get an empty segment at each gap."""
        return f"int((2 * {index_col} * entry_length + {_NUM_SEGMENTS}) div {2 * _NUM_SEGMENTS})"

    mask_structs = ", ".join(f"struct{mask}" for mask in masks)
    return (
        texts.selectExpr(
            "*", f"inline(array({mask_structs})) AS (b1, b2, b3, b4, early, late)"
        )
        .selectExpr("*", "length(rest) - early - late AS entry_length")
        .selectExpr(
            "*",
            f"{boundary_offset('b1')} AS start1",
            f"{boundary_offset('b2')} + early AS end1",
            f"{boundary_offset('b3')} + early AS start2",
            f"{boundary_offset('b4')} + early + late AS end2",
        )
        .filter("entry_length >= 0 AND start1 <= end1 AND start2 <= end2")
        .selectExpr(
            "text",
            "id",
            "xxhash64(bucket, entry_length, b1, b4, substr(rest, 1, start1),"
            " substr(rest, end1 + 1, start2 - end1), substr(rest, end2 + 1)) AS bucket",
            "substr(rest, start1 + 1, end1 - start1) || substr(rest, start2 + 1, end2 - start2)"
            " AS rest",
        )
    )
