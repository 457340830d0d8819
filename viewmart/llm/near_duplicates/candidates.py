"""Candidate pair generation from tensored LSH tables.

Each table key is a pair of half keys (Andoni and Indyk, 2006), so 24 half keys of three minhashes
yield 276 tables with six-minhash keys from 72 minhashes instead of 1,656. Two documents collide in
at least one table if and only if two of their half keys match.

Buckets are never expanded into all pairs. Members are first compared with a bucket's hub (its
lowest ID), which resolves most buckets. In the rest, only members of different connected components
are compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    get,
    max_by,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from viewmart.llm.near_duplicates.signatures import PARITY_WORDS
from viewmart.operators.skew import salt, skew_join
from viewmart.sources.scratch import materialize

# Buckets are salted into slices of about this many members, each processed in a separate task.
SLICE_MEMBERS = 512

_PARITY_COLUMNS = tuple(f"parity_{i}" for i in range(PARITY_WORDS))
_SKETCH_COLUMNS = ("n_shingles", "halves", *_PARITY_COLUMNS)


def select_sketches(signatures: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sketch columns used to prune most pairs without reading the text.

    The parity array is flattened to one column per word. Otherwise a join would repeat the array
    lookups for every pair, and the generated code would be too large for the JVM to compile.
    """
    parity_cols = (
        col("parity")[i].alias(name) for i, name in enumerate(_PARITY_COLUMNS)
    )
    return signatures.select("doc_id", "n_shingles", "halves", *parity_cols)


def find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``bucket, doc_id, hub`` for buckets with multiple members; ``hub`` is the lowest ID.

    A half key unique to one document cannot be part of a shared table key. Filtering those out
    first avoids generating table keys for documents that resemble no other.
    """
    half_keys = signatures.select("doc_id", explode("halves").alias("half"))
    shared_half_keys = (
        half_keys.groupBy("half").count().filter("count > 1").select("half")
    )
    keys_by_doc = (
        skew_join(half_keys, shared_half_keys, "half")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("half")).alias("halves"))
        .filter("size(halves) > 1")
    )
    members = (
        materialize(keys_by_doc, "half-keys")
        .select("doc_id", "halves", posexplode("halves").alias("place", "first"))
        .selectExpr(
            "doc_id",
            "first",
            "explode(slice(halves, place + 2, size(halves))) AS second",
        )
        .selectExpr("xxhash64(first, second) AS bucket", "doc_id")
    )
    hubs = members.groupBy("bucket").agg(expr("min(doc_id) hub"), expr("count(*) size"))
    hubs = hubs.filter("size > 1").drop("size")
    return materialize(skew_join(members, hubs, "bucket"), "buckets")


def generate_hub_pairs(
    buckets: DataFrame, sketches: DataFrame, threshold_pct: int
) -> DataFrame:
    """Pair each ``node`` with its most frequent hub and its lowest-ID hub, as ``neighbour``."""
    collisions = buckets.filter("doc_id <> hub").groupBy("doc_id", "hub").count()
    collisions = collisions.join(_prefix_sketch_columns(sketches, "one"), "doc_id")
    hub_sketches = _prefix_sketch_columns(sketches, "other").withColumnRenamed(
        "doc_id", "hub"
    )
    collisions = skew_join(collisions, hub_sketches, "hub").filter(
        _passes_sketch_filter(threshold_pct)
    )
    selected_hubs = array_distinct(
        array(max_by("hub", struct("count", "hub")), F.min("hub"))
    )
    hubs_by_doc = collisions.groupBy("doc_id").agg(selected_hubs.alias("hubs"))
    return hubs_by_doc.selectExpr("doc_id AS node", "explode(hubs) AS neighbour")


def open_buckets(buckets: DataFrame, labeled_sketches: DataFrame) -> DataFrame:
    """Return the members of buckets that still span multiple connected components.

    Each row includes its bucket's ``largest`` component, minimum shingle count (``fewest``) and
    number of ``slices``.
    """
    unresolved_buckets = (
        skew_join(buckets, labeled_sketches, "doc_id")
        .groupBy("bucket", "component")
        .agg(expr("count(*) AS size"), expr("min(n_shingles) AS fewest"))
        .groupBy("bucket")
        .agg(
            expr("count(*) AS components"),
            expr("max_by(component, size) AS largest"),
            expr("min(fewest) AS fewest"),
            ceil(F.sum("size") / SLICE_MEMBERS).alias("slices"),
        )
        .filter("components > 1")
    )
    members = skew_join(buckets, unresolved_buckets, "bucket").drop("hub", "components")
    return materialize(members, "open-buckets")


def open_pairs(
    members: DataFrame, labeled_sketches: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return pairs that share a bucket, are not yet connected, and pass the sketch filter.

    At least one side of each pair is outside the bucket's largest component, which avoids
    self-joining a large cluster of near-duplicates. A pair that collides in multiple tables is
    emitted only from the first.
    """
    members = skew_join(members, labeled_sketches, "doc_id")
    minority_members = members.filter("component <> largest").selectExpr(
        "bucket",
        "explode(sequence(0, slices - 1)) AS slice",
        "doc_id AS node",
        "component AS own",
        *_SKETCH_COLUMNS,
    )
    salted_members = members.withColumn("slice", salt("doc_id", count=col("slices")))
    shared_half_keys = sort_array(array_intersect("one_halves", "other_halves"))
    is_first_table = col("bucket") == xxhash64(
        get(shared_half_keys, 0), get(shared_half_keys, 1)
    )
    return (
        _prefix_sketch_columns(minority_members, "one")
        .join(_prefix_sketch_columns(salted_members, "other"), ["bucket", "slice"])
        .filter("component = largest OR component < own")
        .filter(_passes_sketch_filter(threshold_pct) & is_first_table)
        .selectExpr("node", "doc_id AS neighbour")
    )


def _prefix_sketch_columns(rows: DataFrame, side: str) -> DataFrame:
    return rows.withColumnsRenamed({name: f"{side}_{name}" for name in _SKETCH_COLUMNS})


def _passes_sketch_filter(threshold_pct: int) -> Column:
    """Return false only if the ``one`` and ``other`` sketches prove the pair is below threshold."""
    hamming_distance = " + ".join(
        f"bit_count(one_{name} ^ other_{name})" for name in _PARITY_COLUMNS
    )
    max_distance = f"(one_n_shingles + other_n_shingles) * {100 - threshold_pct} div {100 + threshold_pct}"
    return expr(
        f"abs(one_n_shingles - other_n_shingles) <= {max_distance} AND {hamming_distance} <= {max_distance}"
    )
