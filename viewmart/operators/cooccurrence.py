"""Exact top-k item co-occurrence by shared members, with support for high-degree members.

A self-join on member is cheap for low-degree members but infeasible for a hub linked to most
items. Each item therefore stores its hubs in a bitset (an array of 64-bit words), and shared hubs
are counted with a bitwise AND. A top pair either shares a non-hub member and is found by the
self-join, or ranks among the item's top pairs by hubs alone; see ``hub_candidate_pairs``.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
)

from viewmart.operators.ranking import top_per_group
from viewmart.operators.skew import salt, skew_join, repartition_across_cores
from viewmart.sources.scratch import materialize


def top_cooccurring_items(links: DataFrame, limit: int, tile: int = 128) -> DataFrame:
    """Return each item's top ``limit`` items by shared members; ties go to the smaller item.

    ``links`` has ``item`` and ``member``; duplicates and nulls are ignored. Returns ``item``,
    ``place``, ``other``, ``shared`` and ``overlap`` (Jaccard similarity of the member sets).

    A member is a hub if its degree exceeds both ``tile`` and sqrt(n) / 8 for n links, which limits
    the number of hubs to 8 * sqrt(n). Non-hub members go through a tiled (salted) self-join.
    """
    links = materialize(
        links.select("item", "member").dropna().distinct(), "companion-links"
    )
    degrees = links.groupBy("member").agg(count("*").alias("degree"))
    multi_tile_members = degrees.withColumn("tiles", ceil(col("degree") / tile)).filter(
        "tiles > 1"
    )
    hubs = multi_tile_members.filter(col("degree") > math.isqrt(links.count()) // 8)
    non_hub_links = skew_join(links, hubs, "member", "left_anti")
    non_hub_links = non_hub_links.join(multi_tile_members, "member", "left").fillna(
        1, "tiles"
    )

    if hub_count := hubs.count():
        memberships = hub_memberships(links, hubs, hub_count)
        hub_bitsets = memberships.filter("class = hubs").select("item", "hubs")
        non_hub_links = skew_join(non_hub_links, hub_bitsets, "item", "left")
        non_hub_pairs = _count_non_hub_pairs(
            non_hub_links, _intersection_size("hubs", "other_hubs")
        )
        known = materialize(
            _merge_max_counts(non_hub_pairs, _seed_candidate_pairs(memberships, limit)),
            "known-pairs",
        )
        pairs = _merge_max_counts(known, hub_candidate_pairs(memberships, known, limit))
    else:
        pairs = _count_non_hub_pairs(
            non_hub_links.withColumn("hubs", lit(None)), lit(0)
        )

    top_pairs = top_per_group(pairs, ["item"], [desc("shared"), "other"], limit)
    member_counts = links.groupBy("item").count()
    pairs_with_counts = top_pairs.join(member_counts.toDF("item", "members"), "item")
    return skew_join(
        pairs_with_counts, member_counts.toDF("other", "other_members"), "other"
    ).selectExpr(
        "item",
        "place",
        "other",
        "shared",
        "shared / (members + other_members - shared) AS overlap",
    )


def hub_memberships(links: DataFrame, hubs: DataFrame, hub_count: int) -> DataFrame:
    """Return one row per item and hub, with hubs indexed by ``bit`` in descending degree order.

    ``hubs`` is the bitset of all the item's hubs, ``class`` is its prefix up to and including
    ``bit``, and ``reach`` is the number of bits set in ``class``.
    """
    bit_index = row_number().over(Window.orderBy(desc("degree"), "member")) - 1
    hub_links = skew_join(links, hubs.withColumn("bit", bit_index), "member")
    hub_bitsets = (
        hub_links.groupBy("item", expr("int(bit div 64) AS word"))
        .agg(expr("bit_or(shiftleft(1L, bit)) AS bits"))
        .groupBy("item")
        .agg(expr("map_from_entries(collect_list((word, bits))) AS words"))
        .selectExpr(
            "item",
            f"transform(sequence(0, {hub_count // 64}), word -> ifnull(words[word], 0L)) AS hubs",
        )
    )
    prefix_mask = (
        "if(word < bit div 64, -1L, if(word = bit div 64, ~shiftleft(-2L, bit), 0L))"
    )
    memberships = hub_links.join(hub_bitsets, "item").selectExpr(
        "item",
        "bit",
        "tiles",
        "hubs",
        f"transform(hubs, (bits, word) -> bits & {prefix_mask}) AS class",
    )
    return materialize(
        memberships.withColumn("reach", _intersection_size("class", "class")),
        "hub-memberships",
    )


def _seed_candidate_pairs(memberships: DataFrame, limit: int) -> DataFrame:
    """Pair each item with the top items by hub count in each of its hubs, and count shared hubs."""
    by_hub_count = [_intersection_size("hubs", "hubs").desc(), "item"]
    top_items = top_per_group(memberships, ["bit"], by_hub_count, limit + 1)
    candidates = top_items.selectExpr("bit", "item AS other", "hubs AS other_hubs")
    return _with_shared_hubs(skew_join(memberships, candidates, "bit"))


def hub_offers(
    memberships: DataFrame, known: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the memberships that can still yield a top pair, and the candidates for each class.

    A pair is searched for under its lowest-degree shared hub, where only that hub and those with
    lower bit indexes matter. Items with the same bitset prefix form an equivalence class: it is
    probed once, and only its ``limit + 1`` smallest items can be candidates. An item's
    ``limit``-th highest count in ``known`` is a lower bound, used to prune classes with fewer hubs
    on both sides of the join.
    """
    cutoff_pairs = top_per_group(known, ["item"], [desc("shared")], limit).filter(
        col("place") == limit
    )
    lower_bounds = cutoff_pairs.selectExpr("item", "shared AS floor")
    eligible_memberships = (
        memberships.join(lower_bounds, "item", "left")
        .fillna(1, "floor")
        .filter("reach >= floor")
    )
    probes = eligible_memberships.groupBy("bit", "tiles", "class").agg(
        F.min("floor").alias("floor")
    )
    representatives = top_per_group(
        memberships, ["class"], ["item"], limit + 1
    ).selectExpr("bit", "tiles", "reach", "item AS other", "hubs AS other_hubs")
    representatives_with_bounds = skew_join(
        representatives, probes.select("bit", "floor").distinct(), "bit"
    )
    candidates = _tiled_join(
        probes,
        representatives_with_bounds.filter("reach >= floor"),
        ["bit", "floor"],
        "class",
    )
    return eligible_memberships, candidates


def hub_candidate_pairs(
    memberships: DataFrame, known: DataFrame, limit: int
) -> DataFrame:
    """Return candidates that, together with ``known``, cover each item's top pairs by hubs."""
    eligible_memberships, candidates = hub_offers(memberships, known, limit)
    by_shared_hubs = [_intersection_size("class", "other_hubs").desc(), "other"]
    ranked_candidates = top_per_group(candidates, ["class"], by_shared_hubs, limit + 1)
    top_candidates = ranked_candidates.select("class", "other", "other_hubs")
    return _with_shared_hubs(skew_join(eligible_memberships, top_candidates, "class"))


def _count_non_hub_pairs(links: DataFrame, shared_hubs: Column) -> DataFrame:
    """Count all shared members for pairs that share a non-hub member, then mirror each pair."""
    other_links = links.selectExpr(
        "member", "tiles", "item AS other", "hubs AS other_hubs"
    )
    pair_counts = (
        _tiled_join(links, other_links, ["member"], cut_by="item")
        .filter("item < other")
        .groupBy("item", "other")
        .agg((count("*") + coalesce(F.max(shared_hubs), lit(0))).alias("shared"))
    )
    return pair_counts.selectExpr(
        "stack(2, item, other, other, item) AS (item, other)", "shared"
    )


def _with_shared_hubs(pairs: DataFrame) -> DataFrame:
    shared_count = _intersection_size("hubs", "other_hubs").alias("shared")
    return pairs.filter("item <> other").select("item", "other", shared_count)


def _merge_max_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Deduplicate pairs by max count. Hub-only counts are low only where a full count exists."""
    return (
        left.unionByName(right)
        .groupBy("item", "other")
        .agg(F.max("shared").alias("shared"))
    )


def _intersection_size(left_col: str, right_col: str) -> Column:
    bit_counts = (
        f"zip_with({left_col}, {right_col}, (ours, theirs) -> bit_count(ours & theirs))"
    )
    return expr(f"aggregate({bit_counts}, 0L, (total, more) -> total + more)")


def _tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], cut_by: str
) -> DataFrame:
    """Salt each key's left rows into ``tiles`` buckets and join to the replicated right rows."""
    salted_df = left.withColumn("tile", salt(cut_by, count=col("tiles")))
    replicated_df = right.withColumn(
        "tile", expr("explode(sequence(0L, tiles - 1L))")
    ).drop("tiles")
    return repartition_across_cores(salted_df, *keys, "tile").join(
        replicated_df.hint("merge"), [*keys, "tile"]
    )
