"""Greedy maximum coverage: repeatedly select the item that covers the most uncovered members."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, expr, lit

from viewmart.sources.scratch import materialize


class Pick(NamedTuple):
    item: object
    added: int


def greedy_cover(links: DataFrame, limit: int, shortlist: int = 14) -> DataFrame:
    """Select up to ``limit`` items from ``item``-``member`` links; ties go to the smaller item.

    Columns: ``pick_no``, ``item``, ``members`` (the item's member count), ``added`` (marginal gain)
    and ``reached`` (cumulative coverage).

    One pass over the links usually yields several picks; see ``_select_next_picks``. At most
    ``2 ** shortlist`` counts are collected to the driver at a time.
    """
    links = materialize(
        links.select("item", "member").dropna().distinct(), "cover-links"
    )
    picks: list[Pick] = []
    while len(picks) < limit:
        covered_members = links.filter(
            col("item").isin([pick.item for pick in picks])
        ).select("member")
        next_picks = _select_next_picks(
            links.join(covered_members, "member", "left_anti"), shortlist
        )
        if not next_picks:
            break
        picks += next_picks[: limit - len(picks)]

    items = [pick.item for pick in picks]
    item_array = lit(items).cast(f"array<{dict(links.dtypes)['item']}>")
    return (
        links.filter(col("item").isin(items))
        .groupBy("item")
        .agg(F.count("*").alias("members"))
        .withColumn("pick_no", array_position(item_array, col("item")).cast("int"))
        .withColumn("gains", lit([pick.added for pick in picks]).cast("array<bigint>"))
        .selectExpr(
            "pick_no",
            "item",
            "members",
            "element_at(gains, pick_no) AS added",
            "aggregate(slice(gains, 1, pick_no), 0L, (total, gain) -> total + gain) AS reached",
        )
    )


def _select_next_picks(uncovered_links: DataFrame, shortlist: int) -> list[Pick]:
    """Return the next greedy picks, stopping when a non-shortlisted item could be better.

    Members are counted by the bitmask of shortlisted items that cover them, which determines all
    later marginal gains of those items. Gains never increase, so a shortlisted item that beats the
    initial gain of the best non-shortlisted item is guaranteed to be the next greedy pick.
    """
    member_counts = uncovered_links.groupBy("item").count()
    top_items = (
        member_counts.orderBy(desc("count"), "item").limit(shortlist + 1).collect()
    )
    if not top_items:
        return []
    items = sorted(row["item"] for row in top_items[:shortlist])
    cutoff_keys = [(-row["count"], row["item"]) for row in top_items[shortlist:]]

    counts_by_mask = dict(
        uncovered_links.filter(col("item").isin(items))
        .withColumn("bit", array_position(lit(items), col("item")).cast("int") - 1)
        .groupBy("member")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS reached_by"))
        .groupBy("reached_by")
        .count()
        .collect()
    )
    picks = []
    while counts_by_mask:
        gains = [
            sum(count for mask, count in counts_by_mask.items() if mask >> bit & 1)
            for bit in range(len(items))
        ]
        best_idx = gains.index(max(gains))
        if any(
            cutoff_key < (-gains[best_idx], items[best_idx])
            for cutoff_key in cutoff_keys
        ):
            break
        picks.append(Pick(items[best_idx], gains[best_idx]))
        counts_by_mask = {
            mask: count
            for mask, count in counts_by_mask.items()
            if not mask >> best_idx & 1
        }
    return picks
