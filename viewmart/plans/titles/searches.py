"""Resolve titles to games with a single join against stored search service responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc, expr, isnull, when

from viewmart.functions.evaluation import evaluate_once
from viewmart.functions.responses import (
    parse_first_result,
    parse_body,
    extract_valid_game,
)
from viewmart.functions.snapshots import has_title
from viewmart.functions.text import search_key
from viewmart.operators.ranking import first_per_key
from viewmart.operators.skew import with_shuffle_hint, skew_join
from viewmart.schemas import SEARCHES, STAGING
from viewmart.sources.scratch import materialize
from viewmart.sources.tables import (
    Source,
    read_table,
    read_tables,
    get_target_warehouse,
)

BRIDGE_TABLE = "title_bridge"


def aggregate_staged_titles(snapshots: DataFrame, *measures: Column) -> DataFrame:
    """Return each known title with its ``search_key``, ``snapshots`` count and extra measures."""
    grouped = snapshots.filter(has_title()).groupBy("game_title")
    titles = grouped.agg(count("*").alias("snapshots"), *measures)
    return titles.withColumn("search_key", evaluate_once(search_key("game_title")))


def parse_first_hits(searches: DataFrame) -> DataFrame:
    """Parse each response into an ``outcome`` and, for hits, the game in its first result."""
    succeeded = expr("status_code <=> 200")
    body = col("body")
    outcome = (
        when(~succeeded, "http_error")
        .when(isnull("parsed"), "bad_body")
        .when(isnull("game"), "no_hit")
        .otherwise("hit")
    )
    return (
        searches.withColumn("parsed", evaluate_once(when(succeeded, parse_body(body))))
        .withColumn(
            "result",
            evaluate_once(when(expr("parsed.count > 0"), parse_first_result(body))),
        )
        .withColumn("game", extract_valid_game(col("result")))
        .select("search_id", "search_key", outcome.alias("outcome"), "game.*")
    )


def get_latest_responses(searches: DataFrame) -> DataFrame:
    """Parse the latest response per search key. Failures never fall back to an older response."""
    return parse_first_hits(
        first_per_key(searches, ["search_key"], [desc("search_id")])
    )


def get_resolved_titles(
    snapshots: DataFrame, search_results: DataFrame, *measures: Column
) -> DataFrame:
    """Aggregate the staged titles and join them to their search results."""
    return join_search_results(
        aggregate_staged_titles(snapshots, *measures), search_results
    )


def join_search_results(titles: DataFrame, search_results: DataFrame) -> DataFrame:
    """Left join titles to their search results, adding a ``reason`` for unmatched titles."""
    reason = (
        when(isnull("outcome"), "not_searched")
        .when(col("outcome") == "http_error", "request_failed")
        .when(col("outcome") != "hit", "no_hit")
    )
    joined = skew_join(titles, with_shuffle_hint(search_results), "search_key", "left")
    return joined.withColumn("reason", reason)


def select_canonical_titles(resolved_titles: DataFrame) -> DataFrame:
    """Select each game's title with the most snapshots, breaking ties by title descending."""
    order = [desc("snapshots"), desc("game_title")]
    return first_per_key(resolved_titles.filter("outcome = 'hit'"), ["game_id"], order)


def title_bridge(snapshots: DataFrame, search_results: DataFrame) -> DataFrame:
    """Map each matched title to its game; ``is_main`` flags the title used in the dimension."""
    hits = materialize(
        get_resolved_titles(snapshots, search_results).filter("outcome = 'hit'"),
        "title-hits",
    )
    canonical_titles = select_canonical_titles(hits).selectExpr(
        "game_title", "true AS is_main"
    )
    return hits.join(canonical_titles, "game_title", "left").selectExpr(
        "game_title", "game_id", "game_slug", "snapshots", "is_main IS TRUE AS is_main"
    )


def title_search_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct staged titles with their search key and the number of titles sharing it."""
    titles = materialize(
        aggregate_staged_titles(read_table(spark, source, STAGING)), "titles"
    )
    spelling_counts = titles.groupBy("search_key").agg(count("*").alias("spellings"))
    titles_with_counts = skew_join(titles, spelling_counts, "search_key")
    return titles_with_counts.select(
        "game_title", "search_key", "snapshots", "spellings"
    )


def search_first_hit(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every stored response into its first hit, or the reason it has none."""
    return parse_first_hits(read_table(spark, source, SEARCHES))


def game_title_bridge(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the bridge table that maps staged titles to games, preserving aliases."""
    snapshots, searches = read_tables(spark, source, STAGING, SEARCHES)
    bridge = title_bridge(snapshots, get_latest_responses(searches))
    return get_target_warehouse(spark, target).publish_table(BRIDGE_TABLE, bridge)


def unmatched_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Return staged titles skipped by enrichment, with a reason and snapshot and stream counts."""
    snapshots, searches = read_tables(spark, source, STAGING, SEARCHES)
    stream_count = count_distinct("stream_id").alias("streams")
    resolved_titles = get_resolved_titles(
        snapshots, get_latest_responses(searches), stream_count
    )
    unmatched = resolved_titles.filter("reason IS NOT NULL")
    return unmatched.select(
        "game_title", "search_key", "reason", "snapshots", "streams"
    )
