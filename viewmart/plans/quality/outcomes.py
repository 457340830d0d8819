"""Dry-run checks that report how a load would affect each stream or game, including drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc, expr

from viewmart.functions.snapshots import is_complete
from viewmart.operators.ranking import first_per_key
from viewmart.operators.skew import skew_join
from viewmart.plans.loading.games import (
    GAME_UPDATE_COLUMNS,
    catalog_games,
    validate_catalog_entries,
)
from viewmart.plans.loading.streams import (
    best_snapshot_order,
    best_snapshots,
    games_by_title,
)
from viewmart.plans.titles.searches import get_latest_responses, title_bridge
from viewmart.schemas import CATALOG, GAMES, SEARCHES, STAGING, STREAMS
from viewmart.sources.tables import Source, read_tables


def stream_load_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether a load would insert, update, leave unchanged or drop each staged stream."""
    snapshots, games, streams = read_tables(spark, source, STAGING, GAMES, STREAMS)
    flagged = snapshots.filter("stream_id IS NOT NULL").withColumn(
        "is_complete", is_complete()
    )
    deduplicated = first_per_key(
        flagged, ["stream_id"], [desc("is_complete"), *best_snapshot_order()]
    )
    existing = streams.selectExpr(
        "stream_id", "views AS stored_views", "true AS is_stored"
    )
    joined = deduplicated.join(existing, "stream_id", "left")
    outcome_expr = """CASE
        WHEN NOT is_complete THEN 'incomplete'
        WHEN game_id IS NULL THEN 'no_game'
        WHEN is_stored IS NULL THEN 'inserted'
        WHEN views <=> stored_views THEN 'unchanged'
        ELSE 'updated'
    END"""
    return skew_join(joined, games_by_title(games), "game_title", "left").selectExpr(
        "stream_id",
        f"{outcome_expr} AS outcome",
        "stored_views",
        "if(is_complete, views, NULL) AS staged_views",
    )


def streams_lost_to_aliases(spark: SparkSession, source: Source) -> DataFrame:
    """Count the streams per game that an initial load drops because they use a title alias.

    The games dimension stores only one title per game.
    """
    snapshots, searches = read_tables(spark, source, STAGING, SEARCHES)
    by_title = best_snapshots(snapshots).groupBy("game_title")
    title_totals = by_title.agg(
        count("*").alias("streams"), F.sum("views").alias("views")
    )
    return (
        title_bridge(snapshots, get_latest_responses(searches))
        .join(title_totals, "game_title", "left")
        .groupBy("game_id")
        .agg(
            expr("max(game_title) FILTER (WHERE is_main) AS main_title"),
            expr("coalesce(sum(streams) FILTER (WHERE is_main), 0) AS kept_streams"),
            expr("sum(streams) FILTER (WHERE NOT is_main) AS lost_streams"),
            expr("count(streams) FILTER (WHERE NOT is_main) AS lost_titles"),
            expr("sum(views) FILTER (WHERE NOT is_main) AS lost_views"),
        )
        .filter("lost_titles > 0")
    )


def catalog_refresh_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the existing games that a catalog refresh would update, with the changed columns.

    Review this before refreshing: a renamed game no longer matches streams that use its old title.
    """
    games, catalog = read_tables(spark, source, GAMES, CATALOG)
    diff_exprs = (
        expr(f"if(old.{name} <=> new.{name}, NULL, '{name}')")
        for name in GAME_UPDATE_COLUMNS
    )
    return (
        games.alias("old")
        .join(catalog_games(validate_catalog_entries(catalog)).alias("new"), "game_id")
        .select(
            "game_id",
            col("old.game_title").alias("stored_title"),
            col("new.game_title").alias("catalog_title"),
            concat_ws(",", *diff_exprs).alias("changed_columns"),
        )
        .filter("changed_columns <> ''")
    )
