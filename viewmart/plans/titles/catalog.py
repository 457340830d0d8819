"""Match titles against the game catalog in bulk, without per-title requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from viewmart.functions.text import search_key
from viewmart.operators.edit_distance import nearest_entries
from viewmart.operators.ranking import first_per_key
from viewmart.operators.similarity import similar_pairs
from viewmart.operators.skew import skew_join
from viewmart.plans.titles.searches import aggregate_staged_titles
from viewmart.schemas import CATALOG, STAGING
from viewmart.session import run_concurrently
from viewmart.sources.scratch import materialize
from viewmart.sources.tables import Source, read_tables


def get_current_entries(catalog: DataFrame) -> DataFrame:
    """Return each game's latest catalog entry by ``updated_at``, even if delivered out of order."""
    newest_first = [desc("updated_at"), desc("entry_id")]
    return first_per_key(
        catalog.filter("game_id IS NOT NULL"), ["game_id"], newest_first
    )


def get_named_games(catalog: DataFrame) -> DataFrame:
    """Return the games eligible for matching: those whose current entry has a non-null name."""
    return (
        get_current_entries(catalog)
        .filter("game_name IS NOT NULL")
        .select("game_id", "game_name")
    )


def prepare_match_inputs(snapshots: DataFrame, catalog: DataFrame) -> list[DataFrame]:
    """Return titles and games with a ``search_key``, materialized because matching reuses them."""
    games = get_named_games(catalog).withColumn("search_key", search_key("game_name"))
    return run_concurrently(
        snapshots.sparkSession,
        lambda: materialize(aggregate_staged_titles(snapshots), "titles"),
        lambda: materialize(games, "game-names"),
    )


def match_nearest_games(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each title to the game with the nearest search key within edit distance 2.

    Unmatched titles are kept with nulls in the match columns.
    """
    titles, games = prepare_match_inputs(snapshots, catalog)
    nearest = nearest_entries(
        titles.selectExpr("search_key AS query"),
        games.selectExpr("search_key AS entry", "game_id AS id"),
    ).toDF("search_key", "game_id", "distance")
    nearest_games = skew_join(nearest, games.select("game_id", "game_name"), "game_id")
    matched = skew_join(titles, nearest_games, "search_key", "left")
    return matched.select("game_title", "game_id", "game_name", "distance")


def fuzzy_title_match(spark: SparkSession, source: Source) -> DataFrame:
    """Return each staged title with the nearest catalog game within edit distance 2, if any."""
    return match_nearest_games(*read_tables(spark, source, STAGING, CATALOG))


def similar_title_candidates(
    spark: SparkSession, source: Source, threshold: float = 0.6
) -> DataFrame:
    """Pair staged titles with catalog games by the trigram similarity of their search keys."""
    titles, games = prepare_match_inputs(*read_tables(spark, source, STAGING, CATALOG))
    title_keys, game_keys = (
        df.selectExpr("search_key AS text") for df in (titles, games)
    )
    return (
        similar_pairs(title_keys, game_keys, threshold)
        .join(titles.selectExpr("search_key AS left_text", "game_title"), "left_text")
        .join(games.selectExpr("search_key AS right_text", "game_id"), "right_text")
        .select("game_title", "game_id", "similarity")
    )
