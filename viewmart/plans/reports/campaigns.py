"""Game selection for marketing campaigns, based on broadcaster reach."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators.cooccurrence import top_cooccurring_items
from viewmart.operators.cover import greedy_cover
from viewmart.schemas import STREAMS
from viewmart.sources.tables import Source, read_table


def games_sharing_broadcasters(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """For each game, return the games that share the most broadcasters with it."""
    cooccurrences = top_cooccurring_items(
        _read_game_broadcaster_links(spark, source), limit
    )
    return cooccurrences.toDF(
        "game_id", "place", "other_game_id", "shared_broadcasters", "overlap"
    )


def campaign_game_cover(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Greedily select games, each covering the most broadcasters not yet covered."""
    selected_games = greedy_cover(_read_game_broadcaster_links(spark, source), limit)
    return selected_games.toDF("pick_no", "game_id", "broadcasters", "added", "reached")


def _read_game_broadcaster_links(spark: SparkSession, source: Source) -> DataFrame:
    streams = read_table(spark, source, STREAMS)
    return streams.selectExpr("game_id AS item", "broadcaster_id AS member")
