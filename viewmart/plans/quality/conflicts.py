"""Report name conflicts that the load resolves automatically but that need manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from viewmart.functions.snapshots import has_broadcaster
from viewmart.operators.skew import skew_join
from viewmart.schemas import BROADCASTERS, GAMES, SNAPSHOTS, STAGING
from viewmart.sources.scratch import materialize
from viewmart.sources.tables import Source, read_tables


def broadcaster_name_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the staged names of ids with multiple names or one differing from the stored name."""
    snapshots, broadcasters = read_tables(spark, source, SNAPSHOTS, BROADCASTERS)
    group_keys = ("broadcaster_id", "broadcaster_name")
    aggregations = {
        "snapshots": count("*"),
        "first_seen": F.min("captured_at"),
        "last_seen": F.max("captured_at"),
    }
    names = (
        snapshots.filter(has_broadcaster())
        .groupBy(*group_keys)
        .agg(*aggregations.values())
    )
    names = materialize(names.toDF(*group_keys, *aggregations), "broadcaster-names")

    stored_names = broadcasters.selectExpr(
        "broadcaster_id", "broadcaster_name AS stored_name"
    )
    name_counts = (
        names.groupBy("broadcaster_id")
        .count()
        .join(stored_names, "broadcaster_id", "left")
    )
    return (
        skew_join(names, name_counts, "broadcaster_id")
        .filter("count > 1 OR broadcaster_name <> stored_name")
        .select(*group_keys, "stored_name", *aggregations)
    )


def game_title_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return games sharing a title, flag the one the load selects, and count affected streams."""
    games, snapshots = read_tables(spark, source, GAMES, STAGING)
    aggregations = (count("*").alias("games"), F.min("game_id").alias("chosen_id"))
    duplicate_titles = materialize(
        games.groupBy("game_title").agg(*aggregations).filter("games > 1"), "shared"
    )
    stream_counts = (
        skew_join(snapshots, duplicate_titles, "game_title", "left_semi")
        .groupBy("game_title")
        .agg(count_distinct("stream_id").alias("streams"))
    )
    conflicts = duplicate_titles.join(stream_counts, "game_title", "left")
    return skew_join(games, conflicts, "game_title").selectExpr(
        "game_id",
        "game_title",
        "games",
        "game_id = chosen_id AS is_chosen",
        "coalesce(streams, 0) AS staged_streams",
    )
