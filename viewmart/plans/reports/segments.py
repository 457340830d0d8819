"""Audience reports segmented by game attributes, language and time of week, and video quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, struct, year

from viewmart.operators.ordered import with_rank_positions
from viewmart.operators.skew import skew_join
from viewmart.plans.reports.measures import (
    final_audience_aggs,
    join_time_dimension,
    get_measures,
    partial_audience_aggs,
)
from viewmart.plans.titles.catalog import get_current_entries
from viewmart.schemas import BROADCASTERS, CATALOG, GAMES, STREAMS, TIME
from viewmart.sources.scratch import materialize
from viewmart.sources.tables import Source, read_tables


def views_by_release_and_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate streams and views by game release year and rating, rounded down to an integer."""
    streams, games = read_tables(spark, source, STREAMS, GAMES)
    release_year = year("release_date").alias("release_year")
    rating_band = floor("rating").cast("int").alias("rating_band")
    return (
        streams.groupBy("game_id")
        .agg(*partial_audience_aggs())
        .join(games, "game_id")
        .groupBy(release_year, rating_band)
        .agg(count("*").alias("games"), *final_audience_aggs())
    )


def views_by_genre_month(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate streams and views by genre and month.

    A stream counts in full toward each of its game's genres.
    """
    streams, catalog, time = read_tables(spark, source, STREAMS, CATALOG, TIME)
    genres = get_current_entries(catalog).selectExpr(
        "game_id", "explode_outer(array_distinct(array_compact(genres))) AS genre"
    )
    grouped = join_time_dimension(streams, time).groupBy(
        "game_id", "broadcaster_id", "year", "month"
    )
    return (
        skew_join(grouped.agg(*partial_audience_aggs()), genres, "game_id")
        .groupBy("genre", "year", "month")
        .agg(*final_audience_aggs(), *get_measures("games", "broadcasters"))
        .select(
            "genre", "year", "month", "streams", "games", "broadcasters", "total_views"
        )
    )


def views_by_publisher(spark: SparkSession, source: Source) -> DataFrame:
    """Return each publisher's catalog size, streamed game count, audience totals and top game."""
    streams, catalog = read_tables(spark, source, STREAMS, CATALOG)
    game_totals = streams.groupBy("game_id").agg(*get_measures("streams", "views"))
    return (
        get_current_entries(catalog)
        .join(game_totals, "game_id", "left")
        .selectExpr(
            "*", "explode(array_distinct(array_compact(publishers))) AS publisher"
        )
        .groupBy("publisher")
        .agg(
            count("*").alias("catalog_games"),
            count("streams").alias("streamed_games"),
            expr("coalesce(sum(streams), 0) AS streams"),
            expr("coalesce(sum(views), 0) AS total_views"),
            expr(
                "min_by(game_id, (-views, game_id)) FILTER (WHERE streams > 0) AS top_game_id"
            ),
        )
    )


def audience_by_weekday_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate audience metrics by broadcaster language and stream start weekday and hour."""
    streams, broadcasters, time = read_tables(
        spark, source, STREAMS, BROADCASTERS, TIME
    )
    return (
        join_time_dimension(streams.join(broadcasters, "broadcaster_id"), time)
        .groupBy("broadcaster_language", "weekday", "hour")
        .agg(*get_measures("streams", "broadcasters", "total_views", "avg_views"))
    )


def video_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate bitrate, delay and audience metrics by resolution and partner status.

    The groups are few and very large, so the exact median is computed from a bitrate histogram.
    """
    streams, broadcasters = read_tables(spark, source, STREAMS, BROADCASTERS)
    histogram = (
        streams.join(broadcasters, "broadcaster_id")
        .groupBy(
            "source_resolution",
            "partner_status",
            col("playback_bitrate").alias("bitrate"),
        )
        .agg(
            count("*").alias("occurrences"),
            expr("count_if(delay_setting > 0) AS delayed"),
            expr("sum(double(views)) AS views"),
            count("views").alias("counted"),
        )
    )
    # A struct join key makes the join null-safe for both resolution and partner status.
    segment = struct("source_resolution", "partner_status")
    histogram = materialize(histogram, "bitrates").withColumn("segment", segment)

    medians = (
        with_rank_positions(
            histogram.filter("bitrate IS NOT NULL"), ["segment"], "bitrate"
        )
        .filter("group_size BETWEEN 2 * below AND 2 * (below + occurrences)")
        .groupBy("segment")
        .agg(avg("bitrate").alias("median_bitrate"))
    )
    bitrate_count_sql = "sum(occurrences) FILTER (WHERE bitrate IS NOT NULL)"
    metrics = histogram.groupBy("segment").agg(
        F.sum("occurrences").alias("streams"),
        F.sum("delayed").alias("delayed_streams"),
        expr(
            f"sum(double(bitrate) * occurrences) / {bitrate_count_sql} AS avg_bitrate"
        ),
        expr("try_divide(sum(views), sum(counted)) AS avg_views"),
    )
    return metrics.join(medians, "segment", "left").select(
        "segment.*",
        "streams",
        "delayed_streams",
        "avg_bitrate",
        "median_bitrate",
        "avg_views",
    )
