"""Game performance reports: trends, launch curves, peak audiences and top broadcasters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    percentile_approx,
)

from viewmart.functions.dates import month_index
from viewmart.functions.snapshots import POLL_INTERVAL_MINUTES, has_title
from viewmart.operators.ranking import first_per_key, top_per_group, top_with_total
from viewmart.operators.skew import skew_join
from viewmart.plans.loading.streams import games_by_title, with_aliases
from viewmart.plans.reports.measures import join_time_dimension, get_measures
from viewmart.plans.titles.searches import get_resolved_titles, get_latest_responses
from viewmart.schemas import (
    BROADCASTERS,
    GAMES,
    SEARCHES,
    SNAPSHOTS,
    STAGING,
    STREAMS,
    TIME,
)
from viewmart.sources.tables import Source, read_table, read_tables

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def trending_games(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the games with the largest month-over-month gain in views for each month.

    A month is excluded if the previous calendar month has no streams to use as a baseline.
    """
    streams, games, time = read_tables(spark, source, STREAMS, GAMES, TIME)
    prev_month_window = (
        Window.partitionBy("game_id").orderBy("month_no").rangeBetween(-1, -1)
    )
    monthly = (
        join_time_dimension(streams, time)
        .groupBy("game_id", "year", "month")
        .agg(*get_measures("views"))
        .join(games, "game_id")
        .withColumn("month_no", month_index())
        .withColumn(
            "previous_views", coalesce(F.sum("views").over(prev_month_window), lit(0))
        )
        .withColumn("gain", expr("views - previous_views"))
    )
    # Rank before filtering on gain, so every month with streams is available as a baseline.
    ranked = top_per_group(monthly, ["month_no"], [desc("gain"), "game_id"], limit)
    months_with_baseline = ranked.selectExpr("month_no + 1 AS month_no")
    metric_cols = ("views", "previous_views", "gain")
    return (
        ranked.filter("gain > 0")
        .join(months_with_baseline, "month_no", "left_semi")
        .select("year", "month", "place", "game_id", "game_title", *metric_cols)
    )


def top_broadcasters_per_game(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return each game's top broadcasters by views, with their share of its total views."""
    streams, games, broadcasters = read_tables(
        spark, source, STREAMS, GAMES, BROADCASTERS
    )
    broadcaster_attrs = broadcasters.select(
        "broadcaster_id", "broadcaster_name", "partner_status"
    )
    totals = streams.groupBy("game_id", "broadcaster_id").agg(
        *get_measures("streams", "views")
    )
    enriched = totals.join(broadcaster_attrs, "broadcaster_id")
    ranked = top_with_total(enriched, "game_id", "broadcaster_id", "views", limit)
    return ranked.join(games, "game_id").selectExpr(
        "game_id",
        "place",
        "game_title",
        *broadcaster_attrs.columns,
        "streams",
        "views",
        "try_divide(views, total) AS view_share",
    )


def game_launch_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each game's audience by weeks since release. Week -1 is the week before release."""
    streams, games = read_tables(spark, source, STREAMS, GAMES)
    dated_games = games.filter("release_date IS NOT NULL")
    week = expr(
        "int(floor(datediff(date(time_id), release_date) / 7)) AS weeks_since_release"
    )
    cumulative_window = Window.partitionBy("game_id").orderBy("weeks_since_release")
    return (
        skew_join(streams.filter("time_id IS NOT NULL"), dated_games, "game_id")
        .groupBy("game_id", week)
        .agg(*get_measures("streams", "broadcasters", "views"))
        .withColumn("cumulative_views", F.sum("views").over(cumulative_window))
    )


def aggregate_poll_audiences(snapshots: DataFrame) -> DataFrame:
    """Aggregate ``viewers`` and ``live_streams`` per title and poll.

    Duplicate snapshots of a stream count once, using the maximum view count.
    """
    return (
        snapshots.filter(has_title())
        .filter(
            "stream_id IS NOT NULL AND views IS NOT NULL AND captured_at IS NOT NULL"
        )
        .groupBy("game_title", "captured_at", "stream_id")
        .agg(F.max("views").alias("views"))
        .groupBy("game_title", "captured_at")
        .agg(F.sum("views").alias("viewers"), count("*").alias("live_streams"))
        .withColumn("seen_date", col("captured_at").cast("date"))
    )


def game_peak_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Return each title's daily peak of concurrent viewers and when it was first reached."""
    polls = aggregate_poll_audiences(read_table(spark, source, SNAPSHOTS))
    peaks = first_per_key(
        polls, ["game_title", "seen_date"], [desc("viewers"), "captured_at"]
    )
    return peaks.selectExpr(
        "game_title",
        "seen_date",
        "viewers AS peak_views",
        "captured_at AS peak_at",
        "live_streams",
    )


def game_watch_time(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate hours broadcast and watched per game and day, counting each poll as one interval.

    Uses snapshots because the fact table stores only peak views and ignores stream duration.
    Both stored titles and aliases resolved by search count towards a game. Streams with null views
    still add to hours broadcast. ``game_title`` is null for games not yet in the dimension.
    """
    snapshots, games, searches = read_tables(spark, source, SNAPSHOTS, GAMES, SEARCHES)
    games_with_aliases = with_aliases(
        games, get_resolved_titles(snapshots, get_latest_responses(searches))
    )
    valid_snapshots = snapshots.filter(
        "stream_id IS NOT NULL AND captured_at IS NOT NULL"
    )
    hours_per_poll = POLL_INTERVAL_MINUTES / 60
    return (
        skew_join(valid_snapshots, games_by_title(games_with_aliases), "game_title")
        .groupBy("game_id", "captured_at", "stream_id")
        .agg(F.max("views").alias("views"))
        .groupBy("game_id", col("captured_at").cast("date").alias("seen_date"))
        .agg(
            (count("*") * hours_per_poll).alias("hours_broadcast"),
            (F.sum("views") * hours_per_poll).alias("hours_watched"),
        )
        .join(games, "game_id", "left")
        .select(
            "game_id", "seen_date", "game_title", "hours_broadcast", "hours_watched"
        )
    )


def approx_view_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate p50, p90 and p99 views per title, which are more outlier-robust than a mean."""
    quantiles = percentile_approx("views", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        read_table(spark, source, STAGING)
        .filter(has_title() & isnotnull("views"))
        .groupBy("game_title")
        .agg(count("*").alias("snapshots"), quantiles.alias("q"))
        .selectExpr(
            "game_title", "snapshots", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )
