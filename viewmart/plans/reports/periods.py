"""Views and followers by game or broadcaster, across all time grains.

Each stream contributes to six grains. Rows are pre-aggregated by calendar hour and shuffled before
being exploded by grain, so even a skewed game or broadcaster key sends only one row per hour to its
task. The partition count scales with the fact table, which keeps per-task memory bounded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, isnotnull

from viewmart.functions.dates import PERIOD_EXPRESSIONS, explode_periods
from viewmart.operators.ordered import with_rank_positions
from viewmart.operators.skew import repartition_for_aggregation
from viewmart.plans.reports.measures import (
    final_audience_aggs,
    join_time_dimension,
    partial_audience_aggs,
)
from viewmart.schemas import BROADCASTERS, CALENDAR_FIELDS, GAMES, STREAMS, TIME, Table
from viewmart.sources.scratch import materialize
from viewmart.sources.tables import Source, read_tables


def views_by_game_period(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total and mean views per game by year, month, week, day, hour and weekday."""
    return _views_by_period(spark, source, GAMES, "game_title")


def views_by_broadcaster_period(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total and mean views per broadcaster by year, month, week, day, hour and weekday."""
    return _views_by_period(spark, source, BROADCASTERS, "broadcaster_name")


def followers_by_game_period(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total and mean broadcaster followers per game and period.

    Follower count is a broadcaster attribute, so broadcasters are deduplicated per game and period.
    """
    streams, broadcasters, time = read_tables(
        spark, source, STREAMS, BROADCASTERS, TIME
    )
    key_cols = ("game_id", "broadcaster_id")
    hourly = join_time_dimension(streams.filter("game_id IS NOT NULL"), time).select(
        *key_cols, *CALENDAR_FIELDS
    )
    with_followers = hourly.distinct().join(broadcasters, "broadcaster_id")
    return (
        repartition_for_aggregation(
            with_followers, streams.count() * len(PERIOD_EXPRESSIONS), *key_cols
        )
        .select(*key_cols, "broadcaster_followers", explode_periods())
        .distinct()
        .groupBy("game_id", "grain", "period")
        .agg(
            count("*").alias("broadcasters"),
            F.sum("broadcaster_followers").alias("total_followers"),
            avg("broadcaster_followers").alias("avg_followers"),
        )
    )


def followers_by_broadcaster_month(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each month's active broadcasters by followers, with their share of the monthly total.

    Ranks are derived from a histogram of follower counts to avoid sorting a month in a single task.
    """
    streams, broadcasters, time = read_tables(
        spark, source, STREAMS, BROADCASTERS, TIME
    )
    month_cols = ["year", "month"]
    followers_col = "broadcaster_followers"
    active = (
        join_time_dimension(streams, time)
        .select(*month_cols, "broadcaster_id")
        .distinct()
    )
    active = active.join(
        broadcasters.select("broadcaster_id", followers_col), "broadcaster_id"
    )
    active = materialize(active, "active-broadcasters")

    by_followers = active.filter(isnotnull(followers_col)).groupBy(
        *month_cols, followers_col
    )
    positions = with_rank_positions(
        by_followers.agg(count("*").alias("occurrences")), month_cols, followers_col
    )
    # Safe to broadcast: one row per calendar month, regardless of data volume.
    totals = broadcast(
        active.groupBy(*month_cols).agg(F.sum(followers_col).alias("month_followers"))
    )
    return (
        active.join(positions, [*month_cols, followers_col], "left")
        .join(totals, month_cols)
        .selectExpr(
            *month_cols,
            "broadcaster_id",
            followers_col,
            "group_size - below - occurrences + 1 AS place",
            f"try_divide({followers_col}, month_followers) AS follower_share",
        )
    )


def _views_by_period(
    spark: SparkSession, source: Source, dimension: Table, name_col: str
) -> DataFrame:
    streams, dimension_df, time = read_tables(spark, source, STREAMS, dimension, TIME)
    (key,) = dimension.key
    hourly = (
        join_time_dimension(streams, time)
        .groupBy(key, *CALENDAR_FIELDS)
        .agg(*partial_audience_aggs())
    )
    return (
        repartition_for_aggregation(
            hourly, streams.count() * len(PERIOD_EXPRESSIONS), key
        )
        .select("*", explode_periods())
        .groupBy(key, "grain", "period")
        .agg(*final_audience_aggs())
        .join(dimension_df, key)
        .select(key, "grain", "period", name_col, "streams", "total_views", "avg_views")
    )
