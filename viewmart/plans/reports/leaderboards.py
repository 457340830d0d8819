"""Broadcaster and game leaderboards.

Results are grouped by name, so IDs that share a name are merged. Null view totals rank first,
matching the null ordering used to select a stream's best snapshot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, lit

from viewmart.operators.ranking import top_overall
from viewmart.plans.reports.measures import join_time_dimension, get_measures
from viewmart.schemas import BROADCASTERS, GAMES, STREAMS, TIME, Table
from viewmart.sources.tables import Source, read_pruned_table, read_table, read_tables

_MONTH_COLUMNS = ("year", "month")


def top_broadcasters(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the top (broadcaster, month) pairs by total views."""
    totals = _aggregate_totals(
        spark, source, BROADCASTERS, "broadcaster_name", _MONTH_COLUMNS
    ).drop("streams")
    return top_overall(
        totals, [desc_nulls_first("views"), "broadcaster_name", *_MONTH_COLUMNS], limit
    )


def top_games(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the top (game, month) pairs by stream count."""
    totals = _aggregate_totals(spark, source, GAMES, "game_title", _MONTH_COLUMNS).drop(
        "views"
    )
    return top_overall(totals, [desc("streams"), "game_title", *_MONTH_COLUMNS], limit)


def top_broadcasters_in_month(
    spark: SparkSession,
    source: Source,
    year: int = 2020,
    month: int = 12,
    limit: int = 10,
) -> DataFrame:
    """Return the most viewed broadcasters in the given month."""
    totals = _aggregate_totals(
        spark, source, BROADCASTERS, "broadcaster_name", year=year, month=month
    )
    ranked = top_overall(totals, [desc_nulls_first("views"), "broadcaster_name"], limit)
    return ranked.select("place", "broadcaster_name", "views", "streams")


def top_games_on_day(
    spark: SparkSession,
    source: Source,
    year: int = 2020,
    month: int = 12,
    day: int = 26,
    limit: int = 10,
) -> DataFrame:
    """Return the most streamed games on the given day, with their total views."""
    totals = _aggregate_totals(
        spark, source, GAMES, "game_title", year=year, month=month, day=day
    )
    return top_overall(totals, [desc("streams"), "game_title"], limit)


def _aggregate_totals(
    spark: SparkSession,
    source: Source,
    dimension: Table,
    name_col: str,
    period_cols: tuple[str, ...] = (),
    **time_filters: int,
) -> DataFrame:
    """Aggregate streams and views by name and period, filtered on the given calendar fields."""
    dimension_df, time = read_tables(spark, source, dimension, TIME)
    for field, value in time_filters.items():
        time = time.filter(col(field) == value)
    streams = (
        _read_streams_in_range(spark, source, time)
        if time_filters
        else read_table(spark, source, STREAMS)
    )
    (key,) = dimension.key
    totals_by_id = (
        join_time_dimension(streams, time)
        .groupBy(key, *period_cols)
        .agg(*get_measures("streams", "total_views"))
    )
    by_name = totals_by_id.join(dimension_df, key).groupBy(name_col, *period_cols)
    return by_name.agg(
        F.sum("streams").alias("streams"), F.sum("total_views").alias("views")
    )


def _read_streams_in_range(
    spark: SparkSession, source: Source, time: DataFrame
) -> DataFrame:
    """Read the streams between the minimum and maximum ``time_id`` in ``time``, inclusive.

    The bounds are collected first because Parquet row group pruning requires literal predicates.
    """
    bounds = time.selectExpr("string(min(time_id))", "string(max(time_id))").first()
    in_range = col("time_id").between(
        *(lit(bound).cast("timestamp_ntz") for bound in bounds)
    )
    return read_pruned_table(spark, source, STREAMS, time).filter(in_range)
