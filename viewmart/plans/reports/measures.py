"""Measures and helpers shared by reports and marts.

Where possible, reports aggregate the fact table by ID before joining dimension attributes, so a
skewed game or broadcaster key is reduced to a few rows before the join. Both dimensions grow with
the data, so they are broadcast only when Spark determines that they are small enough.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

# Aggregates over fact rows. Null views are ignored, except that "views" treats them as 0.
_MEASURES = {
    "streams": "count(*)",
    "broadcasters": "count(DISTINCT broadcaster_id)",
    "games": "count(DISTINCT game_id)",
    "active_days": "bigint(bit_count(bit_or(shiftleft(1L, day))))",
    "views": "coalesce(sum(views), 0)",
    "total_views": "sum(views)",
    "avg_views": "avg(views)",
    "peak_views": "max(views)",
}


def get_measures(*names: str) -> list[Column]:
    """Return the named aggregate expressions, so all reports use the same definitions."""
    return [expr(f"{_MEASURES[name]} AS {name}") for name in names]


def partial_audience_aggs() -> list[Column]:
    """Return partial aggregates over fact rows that ``final_audience_aggs`` can roll up."""
    return [*get_measures("streams", "total_views"), count("views").alias("with_views")]


def final_audience_aggs() -> list[Column]:
    """Return aggregates that roll up ``partial_audience_aggs`` to streams, total and mean views."""
    return [
        F.sum("streams").alias("streams"),
        F.sum("total_views").alias("total_views"),
        expr("try_divide(sum(total_views), sum(with_views)) AS avg_views"),
    ]


def join_time_dimension(streams: DataFrame, time: DataFrame) -> DataFrame:
    """Add calendar fields from the time dimension, dropping streams with no matching start time."""
    return streams.join(time, "time_id")
