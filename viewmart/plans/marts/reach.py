"""Approximate distinct broadcasters per game, using mergeable monthly HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

from viewmart.functions.dates import PERIOD_EXPRESSIONS
from viewmart.plans.reports.measures import join_time_dimension, get_measures
from viewmart.schemas import STREAMS, TIME
from viewmart.sources.tables import Source, read_tables, get_target_warehouse

REACH_SKETCHES = "game_month_reach"

# Sketches of at most 8 KiB, with a standard error of about 1.2%.
_LOG2_REGISTERS = 13


def build_monthly_sketches(streams: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Return the stream count and an HLL sketch of broadcaster ids per game and month."""
    valid_streams = streams.filter("game_id IS NOT NULL AND broadcaster_id IS NOT NULL")
    sketch = hll_sketch_agg("broadcaster_id", _LOG2_REGISTERS).alias("sketch")
    return (
        join_time_dimension(valid_streams, time_dim)
        .groupBy("game_id", "year", "month")
        .agg(*get_measures("streams"), sketch)
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each game's monthly, yearly and overall reach without rescanning the fact table."""
    periods = f"stack(3, 'month', {PERIOD_EXPRESSIONS['month']}, 'year', bigint(year), 'all', 0L)"
    return (
        sketches.selectExpr("*", f"{periods} AS (grain, period)")
        .groupBy("game_id", "grain", "period")
        .agg(
            F.sum("streams").alias("streams"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("broadcasters"),
        )
    )


def approx_broadcaster_reach(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the monthly sketches and estimate distinct broadcasters per game and period."""
    sketches = build_monthly_sketches(*read_tables(spark, source, STREAMS, TIME))
    return estimate_reach_by_period(
        get_target_warehouse(spark, target).publish_table(REACH_SKETCHES, sketches)
    )
