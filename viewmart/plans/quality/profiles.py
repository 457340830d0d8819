"""Per-batch data profiling metrics to review before a load."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from viewmart.functions.evaluation import evaluate_once
from viewmart.functions.snapshots import (
    REQUIRED_FIELDS,
    UNKNOWN_SENTINEL,
    has_broadcaster,
    has_title,
    is_complete,
    parse_start_time,
)
from viewmart.schemas import SNAPSHOT_FIELDS, SNAPSHOTS, STAR
from viewmart.sources.tables import Source, read_table, read_tables


def staging_null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls and sentinel values per batch and staging column in a single scan."""

    def build_profile_expr(name: str, data_type: str) -> str:
        sentinel_count = (
            f"count_if({name} = '{UNKNOWN_SENTINEL}')"
            if data_type == "string"
            else "0L"
        )
        return (
            f"struct('{name}' AS column_name, {name in REQUIRED_FIELDS} AS is_required,"
            f" count(*) AS staged_rows, count(*) - count({name}) AS null_rows,"
            f" {sentinel_count} AS sentinel_rows)"
        )

    profile_exprs = ", ".join(
        build_profile_expr(name, data_type)
        for name, data_type in SNAPSHOT_FIELDS.items()
    )
    by_batch = read_table(spark, source, SNAPSHOTS).groupBy("batch_date")
    profiled = by_batch.agg(expr(f"array({profile_exprs}) AS profiles"))
    return profiled.selectExpr("batch_date", "inline(profiles)")


def load_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows, distinct keys and keys not yet in the warehouse for each batch."""
    snapshots, games, broadcasters, time, streams = read_tables(
        spark, source, SNAPSHOTS, *STAR
    )

    def count_by_key(key: str, is_valid: Column) -> DataFrame:
        """Count rows per batch and key, grouping invalid rows under a null key."""
        return snapshots.groupBy(
            "batch_date", when(is_valid, col(key)).alias(key)
        ).count()

    title_counts = count_by_key("game_title", has_title())
    broadcaster_counts = count_by_key("broadcaster_id", has_broadcaster())
    stream_counts = count_by_key("stream_id", is_complete())
    raw_times = snapshots.select("batch_date", "stream_time").distinct()
    parsed_times = raw_times.withColumn("time_id", evaluate_once(parse_start_time()))
    row_count_aggs = (
        expr("sum(count) AS staged_rows"),
        expr("sum(if(stream_id IS NULL, 0, count)) AS complete_rows"),
    )
    metric_dfs = (
        _count_keys(
            title_counts, games.select("game_title").distinct(), "game_title", "titles"
        ),
        _count_keys(broadcaster_counts, broadcasters, "broadcaster_id", "broadcasters"),
        _count_keys(parsed_times, time, "time_id", "times"),
        _count_keys(stream_counts, streams, "stream_id", "streams", *row_count_aggs),
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    metric_names = dict.fromkeys(
        ["staged_rows", "complete_rows", *unioned.drop("batch_date").columns]
    )
    return unioned.groupBy("batch_date").agg(
        *(F.sum(name).alias(name) for name in metric_names)
    )


def _count_keys(
    staged: DataFrame,
    existing: DataFrame,
    key: str,
    metric_name: str,
    *extra_aggs: Column,
) -> DataFrame:
    joined = staged.join(existing.selectExpr(key, "true AS is_stored"), key, "left")
    return joined.groupBy("batch_date").agg(
        count(key).alias(metric_name),
        expr(f"count({key}) - count(is_stored) AS new_{metric_name}"),
        *extra_aggs,
    )
