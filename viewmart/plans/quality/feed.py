"""Data quality reports on the snapshot feed, suitable for sharing with its upstream owner."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lead,
    struct,
    when,
)

from viewmart.functions.dates import matches_timestamp_format
from viewmart.functions.evaluation import evaluate_once
from viewmart.functions.snapshots import POLL_INTERVAL_MINUTES, has_invalid_time
from viewmart.schemas import SNAPSHOTS
from viewmart.sources.tables import Source, read_table

_POLLS_PER_DAY = 24 * 60 // POLL_INTERVAL_MINUTES


def invalid_start_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each unparseable start time string with its row count and first and last delivery.

    ``fault`` is 'impossible' for a well-formed value with a field out of range, else 'bad_format'.
    """
    aggregations = {
        "snapshots": count("*"),
        "first_delivery": F.min("batch_date"),
        "last_delivery": F.max("batch_date"),
    }
    error_type = when(
        matches_timestamp_format(col("stream_time")), "impossible"
    ).otherwise("bad_format")
    return (
        read_table(spark, source, SNAPSHOTS)
        .groupBy("stream_time")
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        .withColumn("is_invalid", evaluate_once(has_invalid_time()))
        .filter("is_invalid")
        .select("stream_time", error_type.alias("fault"), *aggregations)
    )


def poll_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count snapshots, streams and late arrivals per scheduled poll, from first to last day seen.

    A missed poll has zero counts; an interrupted poll appears as a dip in ``streams``.
    """
    poll_index = expr(
        f"(hour(captured_at) * 60 + minute(captured_at)) div {POLL_INTERVAL_MINUTES}"
    )
    aggregations = {
        "snapshots": count("*"),
        "streams": count_distinct("stream_id"),
        "late_snapshots": count_if("is_late"),
    }
    daily_polls = (
        read_table(spark, source, SNAPSHOTS)
        .filter("captured_at IS NOT NULL")
        .selectExpr(
            "*", "date(captured_at) AS day", "date(captured_at) < batch_date AS is_late"
        )
        .groupBy("day", poll_index.alias("poll_no"))
        .agg(
            struct(
                *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
            ).alias("seen")
        )
        .groupBy("day")
        .agg(expr("map_from_entries(collect_list((poll_no, seen))) AS polls"))
    )
    # There is one row per day with data. Fill date gaps by expanding each row up to the next one.
    range_end = coalesce(lead("day").over(Window.orderBy("day")) - 1, "day")
    date_spine = (
        daily_polls.withColumn("until", range_end)
        .selectExpr("polls", "posexplode(sequence(day, until)) AS (days_silent, day)")
        .selectExpr("day", "if(days_silent = 0, polls, NULL) AS polls")
    )
    scheduled_polls = date_spine.selectExpr(
        "*", f"explode(sequence(0L, {_POLLS_PER_DAY - 1})) AS poll_no"
    )
    return scheduled_polls.selectExpr(
        f"CAST(day AS timestamp_ntz) + poll_no * INTERVAL {POLL_INTERVAL_MINUTES} MINUTES AS poll_time",
        *(
            f"coalesce(try_element_at(polls, poll_no).{name}, 0) AS {name}"
            for name in aggregations
        ),
    )
