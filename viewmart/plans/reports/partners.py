"""Reports on partnership candidates and the performance of existing partners."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    struct,
)

from viewmart.functions.dates import month_index
from viewmart.functions.snapshots import is_partner
from viewmart.operators.ordered import detect_state_changes
from viewmart.operators.ranking import first_per_key, top_per_group
from viewmart.operators.skew import skew_join
from viewmart.plans.reports.measures import join_time_dimension, get_measures
from viewmart.schemas import BROADCASTERS, SNAPSHOTS, STREAMS, TIME
from viewmart.sources.scratch import materialize
from viewmart.sources.tables import Source, read_table, read_tables


def top_non_partners(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return each month's most viewed non-partners, excluding those with a null partner status."""
    streams, broadcasters, time = read_tables(
        spark, source, STREAMS, BROADCASTERS, TIME
    )
    non_partners = (
        join_time_dimension(streams, time)
        .groupBy("year", "month", "broadcaster_id")
        .agg(*get_measures("streams", "views"))
        .join(broadcasters.filter("NOT partner_status"), "broadcaster_id")
    )
    ranked = top_per_group(
        non_partners, ["year", "month"], [desc("views"), "broadcaster_id"], limit
    )
    broadcaster_cols = ("broadcaster_id", "broadcaster_name", "broadcaster_followers")
    return ranked.select(
        "year", "month", "place", *broadcaster_cols, "streams", "views"
    )


def partner_monitor(spark: SparkSession, source: Source) -> DataFrame:
    """Return each partner's streams and views for every month in the time dimension.

    Inactive months are zero-filled. The collected maps are bounded by the number of months.
    """
    streams, broadcasters, time = read_tables(
        spark, source, STREAMS, BROADCASTERS, TIME
    )
    time = time.withColumn("month_no", month_index())
    partners = broadcasters.filter("partner_status").select("broadcaster_id")
    activity = (
        join_time_dimension(streams.join(partners, "broadcaster_id", "left_semi"), time)
        .groupBy("broadcaster_id", "month_no")
        .agg(*get_measures("streams", "views"))
        .groupBy("broadcaster_id")
        .agg(
            expr(
                "map_from_entries(collect_list((month_no, (streams, views)))) AS activity"
            )
        )
    )
    months = time.selectExpr("map_from_entries(collect_set((month_no, (year, month))))")

    def build_metric_expr(name: str, month_no: str) -> str:
        return f"coalesce(try_element_at(activity, {month_no}).{name}, 0)"

    change_expr = f"{build_metric_expr('views', 'month_no')} - {build_metric_expr('views', 'month_no - 1')}"
    return (
        partners.join(activity, "broadcaster_id", "left")
        .withColumn("months", months.scalar())
        .selectExpr("*", "explode(months) AS (month_no, calendar)")
        .selectExpr(
            "broadcaster_id",
            "calendar.*",
            f"{build_metric_expr('streams', 'month_no')} AS streams",
            f"{build_metric_expr('views', 'month_no')} AS views",
            f"if(map_contains_key(months, month_no - 1), {change_expr}, NULL) AS views_change",
        )
    )


def broadcaster_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for broadcaster cohorts, grouped by first active month."""
    streams, time = read_tables(spark, source, STREAMS, TIME)
    active_months = join_time_dimension(
        streams.filter("broadcaster_id IS NOT NULL"), time
    )
    active_months = active_months.select(
        "broadcaster_id", month_index().alias("month_no"), "year", "month"
    )
    cohort_month = F.min(struct("month_no", "year", "month")).over(
        Window.partitionBy("broadcaster_id")
    )
    return (
        active_months.distinct()
        .withColumn("debut", cohort_month)
        .groupBy("debut", "month_no")
        .agg(count("*").alias("active"))
        .withColumn("newcomers", F.max("active").over(Window.partitionBy("debut")))
        .selectExpr(
            "debut.year AS debut_year",
            "debut.month AS debut_month",
            "int(month_no - debut.month_no) AS months_later",
            "newcomers",
            "active",
            "active / newcomers AS retention",
        )
    )


def partner_status_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the polls at which a broadcaster's partner status changed."""
    observations = _read_observations(spark, source, "partner_status")
    return _detect_broadcaster_changes(
        observations, is_partner(), per_poll=bool_or
    ).selectExpr(
        "broadcaster_id",
        "captured_at AS changed_at",
        "previous.captured_at AS previous_seen_at",
        "state AS is_partner",
    )


def broadcaster_renames(spark: SparkSession, source: Source) -> DataFrame:
    """Return the polls at which a broadcaster's name changed.

    The dimension is never updated with these names. If a poll has several names for a broadcaster,
    the lexicographically smallest is used.
    """
    observations = _read_observations(spark, source, "broadcaster_name")
    return _detect_broadcaster_changes(
        observations, col("broadcaster_name"), per_poll=F.min
    ).selectExpr(
        "broadcaster_id",
        "captured_at AS changed_at",
        "previous.state AS old_name",
        "state AS new_name",
    )


def broadcaster_follower_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return each broadcaster's end-of-day followers and growth since the previous observed day."""
    follower_counts = _read_observations(
        spark, source, "broadcaster_followers"
    ).selectExpr(
        "broadcaster_id",
        "captured_at",
        "date(captured_at) AS seen_date",
        "broadcaster_followers AS followers",
    )
    latest_first = [desc("captured_at"), desc("followers")]
    daily = first_per_key(
        follower_counts, ["broadcaster_id", "seen_date"], latest_first
    )
    broadcaster_window = Window.partitionBy("broadcaster_id").orderBy("seen_date")
    previous = lag(struct("seen_date", "followers")).over(broadcaster_window)
    return daily.withColumn("previous", previous).selectExpr(
        "broadcaster_id",
        "seen_date",
        "followers",
        "followers - previous.followers AS gain",
        "datediff(seen_date, previous.seen_date) AS days_between",
        "try_divide(followers - previous.followers, previous.followers) AS growth_rate",
    )


def _read_observations(spark: SparkSession, source: Source, field: str) -> DataFrame:
    """Read the snapshots with non-null ``broadcaster_id``, ``captured_at`` and the given field."""
    not_null_filter = f"broadcaster_id IS NOT NULL AND captured_at IS NOT NULL AND {field} IS NOT NULL"
    return read_table(spark, source, SNAPSHOTS).filter(not_null_filter)


def _detect_broadcaster_changes(
    observations: DataFrame, state: Column, per_poll: Callable[[str], Column]
) -> DataFrame:
    """Apply ``detect_state_changes`` per broadcaster.

    Most broadcasters have only one distinct state, so they are filtered out first.
    """
    states = observations.select("broadcaster_id", "captured_at", state.alias("state"))
    state_counts = states.groupBy("broadcaster_id").agg(
        count_distinct("state").alias("states")
    )
    changed_broadcasters = materialize(
        state_counts.filter("states > 1"), "changing-broadcasters"
    )
    poll_states = (
        skew_join(states, changed_broadcasters, "broadcaster_id", "left_semi")
        .groupBy("broadcaster_id", "captured_at")
        .agg(per_poll("state").alias("state"))
    )
    return detect_state_changes(poll_states, "broadcaster_id", "captured_at", "state")
