"""Monthly marts for dashboards. Readers see the previous version until the new one is published.

Each mart joins metrics per id and month to a dimension. Storing the metrics in a separate table
lets a load recompute only the affected groups, while changes to titles, followers and statuses
still propagate to every month.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from viewmart.plans.marts.refresh import (
    GAME_TOTALS,
    aggregate_group_metrics,
    refresh_groups,
)
from viewmart.plans.reports.measures import join_time_dimension
from viewmart.schemas import BROADCASTERS, GAMES, STREAMS, TIME, Table
from viewmart.session import run_concurrently
from viewmart.sources.scratch import materialize
from viewmart.sources.tables import Source, read_tables, get_target_warehouse
from viewmart.sources.warehouse import Draft, Release

BROADCASTER_MONTH = "mart_broadcaster_month"
GAME_MONTH = "mart_game_month"

_MONTH_COLUMNS = {"year": "int", "month": "int"}
_VIEW_METRIC_COLUMNS = {
    "total_views": "bigint",
    "avg_views": "double",
    "peak_views": "bigint",
}


def _define_metrics_table(dimension: Table, *count_columns: str) -> Table:
    (key,) = dimension.key
    columns = (
        {key: dimension.columns[key]}
        | _MONTH_COLUMNS
        | dict.fromkeys(count_columns, "bigint")
        | _VIEW_METRIC_COLUMNS
    )
    name = f"{dimension.name}_by_month"
    return Table(name, columns, (key, *_MONTH_COLUMNS), split_by=GAME_TOTALS.split_by)


_BROADCASTER_METRICS = _define_metrics_table(
    BROADCASTERS, "streams", "games", "active_days"
)
_GAME_METRICS = _define_metrics_table(GAMES, "streams", "broadcasters")


def mart_broadcaster_month(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish monthly activity and audience metrics for each broadcaster."""
    streams, broadcasters, time_dim = read_tables(
        spark, source, STREAMS, BROADCASTERS, TIME
    )
    metrics = aggregate_group_metrics(
        join_time_dimension(streams, time_dim), _BROADCASTER_METRICS
    )
    mart = _build_broadcaster_mart(metrics, broadcasters)
    return get_target_warehouse(spark, target).publish_table(BROADCASTER_MONTH, mart)


def mart_game_month(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish monthly audience metrics and share of total views for each game."""
    streams, games, time_dim = read_tables(spark, source, STREAMS, GAMES, TIME)
    metrics = materialize(
        aggregate_group_metrics(join_time_dimension(streams, time_dim), _GAME_METRICS),
        "game-months",
    )
    return get_target_warehouse(spark, target).publish_table(
        GAME_MONTH, _build_game_mart(metrics, games)
    )


def refresh_monthly_marts(draft: Draft) -> None:
    """Refresh both marts within the draft. The result matches a full rebuild from its tables."""

    def refresh_broadcasters() -> None:
        refresh_groups(draft, _BROADCASTER_METRICS)
        mart = _build_broadcaster_mart(
            draft.read(_BROADCASTER_METRICS), draft.read(BROADCASTERS)
        )
        draft.replace(BROADCASTER_MONTH, mart)

    def refresh_games() -> None:
        refresh_groups(draft, _GAME_METRICS)
        draft.replace(
            GAME_MONTH, _build_game_mart(draft.read(_GAME_METRICS), draft.read(GAMES))
        )

    run_concurrently(draft.spark, refresh_broadcasters, refresh_games)


def build_dashboard_rows(release: Release) -> DataFrame:
    """Union both marts, labeled by ``mart``, with nulls for the columns a mart lacks."""
    games = release.read(GAME_MONTH).selectExpr(
        "*", "'game' AS mart", "game_id AS entity_id", "game_title AS entity_name"
    )
    broadcasters = release.read(BROADCASTER_MONTH).selectExpr(
        "*",
        "'broadcaster' AS mart",
        "string(broadcaster_id) AS entity_id",
        "broadcaster_name AS entity_name",
    )
    attributes = ("entity_name", "broadcaster_followers", "partner_status")
    count_columns = ("streams", "broadcasters", "games", "active_days")
    return games.unionByName(broadcasters, allowMissingColumns=True).select(
        "mart",
        "entity_id",
        *_MONTH_COLUMNS,
        *attributes,
        *count_columns,
        *_VIEW_METRIC_COLUMNS,
        "view_share",
    )


def _build_broadcaster_mart(metrics: DataFrame, broadcasters: DataFrame) -> DataFrame:
    key = _BROADCASTER_METRICS.key
    attributes = ("broadcaster_name", "broadcaster_followers", "partner_status")
    enriched = metrics.join(broadcasters, "broadcaster_id")
    return enriched.select(*key, *attributes, *metrics.drop(*key).columns)


def _build_game_mart(metrics: DataFrame, games: DataFrame) -> DataFrame:
    key = _GAME_METRICS.key
    enriched = metrics.join(games, "game_id").select(
        *key, "game_title", *metrics.drop(*key).columns
    )
    # Safe to broadcast: one row per calendar month, regardless of data volume.
    totals = broadcast(
        enriched.groupBy(*_MONTH_COLUMNS).agg(
            expr("sum(double(total_views)) month_views")
        )
    )
    return enriched.join(totals, list(_MONTH_COLUMNS)).selectExpr(
        *enriched.columns, "try_divide(total_views, month_views) AS view_share"
    )
