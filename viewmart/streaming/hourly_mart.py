"""An hourly audience mart per game that tolerates late and duplicate snapshots.

A state table tracks the snapshots already counted. Each micro-batch is deduplicated against only
the hourly partitions it maps to, and the new rows are added to the mart's running aggregates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr
from pyspark.sql.streaming import StreamingQuery

from viewmart.functions.dates import hour_start
from viewmart.operators.skew import skew_join
from viewmart.plans.loading.streams import games_by_title
from viewmart.schemas import GAMES, SNAPSHOTS, Table
from viewmart.sources.tables import Source, create_working_copy
from viewmart.sources.warehouse import Draft, Release, Warehouse
from viewmart.streaming.replay import replay_deliveries
from viewmart.streaming.runner import start_job

_DEDUP_COLUMNS = ("stream_id", "captured_at", "game_title", "views")

COUNTED_SNAPSHOTS = Table(
    "counted_snapshots",
    {name: SNAPSHOTS.columns[name] for name in _DEDUP_COLUMNS} | {"game_id": "string"},
    split_by="date(captured_at) || '-' || hour(captured_at)",
)
GAME_HOURS = Table(
    "game_hours",
    {
        "game_id": "string",
        "hour_start": "timestamp_ntz",
        "snapshots": "bigint",
        "with_views": "bigint",
        "total_views": "decimal(38,0)",
        "peak_views": "bigint",
    },
    key=("game_id", "hour_start"),
    split_by="date(hour_start)",
)


def start_game_hour_mart(
    snapshots: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates distinct snapshots of known games by game and capture hour."""
    valid_df = snapshots.filter("stream_id IS NOT NULL").select(*_DEDUP_COLUMNS)
    return start_job(
        valid_df, warehouse, GAME_HOURS.name, _aggregate_new_snapshots, every
    )


def read_game_hour_audience(release: Release) -> DataFrame:
    """Read the mart for dashboards, deriving average views from the stored sums and counts."""
    return release.read(GAME_HOURS).selectExpr(
        *GAME_HOURS.key,
        "snapshots",
        "try_divide(double(total_views), with_views) AS avg_views",
        "peak_views",
    )


def streaming_game_hour_mart(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the source's daily batches into the hourly mart and return it."""
    warehouse = create_working_copy(spark, source, target, GAMES)
    return read_game_hour_audience(
        replay_deliveries(start_game_hour_mart, warehouse, source, _DEDUP_COLUMNS)
    )


def _find_new_snapshots(arrived: DataFrame, counted_df: DataFrame) -> DataFrame:
    """Return distinct snapshots not yet counted, using one shuffle where ``subtract`` needs two."""
    return (
        arrived.selectExpr(*_DEDUP_COLUMNS, "false AS is_counted")
        .union(counted_df.selectExpr(*_DEDUP_COLUMNS, "true"))
        .groupBy(*_DEDUP_COLUMNS)
        .agg(bool_or("is_counted").alias("is_counted"))
        .filter("NOT is_counted")
    )


def _aggregate_new_snapshots(draft: Draft, arrived: DataFrame, _batch: str) -> None:
    counted_df = draft.read(
        COUNTED_SNAPSHOTS, draft.parts_holding(COUNTED_SNAPSHOTS, arrived)
    )
    games_df = games_by_title(draft.read(GAMES))
    new_snapshots_df = skew_join(
        _find_new_snapshots(arrived, counted_df), games_df, "game_title"
    )
    appended_df = draft.append(COUNTED_SNAPSHOTS, new_snapshots_df)

    by_game_hour = appended_df.groupBy(
        "game_id", hour_start(col("captured_at")).alias("hour_start")
    )
    increments_df = by_game_hour.agg(
        count("*").alias("snapshots"),
        count("views").alias("with_views"),
        expr("sum(CAST(views AS decimal(28,0))) AS total_views"),
        F.max("views").alias("peak_views"),
    )
    draft.merge(GAME_HOURS, increments_df, _merge_hourly_aggregates)


def _merge_hourly_aggregates(stored: DataFrame, additions: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("snapshots", "with_views", "total_views")
    ]
    by_game_hour = stored.unionByName(additions).groupBy(*GAME_HOURS.key)
    return by_game_hour.agg(*sum_exprs, F.max("peak_views").alias("peak_views"))
