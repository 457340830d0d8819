"""Streaming jobs that update the broadcaster and time dimensions from incoming snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewmart.functions.snapshots import required_batch_date
from viewmart.operators.merge import collapse_loads
from viewmart.plans.loading.broadcasters import (
    BROADCASTER_UPDATE_COLUMNS,
    build_broadcaster_rows,
    merge_broadcasters,
)
from viewmart.plans.loading.times import add_times
from viewmart.schemas import BROADCASTERS, TIME
from viewmart.sources.tables import Source, create_working_copy
from viewmart.sources.warehouse import Draft, Warehouse
from viewmart.streaming.replay import replay_deliveries
from viewmart.streaming.runner import start_job


def start_broadcaster_upserts(
    snapshots: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts daily batches into the broadcaster dimension.

    Rows are ranked within each daily batch, and daily batches in the same micro-batch are applied
    in date order. Redelivering a batch has no effect.
    """

    def upsert_batch(draft: Draft, batch_df: DataFrame, _batch_id: str) -> None:
        updates_df = build_broadcaster_rows(batch_df, "batch_date")
        merge_broadcasters(
            draft,
            collapse_loads(
                updates_df, "broadcaster_id", "batch_date", BROADCASTER_UPDATE_COLUMNS
            ),
        )

    input_df = snapshots.select(
        *BROADCASTERS.columns, required_batch_date().alias("batch_date")
    )
    return start_job(input_df, warehouse, "broadcaster_upserts", upsert_batch, every)


def start_time_appends(
    snapshots: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append new start times, dropping duplicates however late, and quarantine invalid ones."""
    return start_job(snapshots, warehouse, "time_appends", add_times, every)


def streaming_upsert_broadcasters(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the source's daily batches into the broadcaster dimension and return the result."""
    warehouse = create_working_copy(spark, source, target, BROADCASTERS)
    release = replay_deliveries(
        start_broadcaster_upserts, warehouse, source, BROADCASTERS.columns
    )
    return release.read(BROADCASTERS)


def streaming_time_dimension(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the source's daily batches into the time dimension and return the appended rows."""
    warehouse = create_working_copy(spark, source, target, TIME)
    existing_df = warehouse.current().read(TIME)
    columns = ("stream_id", "stream_time", "captured_at")
    release = replay_deliveries(start_time_appends, warehouse, source, columns)
    return release.read(TIME).join(existing_df, "time_id", "left_anti")
