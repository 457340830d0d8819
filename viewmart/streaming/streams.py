"""Streaming jobs that update the stream fact table and each stream's best snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewmart.functions.snapshots import required_batch_date
from viewmart.operators.merge import collapse_loads
from viewmart.plans.loading.streams import (
    BEST_SNAPSHOTS,
    FACT_FIELDS,
    STREAM_UPDATE_COLUMNS,
    build_fact_rows,
    merge_best_snapshots,
    merge_streams,
)
from viewmart.schemas import GAMES, STREAMS
from viewmart.sources.tables import Source, get_target_warehouse, create_working_copy
from viewmart.sources.warehouse import Draft, Warehouse
from viewmart.streaming.replay import replay_deliveries
from viewmart.streaming.runner import start_job


def start_stream_upserts(
    snapshots: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert daily batches into the fact table, using the game dimension as of processing time.

    Rows are ranked within each daily batch, and daily batches in the same micro-batch are applied
    in date order. Redelivering a batch has no effect.
    """

    def upsert_batch(draft: Draft, batch_df: DataFrame, _batch_id: str) -> None:
        updates_df = build_fact_rows(batch_df, draft.read(GAMES), "batch_date")
        merge_streams(
            draft,
            collapse_loads(
                updates_df, "stream_id", "batch_date", STREAM_UPDATE_COLUMNS
            ),
        )

    input_df = snapshots.select(*FACT_FIELDS, required_batch_date().alias("batch_date"))
    return start_job(input_df, warehouse, "stream_upserts", upsert_batch, every)


def start_best_snapshots(
    snapshots: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each stream's best snapshot, regardless of arrival order."""

    def upsert_batch(draft: Draft, batch_df: DataFrame, _batch_id: str) -> None:
        merge_best_snapshots(draft, batch_df)

    return start_job(
        snapshots.select(*FACT_FIELDS),
        warehouse,
        BEST_SNAPSHOTS.name,
        upsert_batch,
        every,
    )


def streaming_upsert_streams(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the source's daily batches into the fact table and return the result."""
    warehouse = create_working_copy(spark, source, target, GAMES, STREAMS)
    return replay_deliveries(start_stream_upserts, warehouse, source, FACT_FIELDS).read(
        STREAMS
    )


def streaming_best_snapshot(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the source's daily batches and return each stream's final best snapshot."""
    warehouse = get_target_warehouse(spark, target)
    release = replay_deliveries(start_best_snapshots, warehouse, source, FACT_FIELDS)
    return release.read(BEST_SNAPSHOTS)
