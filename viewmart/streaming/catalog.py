"""Streaming job that maintains each game's latest catalog entry from out-of-order updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewmart.operators.skew import salt
from viewmart.plans.titles.catalog import get_current_entries
from viewmart.schemas import CATALOG, Table
from viewmart.sources.tables import Source, read_table, get_target_warehouse
from viewmart.sources.warehouse import Draft, Warehouse
from viewmart.streaming.replay import NUM_REPLAY_RUNS, replay
from viewmart.streaming.runner import start_job

CURRENT_CATALOG = Table("current_catalog", CATALOG.columns, key=("game_id",))


def start_catalog_refresh(
    entries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts catalog entries, keeping the latest entry for each game."""

    def merge_latest_entries(
        existing_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        return get_current_entries(existing_df.unionByName(updates_df))

    def upsert_batch(draft: Draft, batch_df: DataFrame, _batch_id: str) -> None:
        draft.merge(CURRENT_CATALOG, batch_df, merge_latest_entries)

    return start_job(entries, warehouse, CURRENT_CATALOG.name, upsert_batch, every)


def streaming_catalog_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the source's catalog feed in arbitrary order and return the current entries."""
    entries = read_table(spark, source, CATALOG)
    chunk_col = salt("entry_id", count=NUM_REPLAY_RUNS)
    warehouse = get_target_warehouse(spark, target)
    return replay(start_catalog_refresh, warehouse, entries, chunk_col).read(
        CURRENT_CATALOG
    )
