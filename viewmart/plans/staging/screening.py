"""Quarantine staged rows that fail validation for the fact table load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewmart.functions.snapshots import (
    has_invalid_time,
    is_complete,
    rejection_reasons,
    parse_start_time,
)
from viewmart.schemas import SNAPSHOTS, STAGED_SNAPSHOTS_WITH_SOURCE, Table
from viewmart.session import run_concurrently
from viewmart.sources.tables import Source, read_table, get_target_warehouse
from viewmart.sources.warehouse import Draft

COMPLETE_TABLE = "complete_snapshots"
REJECTED_TABLE = "rejected_snapshots"
INVALID_TIMES = Table("invalid_times", STAGED_SNAPSHOTS_WITH_SOURCE.columns)

# Load ID used when a source's entire staging table is processed as a single batch.
FULL_STAGING_LOAD_ID = "whole-staging"


def rejected_snapshots(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Split staging into complete and rejected tables; return rejected rows with all reasons."""
    snapshots = read_table(spark, source, SNAPSHOTS)
    complete = snapshots.filter(is_complete()).withColumn("time_id", parse_start_time())
    rejected = snapshots.filter(~is_complete()).withColumn(
        "reasons", rejection_reasons()
    )

    draft = get_target_warehouse(spark, target).draft()
    run_concurrently(
        spark,
        lambda: draft.replace(COMPLETE_TABLE, complete),
        lambda: draft.replace(REJECTED_TABLE, rejected),
    )
    quarantined = draft.publish().read(REJECTED_TABLE)
    return quarantined.select(
        "batch_date",
        "captured_at",
        "stream_id",
        "game_title",
        "broadcaster_id",
        "broadcaster_name",
        "stream_time",
        "reasons",
    )


def quarantine_invalid_times(draft: Draft, snapshots: DataFrame, load_id: str) -> None:
    """Quarantine a load's rows with unparseable start times so they are not silently dropped."""
    missing_columns = {
        name: lit(None)
        for name in INVALID_TIMES.columns
        if name not in snapshots.columns
    }
    invalid = snapshots.filter(has_invalid_time()).withColumns(missing_columns)
    # Each task has only a few invalid rows, so rebalance to avoid writing one small file per task.
    draft.put(INVALID_TIMES, invalid.hint("rebalance"), load_id)
