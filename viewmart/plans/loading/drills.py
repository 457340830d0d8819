"""Recovery drills that interrupt loads on real data to verify that a restart loses nothing."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators.merge import compare_versions
from viewmart.plans.loading.star import (
    backlog,
    load_backlog,
    load_batch,
    denormalize_streams,
)
from viewmart.plans.staging.deliveries import stage_deliveries
from viewmart.plans.staging.screening import FULL_STAGING_LOAD_ID
from viewmart.plans.titles.searches import get_latest_responses
from viewmart.schemas import SEARCHES, SNAPSHOTS, STAR
from viewmart.session import run_concurrently
from viewmart.sources.tables import (
    Source,
    is_release_of,
    read_table,
    read_tables,
    create_working_copy,
)
from viewmart.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a load failure."""


def load_daily_batches(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stage and load the source's deliveries day by day and return the denormalized fact table.

    The load stops halfway and resumes from the warehouse's checkpoint, like a scheduled catch-up.
    """
    warehouse = create_working_copy(spark, source, target, *STAR, SEARCHES)
    if not is_release_of(source, warehouse):
        stage_deliveries(warehouse, read_table(spark, source, SNAPSHOTS))
    if pending_deliveries := backlog(warehouse.current()):
        load_backlog(
            warehouse, until=pending_deliveries[(len(pending_deliveries) - 1) // 2]
        )

    reopened_warehouse = Warehouse(spark, warehouse.folder.location)
    load_backlog(reopened_warehouse)
    return denormalize_streams(reopened_warehouse.current())


def resume_interrupted_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Fail a load between the dimension and fact writes, rerun it and report visible row counts."""
    snapshots_df, searches_df = read_tables(spark, source, SNAPSHOTS, SEARCHES)
    responses_df = get_latest_responses(searches_df)
    warehouse = create_working_copy(spark, source, target, *STAR)
    initial_release = warehouse.current()
    counts_before = _count_visible_rows(warehouse)

    try:
        load_batch(
            warehouse,
            snapshots_df,
            responses_df,
            FULL_STAGING_LOAD_ID,
            before_fact=_inject_failure,
        )
    except InjectedFailure as exc:
        log.warning("load %s failed: %s", FULL_STAGING_LOAD_ID, exc)

    reopened_warehouse = Warehouse(spark, warehouse.folder.location)
    counts_at_failure = _count_visible_rows(reopened_warehouse)
    final_release = load_batch(
        reopened_warehouse, snapshots_df, responses_df, FULL_STAGING_LOAD_ID
    )

    report_dfs = (
        compare_versions(
            initial_release.read(table), final_release.read(table), table.key
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"{count_before}L AS rows_before",
            f"{count_at_failure}L AS rows_at_stop",
            "count(*) AS rows_after",
            "count_if(row_state = 'new') AS inserted",
            "count_if(row_state = 'changed') AS changed",
        )
        for table, count_before, count_at_failure in zip(
            STAR, counts_before, counts_at_failure
        )
    )
    return reduce(DataFrame.union, report_dfs)


def _inject_failure(draft: Draft) -> None:
    raise InjectedFailure(
        f"stopped on purpose before the fact of release {draft.number}"
    )


def _count_visible_rows(warehouse: Warehouse) -> list[int]:
    release = warehouse.current()
    return run_concurrently(
        warehouse.spark, *(release.read(table).count for table in STAR)
    )
