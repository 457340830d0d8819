"""Incrementally refresh monthly metrics by recomputing only the groups affected by loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct

from viewmart.operators.merge import compare_versions
from viewmart.operators.skew import skew_join
from viewmart.plans.loading.backfills import publish_pending
from viewmart.plans.loading.streams import get_changed_streams
from viewmart.plans.reports.measures import join_time_dimension, get_measures
from viewmart.schemas import PENDING_STREAMS, STAR, STREAMS, TIME, Table
from viewmart.sources.scratch import temporary_table
from viewmart.sources.tables import Source, read_table, create_working_copy
from viewmart.sources.warehouse import Draft, Release, Warehouse

GAME_TOTALS = Table(
    "game_month_totals",
    {
        "game_id": "string",
        "year": "int",
        "month": "int",
        "streams": "bigint",
        "total_views": "bigint",
        "peak_views": "bigint",
    },
    key=("game_id", "year", "month"),
    split_by="year * 100L + month",
)


def refresh_game_totals(warehouse: Warehouse, rebuild: bool = False) -> Release:
    """Build the mart, or update it with all loads published since its last refresh."""
    draft = warehouse.draft()
    refresh_groups(draft, GAME_TOTALS, rebuild)
    return draft.publish()


def refresh_groups(draft: Draft, table: Table, rebuild: bool = False) -> None:
    """Refresh a table of ``aggregate_group_metrics`` results from the draft's fact table.

    Affected groups are recomputed rather than adjusted by a delta, since a correction can lower
    the peak. Set ``rebuild`` if the fact table was overwritten rather than loaded incrementally.
    """
    watermark_key = f"{table.name}_release"
    if rebuild or table.name not in draft.parts:
        draft.replace(
            table,
            aggregate_group_metrics(
                join_time_dimension(draft.read(STREAMS), draft.read(TIME)), table
            ),
        )
    else:
        base_release = draft.warehouse.release(draft.notes[watermark_key])
        with temporary_table(
            find_affected_groups(base_release, draft, table)
        ) as affected_groups:

            def replace_groups(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
                return existing.join(
                    affected_groups, list(table.key), "left_anti"
                ).unionByName(recomputed)

            draft.merge(
                table, recompute_groups(draft, affected_groups, table), replace_groups
            )
    draft.notes[watermark_key] = draft.number - 1


def aggregate_group_metrics(streams_with_time: DataFrame, table: Table) -> DataFrame:
    """Group by the table's key (id, year, month) and compute the measures in its other columns."""
    grouped = streams_with_time.filter(isnotnull(table.key[0])).groupBy(*table.key)
    return grouped.agg(
        *get_measures(*(name for name in table.columns if name not in table.key))
    )


def find_affected_groups(
    old: Release, new: Release, table: Table = GAME_TOTALS
) -> DataFrame:
    """Return the groups with a new or updated stream, or a late-arriving time dimension row."""
    groups = join_time_dimension(get_changed_streams(old, new), new.read(TIME)).select(
        *table.key
    )
    if new.parts_changed_since(old, TIME):
        new_times = new.read(TIME).join(old.read(TIME), "time_id", "left_anti")
        candidate_streams = new.read(STREAMS, new.parts_holding(STREAMS, new_times))
        groups = groups.union(
            join_time_dimension(candidate_streams, new_times).select(*table.key)
        )
    return groups.distinct()


def recompute_groups(
    release: Release, groups: DataFrame, table: Table = GAME_TOTALS
) -> DataFrame:
    """Recompute ``groups``, reading only their monthly partitions and aggregating only their rows."""
    months = groups.select("year", "month").distinct()
    time_dim = release.read(TIME).join(months, ["year", "month"], "left_semi")
    streams = release.read(STREAMS, release.parts_holding(STREAMS, time_dim))
    candidate_streams = skew_join(streams, groups, table.key[0], "left_semi")
    keyed_streams = join_time_dimension(candidate_streams, time_dim).withColumn(
        "group", struct(*table.key)
    )
    group_keys = groups.select(struct(*table.key).alias("group"))
    return aggregate_group_metrics(
        skew_join(keyed_streams, group_keys, "group", "left_semi"), table
    )


def refresh_mart_incremental(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the pending loads and refresh the mart; ``row_state`` gives each row's change type."""
    warehouse = create_working_copy(spark, source, target, *STAR)
    before = refresh_game_totals(warehouse)
    publish_pending(warehouse, read_table(spark, source, PENDING_STREAMS))
    after = refresh_game_totals(warehouse)
    return compare_versions(
        before.read(GAME_TOTALS), after.read(GAME_TOTALS), GAME_TOTALS.key
    )
