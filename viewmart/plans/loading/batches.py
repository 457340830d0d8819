"""Prepare snapshot batches for loading and merge them into the fact with constraint checks."""

from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from viewmart.functions.snapshots import has_invalid_time
from viewmart.operators.constraints import ConstraintError, get_failed_constraints
from viewmart.operators.merge import fingerprint
from viewmart.plans.loading.broadcasters import build_broadcaster_rows
from viewmart.plans.loading.streams import best_snapshots, merge_streams
from viewmart.plans.loading.times import distinct_start_times
from viewmart.plans.titles.searches import get_resolved_titles
from viewmart.schemas import DIMENSIONS, STREAMS, Table
from viewmart.session import run_concurrently
from viewmart.sources.scratch import temporary_table
from viewmart.sources.warehouse import Draft, Release


class Batch(NamedTuple):
    """Snapshots deduplicated to one row per title, broadcaster, start time and stream.

    A batch does not depend on warehouse state, so it can be prepared while an earlier batch loads.
    The ``fingerprint`` covers all inputs to the dimensions and their quarantine tables.
    """

    answered: DataFrame
    broadcasters: DataFrame
    times: DataFrame
    invalid_times: DataFrame
    best: DataFrame
    fingerprint: str

    @classmethod
    def of(
        cls, snapshots_df: DataFrame, responses_df: DataFrame, stack: ExitStack
    ) -> "Batch":
        """Build a batch, keeping reused DataFrames in temporary tables until ``stack`` closes."""

        def write_temp_table(df: DataFrame) -> DataFrame:
            return stack.enter_context(temporary_table(df))

        shared_dfs = (
            get_resolved_titles(snapshots_df, responses_df),
            build_broadcaster_rows(snapshots_df),
            distinct_start_times(snapshots_df),
            snapshots_df.filter(has_invalid_time()),
        )
        materialized_dfs = run_concurrently(
            snapshots_df.sparkSession,
            *(partial(write_temp_table, df) for df in shared_dfs)
        )
        return cls(
            *materialized_dfs,
            best_snapshots(snapshots_df),
            fingerprint(*materialized_dfs)
        )


def merge_and_validate_streams(
    draft: Draft, incoming_df: DataFrame, *related_dfs: DataFrame
) -> None:
    """Merge rows into the fact table; raise if ``get_rows_to_validate`` rows fail a constraint."""
    with temporary_table(incoming_df) as streams_df:
        _, failed_constraints = run_concurrently(
            draft.spark,
            lambda: merge_streams(draft, streams_df),
            lambda: get_failed_constraints(
                get_rows_to_validate(draft, streams_df, *related_dfs)
            ),
        )
    if failed_constraints:
        raise ConstraintError.about(failed_constraints)


def get_rows_to_validate(
    release: Release, streams_df: DataFrame, *related_dfs: DataFrame
) -> dict[Table, DataFrame]:
    """Return the incoming streams and the dimension rows referenced by them or ``related_dfs``.

    Other rows are unaffected by this load, so validation cost scales with the delivery size.
    """
    dfs_by_table = {STREAMS: streams_df}
    for table in DIMENSIONS:
        (key,) = table.key
        keys_df = streams_df.select(key)
        for df in related_dfs:
            if key in df.columns:
                keys_df = keys_df.union(df.select(key))
        dfs_by_table[table] = release.read(table).join(
            keys_df.distinct(), key, "left_semi"
        )
    return dfs_by_table
