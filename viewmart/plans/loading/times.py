"""Load the append-only time dimension."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.functions.dates import calendar_fields
from viewmart.functions.evaluation import evaluate_once
from viewmart.functions.snapshots import parse_start_time
from viewmart.operators.skew import with_shuffle_hint
from viewmart.plans.staging.screening import (
    FULL_STAGING_LOAD_ID,
    quarantine_invalid_times,
)
from viewmart.schemas import SNAPSHOTS, TIME
from viewmart.session import run_concurrently
from viewmart.sources.tables import Source, read_table, create_working_copy
from viewmart.sources.warehouse import Draft


def distinct_start_times(snapshots: DataFrame) -> DataFrame:
    """Return the distinct valid start times as ``time_id``.

    A timestamp has only one valid string form, so strings are deduplicated first and parsed once.
    """
    raw_times = snapshots.select("stream_time").distinct()
    return raw_times.select(evaluate_once(parse_start_time()).alias("time_id")).dropna()


def add_times(
    draft: Draft, snapshots: DataFrame, load: str, times: DataFrame | None = None
) -> None:
    """Append the missing start times and quarantine the rows with invalid ones.

    Pass ``times`` to reuse an already computed ``distinct_start_times`` result.
    """
    times = distinct_start_times(snapshots) if times is None else times
    missing_times = times.join(
        with_shuffle_hint(draft.read(TIME)), "time_id", "left_anti"
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(
            TIME, missing_times.withColumns(calendar_fields("time_id"))
        ),
        lambda: quarantine_invalid_times(draft, snapshots, load),
    )


def load_time(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Add the staged start times to the time dimension and return it."""
    draft = create_working_copy(spark, source, target, TIME).draft()
    add_times(draft, read_table(spark, source, SNAPSHOTS), FULL_STAGING_LOAD_ID)
    return draft.publish().read(TIME)
