"""Validate pending backfills and corrections, then publish or quarantine each load as a whole."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, size

from viewmart.operators.constraints import flag_missing_parents
from viewmart.operators.merge import collapse_loads, upsert
from viewmart.plans.loading.streams import STREAM_UPDATE_COLUMNS, merge_streams
from viewmart.schemas import DATED_STREAMS, PENDING_STREAMS, STAR, Table
from viewmart.session import run_concurrently
from viewmart.sources.tables import Source, read_table, create_working_copy
from viewmart.sources.warehouse import Release, Warehouse

LOAD_VALIDATION_RESULTS = Table(
    "load_verdicts",
    {
        "load_date": "date",
        "row_count": "bigint",
        "passed": "boolean",
        "failed_checks": "map<string,bigint>",
    },
    key=("load_date",),
)
QUARANTINED_STREAMS = Table("held_streams", PENDING_STREAMS.columns)


def validate_loads(pending_df: DataFrame, release: Release) -> DataFrame:
    """Return the validation result for each load, with the number of rows failing each check."""
    dimensions = {table: release.read(table) for table in PENDING_STREAMS.parents}
    orphan_flags = [f"missing_{table.key[0]}" for table in dimensions]
    stream_counts_df = (
        flag_missing_parents(pending_df, dimensions)
        .groupBy("load_date", "stream_id")
        .agg(
            count("*").alias("copies"),
            *(count_if(flag).alias(flag) for flag in orphan_flags),
        )
    )
    checks = {
        "null_key": "if(stream_id IS NULL, copies, 0)",
        "repeated_key": "if(stream_id IS NOT NULL AND copies > 1, copies, 0)",
        **{flag: flag for flag in orphan_flags},
    }
    counts_sql = ", ".join(
        f"'{check}', sum({count_expr})" for check, count_expr in checks.items()
    )
    results_df = stream_counts_df.groupBy("load_date").agg(
        F.sum("copies").alias("row_count"),
        expr(
            f"map_filter(map({counts_sql}), (name, failing) -> failing > 0) AS failed_checks"
        ),
    )
    return results_df.withColumn("passed", size("failed_checks") == 0)


def publish_pending(warehouse: Warehouse, pending_df: DataFrame) -> Release:
    """Merge valid loads into the fact table in date order and quarantine the rest.

    Already published loads are skipped. Quarantined loads are revalidated, since missing dimension
    rows may have arrived; one that now passes cannot overwrite the ``views`` of a later load.
    """
    draft = warehouse.draft()
    unpublished_df = pending_df.filter(~col("load_date").isin(_get_passed_dates(draft)))
    merge_fn = partial(
        upsert, key="load_date", updates=tuple(LOAD_VALIDATION_RESULTS.columns)
    )
    draft.merge(
        LOAD_VALIDATION_RESULTS, validate_loads(unpublished_df, draft), merge_fn
    )

    passed_dates = _get_passed_dates(draft)
    is_valid = col("load_date").isin(passed_dates)
    valid_df = collapse_loads(
        unpublished_df.filter(is_valid), "stream_id", "load_date", STREAM_UPDATE_COLUMNS
    )
    draft.drop_parts(QUARANTINED_STREAMS, map(str, passed_dates))
    run_concurrently(
        warehouse.spark,
        lambda: merge_streams(draft, valid_df),
        lambda: draft.put(
            QUARANTINED_STREAMS, unpublished_df.filter(~is_valid), col("load_date")
        ),
    )
    return draft.publish()


def publish_validated_loads(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish pending loads that pass validation and return the fact table with its load dates."""
    warehouse = create_working_copy(spark, source, target, *STAR)
    return publish_pending(warehouse, read_table(spark, source, PENDING_STREAMS)).read(
        DATED_STREAMS
    )


def _get_passed_dates(release: Release) -> list[datetime.date]:
    """Return the dates of loads that passed. Safe to collect, as there is one row per day."""
    return [
        row["load_date"]
        for row in release.read(LOAD_VALIDATION_RESULTS).filter("passed").collect()
    ]
