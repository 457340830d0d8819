"""Column-level upserts and change detection for merging incoming rows into stored tables."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when, xxhash64

LOAD_DATE = "last_load_date"
VERSION = "version"


def upsert(
    stored: DataFrame, incoming: DataFrame, key: str, updates: Sequence[str]
) -> DataFrame:
    """Insert new keys and overwrite ``updates`` for existing keys, even with lower or null values.

    Keys must be unique and non-null on both sides. Incoming rows may have two lineage columns:

    - ``last_load_date``: rows older than the stored row are ignored, so replaying a load is
      idempotent.
    - ``version``: written only to inserted or modified rows, so it can be used to track changes.
    """
    is_new = f"old.{key} IS NULL"
    should_update = f"new.{key} IS NOT NULL"
    if LOAD_DATE in incoming.columns:
        should_update += f" AND (new.{LOAD_DATE} < old.{LOAD_DATE}) IS NOT TRUE"
    has_changes = " OR ".join(
        f"new.{name} IS DISTINCT FROM old.{name}" for name in updates
    )
    update_conditions = dict.fromkeys((*updates, LOAD_DATE), should_update)
    update_conditions[VERSION] = (
        f"{is_new} OR ({should_update} AND ({has_changes or 'false'}))"
    )

    def build_merge_expr(name: str) -> str:
        if name not in incoming.columns:
            return f"old.{name}"
        return f"if({update_conditions.get(name, is_new)}, new.{name}, old.{name}) AS {name}"

    join_condition = expr(f"old.{key} = new.{key}")
    joined_df = stored.alias("old").join(incoming.alias("new"), join_condition, "full")
    return joined_df.selectExpr(*map(build_merge_expr, stored.columns))


def merge_matching_rows(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``merge_fn(stored, incoming)`` to only the stored rows that match an incoming key.

    Unmatched rows pass through unchanged, with no shuffle if Spark can broadcast the incoming keys.
    Null keys never match. Filtering them out first gives both joins identical input, so they reuse
    one scan and one shuffle when there are many incoming keys.
    """
    has_key = expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    keyed_df = stored.filter(has_key)
    null_key_df = stored.filter(~has_key)
    matched_df, unmatched_df = (
        keyed_df.join(incoming, list(keys), how) for how in ("left_semi", "left_anti")
    )
    return unmatched_df.unionByName(null_key_df).unionByName(
        merge_fn(matched_df, incoming)
    )


def collapse_loads(
    loads: DataFrame, key: str, date_col: str, updates: Sequence[str]
) -> DataFrame:
    """Collapse dated loads into one batch equivalent to upserting each load in date order.

    Expects one row per key and load. ``updates`` come from a key's latest load and other columns
    from its earliest, so a backlog of any size needs only one pass over the stored table.
    """
    agg_exprs = [
        expr(
            f"{'max_by' if name in updates else 'min_by'}({name}, {date_col}) AS {name}"
        )
        for name in loads.columns
        if name not in (key, date_col)
    ]
    return loads.groupBy(key).agg(*agg_exprs, F.max(date_col).alias(LOAD_DATE))


def fingerprint(*tables: DataFrame) -> str:
    """Return a content checksum that is independent of row order and storage location."""

    def hash_rows(df: DataFrame) -> DataFrame:
        return df.select(xxhash64(*df.columns, *map(isnull, df.columns)).alias("hash"))

    checksum_expr = "concat_ws('/', count(*), sum(cast(hash AS decimal(28, 0))))"
    return (
        reduce(DataFrame.union, map(hash_rows, tables))
        .selectExpr(checksum_expr)
        .collect()[0][0]
    )


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``row_state`` ('new', 'changed' or 'same') to ``new_df``; values compare null-safely."""
    row_struct = struct(*new_df.columns)
    row_state = (
        when(isnull("old_content"), "new")
        .when(col("old_content") == row_struct, "same")
        .otherwise("changed")
    )
    joined_df = new_df.join(
        old_df.select(*keys, row_struct.alias("old_content")), list(keys), "left"
    )
    return joined_df.select(*new_df.columns, row_state.alias("row_state"))
