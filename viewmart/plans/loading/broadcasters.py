"""Load the broadcaster dimension. Upserts update followers, language and status, but not names."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first

from viewmart.functions.snapshots import (
    has_broadcaster,
    is_partner,
    normalized_language,
)
from viewmart.operators.merge import upsert
from viewmart.operators.ranking import first_per_key
from viewmart.schemas import BROADCASTERS, DATED_BROADCASTERS, STAGING
from viewmart.sources.tables import Source, read_table, create_working_copy
from viewmart.sources.warehouse import Draft

BROADCASTER_UPDATE_COLUMNS = (
    "broadcaster_followers",
    "broadcaster_language",
    "partner_status",
)


def deduplicate_broadcaster_snapshots(
    snapshots_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return one raw row per combination of broadcaster ID and ``extra_keys``.

    Rows are ranked by follower count, then by partner status string, both descending with nulls
    first.
    """
    order_by = [
        desc_nulls_first("broadcaster_followers"),
        desc_nulls_first("partner_status"),
        "broadcaster_name",
        asc_nulls_last("broadcaster_language"),
    ]
    columns = dict.fromkeys([*BROADCASTERS.columns, *extra_keys])
    valid_df = snapshots_df.filter(has_broadcaster()).select(*columns)
    return first_per_key(valid_df, ["broadcaster_id", *extra_keys], order_by)


def build_broadcaster_rows(snapshots_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate broadcaster snapshots and normalize their language and partner status."""
    deduped_df = deduplicate_broadcaster_snapshots(snapshots_df, *extra_keys)
    return deduped_df.withColumns(
        {"broadcaster_language": normalized_language(), "partner_status": is_partner()}
    )


def merge_broadcasters(draft: Draft, incoming_df: DataFrame) -> None:
    """Upsert one row per broadcaster into the dimension."""
    merge_fn = partial(upsert, key="broadcaster_id", updates=BROADCASTER_UPDATE_COLUMNS)
    draft.merge(DATED_BROADCASTERS, incoming_df, merge_fn)


def latest_broadcasters(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top-ranked staged row for each broadcaster ID and name, normalized."""
    return build_broadcaster_rows(
        read_table(spark, source, STAGING), "broadcaster_name"
    )


def upsert_broadcasters(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the staged broadcasters into the dimension and return it."""
    draft = create_working_copy(spark, source, target, BROADCASTERS).draft()
    merge_broadcasters(
        draft, build_broadcaster_rows(read_table(spark, source, STAGING))
    )
    return draft.publish().read(BROADCASTERS)
