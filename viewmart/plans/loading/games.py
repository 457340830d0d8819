"""Load the game dimension from search results or the bulk catalog, overwriting existing values."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from viewmart.functions.dates import parse_date
from viewmart.operators.merge import upsert
from viewmart.plans.staging.screening import FULL_STAGING_LOAD_ID
from viewmart.plans.titles.catalog import get_current_entries
from viewmart.plans.titles.searches import (
    get_resolved_titles,
    get_latest_responses,
    select_canonical_titles,
)
from viewmart.schemas import CATALOG, GAMES, SEARCHES, STAGING, Table
from viewmart.session import run_concurrently
from viewmart.sources.scratch import temporary_table
from viewmart.sources.tables import Source, read_table, read_tables, create_working_copy
from viewmart.sources.warehouse import Draft

SKIPPED_TITLES = Table(
    "skipped_titles",
    {
        "game_title": "string",
        "search_key": "string",
        "reason": "string",
        "snapshots": "bigint",
    },
)
SKIPPED_TITLES_BY_LOAD = SKIPPED_TITLES.with_columns(load="string")
REJECTED_ENTRIES = "rejected_catalog_entries"

GAME_UPDATE_COLUMNS = tuple(name for name in GAMES.columns if name not in GAMES.key)


def merge_games(draft: Draft, incoming_df: DataFrame) -> None:
    """Upsert one row per game into the dimension."""
    merge_fn = partial(upsert, key="game_id", updates=GAME_UPDATE_COLUMNS)
    draft.merge(GAMES, incoming_df.select(*GAMES.columns), merge_fn)


def merge_games_from_search(
    draft: Draft, search_results_df: DataFrame, load_id: str
) -> None:
    """Upsert each game under its canonical title and record the unmatched titles."""
    run_concurrently(
        draft.spark,
        lambda: merge_games(draft, select_canonical_titles(search_results_df)),
        lambda: record_skipped_titles(draft, search_results_df, load_id),
    )


def record_skipped_titles(
    draft: Draft, search_results_df: DataFrame, load_id: str
) -> None:
    skipped_df = search_results_df.filter("reason IS NOT NULL").withColumn(
        "load", lit(load_id)
    )
    draft.put(SKIPPED_TITLES_BY_LOAD, skipped_df, load_id)


def upsert_games(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the first search hit for each staged title into the game dimension and return it."""
    snapshots_df, searches_df = read_tables(spark, source, STAGING, SEARCHES)
    draft = create_working_copy(spark, source, target, GAMES).draft()
    with temporary_table(
        get_resolved_titles(snapshots_df, get_latest_responses(searches_df))
    ) as search_results_df:
        merge_games_from_search(draft, search_results_df, FULL_STAGING_LOAD_ID)
    return draft.publish().read(GAMES)


def validate_catalog_entries(catalog_df: DataFrame) -> DataFrame:
    """Return current entries and those with a null ID, adding a rejection ``reason`` if invalid."""
    rejection_reason = (
        when(isnull("game_id"), "no_game_id")
        .when(isnull("slug"), "no_slug")
        .when(isnull("game_name"), "no_name")
        .when(
            isnotnull("released") & parse_date(col("released")).isNull(),
            "bad_release_date",
        )
    )
    entries_df = get_current_entries(catalog_df).unionByName(
        catalog_df.filter("game_id IS NULL")
    )
    return entries_df.withColumn("reason", rejection_reason)


def catalog_games(entries_df: DataFrame) -> DataFrame:
    """Map the valid rows from ``validate_catalog_entries`` to the game dimension schema."""
    column_mapping = {
        "slug": "game_slug",
        "game_name": "game_title",
        "ratings_count": "rating_count",
    }
    valid_df = entries_df.filter("reason IS NULL").withColumnsRenamed(column_mapping)
    return valid_df.withColumn("release_date", parse_date(col("released"))).select(
        *GAMES.columns
    )


def refresh_games_from_catalog(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the current catalog entries into the game dimension and return it.

    An invalid current entry is quarantined, with no fallback to older versions of that game.
    """
    entries_df = validate_catalog_entries(read_table(spark, source, CATALOG))
    draft = create_working_copy(spark, source, target, GAMES).draft()
    run_concurrently(
        spark,
        lambda: merge_games(draft, catalog_games(entries_df)),
        lambda: draft.replace(
            REJECTED_ENTRIES, entries_df.filter("reason IS NOT NULL")
        ),
    )
    return draft.publish().read(GAMES)
