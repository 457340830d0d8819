"""Load the fact table with one row per stream, from its best snapshot. Only views are updated."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, lit

from viewmart.functions.snapshots import (
    REQUIRED_FIELDS,
    has_title,
    is_complete,
    parse_start_time,
)
from viewmart.operators.merge import VERSION, upsert
from viewmart.operators.ranking import Order, first_per_key
from viewmart.operators.skew import with_shuffle_hint, skew_join
from viewmart.plans.loading.games import merge_games_from_search
from viewmart.plans.staging.screening import (
    FULL_STAGING_LOAD_ID,
    quarantine_invalid_times,
)
from viewmart.plans.titles.catalog import match_nearest_games
from viewmart.plans.titles.searches import get_resolved_titles, get_latest_responses
from viewmart.schemas import (
    CATALOG,
    GAMES,
    SEARCHES,
    SNAPSHOTS,
    STAGING,
    START_MONTH,
    STREAMS,
    VERSIONED_STREAMS,
    Table,
)
from viewmart.session import run_concurrently
from viewmart.sources.scratch import temporary_table
from viewmart.sources.tables import (
    Source,
    read_table,
    read_tables,
    get_target_warehouse,
    create_working_copy,
)
from viewmart.sources.warehouse import Draft, Release

STREAM_UPDATE_COLUMNS = ("views",)

BEST_SNAPSHOTS = Table(
    "best_snapshots",
    {
        "stream_id": "bigint",
        "broadcaster_id": "bigint",
        "game_title": "string",
        "time_id": "timestamp_ntz",
        "views": "bigint",
        "delay_setting": "int",
        "playback_bitrate": "bigint",
        "source_resolution": "string",
    },
    key=("stream_id",),
    split_by=START_MONTH,
)

CATALOG_TITLES = "catalog_title_games"
UNCATALOGUED_TITLES = "uncatalogued_titles"
CATALOG_STREAMS = "catalog_streams"

_VIDEO_COLUMNS = ("delay_setting", "playback_bitrate", "source_resolution")

# Snapshot fields that determine the contents of the fact table.
FACT_FIELDS = (*REQUIRED_FIELDS, "views", *_VIDEO_COLUMNS)

# Release metadata key for the fact table version, incremented on every merge.
_FACT_VERSION = "streams_version"


def best_snapshot_order(start_time_col: str = "stream_time") -> Order:
    """Return the snapshot sort order: views descending, nulls first, then deterministic tiebreakers.

    ``start_time_col`` may be a string column, since valid timestamp strings sort chronologically.
    """
    tiebreakers = (start_time_col, "game_title", "broadcaster_id", *_VIDEO_COLUMNS)
    return [desc_nulls_first("views"), *map(asc_nulls_last, tiebreakers)]


def best_snapshots(snapshots: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the best complete snapshot for each combination of stream and ``extra_keys``."""
    deduplicated = first_per_key(
        snapshots.filter(is_complete()),
        ["stream_id", *extra_keys],
        best_snapshot_order(),
    )
    time_id = parse_start_time().alias("time_id")
    return deduplicated.select(
        "stream_id",
        "broadcaster_id",
        "game_title",
        time_id,
        "views",
        *_VIDEO_COLUMNS,
        *extra_keys
    )


def merge_best_snapshots(
    draft: Draft, snapshots: DataFrame, table: Table = BEST_SNAPSHOTS
) -> None:
    """Merge snapshots into ``table``, keeping the best one seen so far for each stream."""

    def keep_best(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return first_per_key(
            existing.unionByName(incoming),
            ["stream_id"],
            best_snapshot_order("time_id"),
        )

    draft.merge(table, best_snapshots(snapshots), keep_best)


def games_by_title(games: DataFrame) -> DataFrame:
    """Return the smallest game id per title, so that joining on title cannot duplicate a stream."""
    return (
        games.filter(has_title())
        .groupBy("game_title")
        .agg(F.min("game_id").alias("game_id"))
    )


def with_aliases(games: DataFrame, resolved_titles: DataFrame) -> DataFrame:
    """Return a title-to-game lookup of the stored titles plus aliases from search responses."""
    stored_titles = games.select("game_title", "game_id")
    hits = resolved_titles.filter("outcome = 'hit'").select(*stored_titles.columns)
    aliases = hits.join(
        stored_titles.select("game_title").distinct(), "game_title", "left_anti"
    )
    return stored_titles.union(aliases)


def build_fact_rows(
    snapshots: DataFrame, games: DataFrame, *extra_keys: str
) -> DataFrame:
    """Select the best snapshots and resolve their game ids.

    Deduplication runs before the join. If the best snapshot's title matches no game, the stream
    is dropped, even if a lower-ranked snapshot's title would match.
    """
    return resolve_game_ids(best_snapshots(snapshots, *extra_keys), games)


def resolve_game_ids(snapshots: DataFrame, games: DataFrame) -> DataFrame:
    """Replace each snapshot's title with its game id, dropping unmatched rows."""
    return skew_join(
        snapshots, with_shuffle_hint(games_by_title(games)), "game_title"
    ).drop("game_title")


def merge_streams(draft: Draft, incoming: DataFrame) -> None:
    """Upsert into the fact table, tagging inserted and updated rows with the new version."""
    version = draft.notes[_FACT_VERSION] = draft.notes.get(_FACT_VERSION, 0) + 1
    merge_fn = partial(upsert, key="stream_id", updates=STREAM_UPDATE_COLUMNS)
    draft.merge(VERSIONED_STREAMS, incoming.withColumn(VERSION, lit(version)), merge_fn)


def get_changed_streams(old: Release, new: Release) -> DataFrame:
    """Return streams inserted or updated between two releases, scanning only changed partitions."""
    rewritten_rows = new.read(VERSIONED_STREAMS, new.parts_changed_since(old, STREAMS))
    is_newer = col(VERSION) > old.notes.get(_FACT_VERSION, 0)
    return rewritten_rows.filter(is_newer).select(*STREAMS.columns)


def best_stream_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return the complete snapshot with the most views for each staged stream."""
    return best_snapshots(read_table(spark, source, STAGING))


def upsert_streams(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the staged streams whose title matches a stored game and return the fact table."""
    snapshots = read_table(spark, source, SNAPSHOTS)
    draft = create_working_copy(spark, source, target, GAMES, STREAMS).draft()
    run_concurrently(
        spark,
        lambda: merge_streams(draft, build_fact_rows(snapshots, draft.read(GAMES))),
        lambda: quarantine_invalid_times(draft, snapshots, FULL_STAGING_LOAD_ID),
    )
    return draft.publish().read(STREAMS)


def upsert_streams_with_aliases(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert games and streams, also matching on title aliases, and return the fact table.

    Each game is stored under one title, so the default load drops streams that use an alias.
    """
    snapshots, searches = read_tables(spark, source, STAGING, SEARCHES)
    draft = create_working_copy(spark, source, target, GAMES, STREAMS).draft()
    with temporary_table(
        get_resolved_titles(snapshots, get_latest_responses(searches))
    ) as resolved_titles:
        merge_games_from_search(draft, resolved_titles, FULL_STAGING_LOAD_ID)
        merge_streams(
            draft,
            build_fact_rows(
                snapshots, with_aliases(draft.read(GAMES), resolved_titles)
            ),
        )
    return draft.publish().read(STREAMS)


def load_streams_by_catalog(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Build a fact table by fuzzy matching titles to the catalog, so typos do not drop streams."""
    snapshots, catalog = read_tables(spark, source, STAGING, CATALOG)
    draft = get_target_warehouse(spark, target).draft()
    draft.replace(CATALOG_TITLES, match_nearest_games(snapshots, catalog))

    mapping = draft.read(CATALOG_TITLES)
    unmatched = mapping.filter("game_id IS NULL").select("game_title")
    matched = mapping.filter("game_id IS NOT NULL")
    streams = skew_join(best_snapshots(snapshots), matched, "game_title")
    run_concurrently(
        spark,
        lambda: draft.replace(
            CATALOG_STREAMS, streams.select(*STREAMS.columns, "distance")
        ),
        lambda: draft.replace(UNCATALOGUED_TITLES, unmatched),
    )
    return draft.publish().read(CATALOG_STREAMS)
