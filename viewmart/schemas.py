"""Table schemas and constraints for the input feeds and the star schema."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and partitioning.

    Attributes:
        name: table name in the warehouse.
        columns: ordered mapping of column names to SQL types.
        key: primary key columns.
        not_null: non-key columns with a NOT NULL constraint.
        parents: tables referenced by foreign keys, which are named after the parent's key columns.
        split_by: SQL expression that determines a row's partition.
        export_name: table name in a plain directory of Parquet tables.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    split_by: str | None = None
    export_name: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def with_columns(self, **columns: str) -> Table:
        """Return a copy with added lineage columns, which read as null if they were not written."""
        return replace(self, columns={**self.columns, **columns})


# Snapshot file fields, in file order. The last field is an artifact of the trailing delimiter.
SNAPSHOT_FIELDS = {
    "stream_id": "bigint",
    "views": "bigint",
    "stream_time": "string",
    "game_title": "string",
    "broadcaster_id": "bigint",
    "broadcaster_name": "string",
    "delay_setting": "int",
    "broadcaster_followers": "bigint",
    "partner_status": "string",
    "broadcaster_language": "string",
    "broadcaster_total_views": "bigint",
    "stream_language": "string",
    "broadcaster_created_time": "string",
    "playback_bitrate": "bigint",
    "source_resolution": "string",
    "empty_col": "string",
}

START_MONTH = "coalesce(year(time_id) * 100 + month(time_id), 0)"

STAGING = Table("staging", SNAPSHOT_FIELDS, export_name="stream_snapshots")

GAMES = Table(
    "games",
    {
        "game_id": "string",
        "game_slug": "string",
        "game_title": "string",
        "release_date": "date",
        "rating": "decimal(38,10)",
        "rating_count": "int",
    },
    key=("game_id",),
    not_null=("game_slug", "game_title"),
    export_name="dim_games",
)

BROADCASTERS = Table(
    "broadcasters",
    {
        "broadcaster_id": "bigint",
        "broadcaster_name": "string",
        "broadcaster_followers": "bigint",
        "broadcaster_language": "string",
        "partner_status": "boolean",
    },
    key=("broadcaster_id",),
    not_null=("broadcaster_name",),
    export_name="dim_broadcasters",
)

CALENDAR_FIELDS = ("hour", "day", "week", "month", "year", "weekday")

TIME = Table(
    "time",
    {"time_id": "timestamp_ntz", **dict.fromkeys(CALENDAR_FIELDS, "int")},
    key=("time_id",),
    not_null=CALENDAR_FIELDS,
    export_name="dim_time",
)

STREAMS = Table(
    "streams",
    {
        "stream_id": "bigint",
        "broadcaster_id": "bigint",
        "game_id": "string",
        "time_id": "timestamp_ntz",
        "views": "bigint",
        "delay_setting": "int",
        "playback_bitrate": "bigint",
        "source_resolution": "string",
    },
    key=("stream_id",),
    parents=(BROADCASTERS, GAMES, TIME),
    split_by=START_MONTH,
    export_name="fact_streams",
)

DIMENSIONS = (GAMES, BROADCASTERS, TIME)
STAR = (*DIMENSIONS, STREAMS)

# Variants of the tables above with lineage columns.
SNAPSHOTS = STAGING.with_columns(captured_at="timestamp_ntz", batch_date="date")
STAGED_SNAPSHOTS_WITH_SOURCE = SNAPSHOTS.with_columns(
    file_name="string", delivery="string"
)
DATED_BROADCASTERS = BROADCASTERS.with_columns(last_load_date="date")
DATED_STREAMS = STREAMS.with_columns(last_load_date="date")
VERSIONED_STREAMS = DATED_STREAMS.with_columns(version="int", inserted_on="date")

PENDING_STREAMS = Table(
    "pending_streams",
    {**STREAMS.columns, "load_date": "date"},
    key=("load_date", "stream_id"),
    parents=STREAMS.parents,
)

SNAPSHOT_LINES = Table(
    "snapshot_lines",
    {"file_name": "string", "line_no": "bigint", "line_text": "string"},
)

SEARCHES = Table(
    "game_searches",
    {
        "search_id": "bigint",
        "search_key": "string",
        "fetched_at": "timestamp_ntz",
        "status_code": "int",
        "body": "string",
    },
    key=("search_id",),
)

CATALOG = Table(
    "game_catalog",
    {
        "entry_id": "bigint",
        "game_id": "string",
        "slug": "string",
        "game_name": "string",
        "released": "string",
        "rating": "decimal(3,2)",
        "ratings_count": "int",
        "genres": "array<string>",
        "publishers": "array<string>",
        "updated_at": "timestamp_ntz",
    },
    key=("entry_id",),
)

TITLE_REVIEWS = Table(
    "title_reviews",
    {
        "review_id": "bigint",
        "game_title": "string",
        "game_id": "string",
        "is_match": "boolean",
    },
    key=("review_id",),
)
