"""Tests for the warehouse load rules, using small datasets that can be verified by hand."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward_tables import make_time_row
from tests.rows import (
    START_TIME,
    make_broadcaster,
    day,
    game,
    make_match_response,
    make_line,
    search,
    make_snapshot,
    stream,
)
from tests.support import assert_matches_sql, sorted_rows
from viewmart.operators.constraints import ConstraintError
from viewmart.plans.loading import expected_sql
from viewmart.plans.loading.backfills import (
    QUARANTINED_STREAMS,
    LOAD_VALIDATION_RESULTS,
    publish_pending,
)
from viewmart.plans.loading.broadcasters import build_broadcaster_rows
from viewmart.plans.loading.cumulative import REQUESTS, load_with_lookup_retries
from viewmart.plans.loading.drills import load_daily_batches
from viewmart.plans.loading.games import (
    REJECTED_ENTRIES,
    SKIPPED_TITLES,
    refresh_games_from_catalog,
)
from viewmart.plans.loading.star import (
    backlog,
    load_backlog,
    load_batch,
    load_files,
    denormalize_streams,
)
from viewmart.plans.loading.streams import get_changed_streams, build_fact_rows
from viewmart.plans.marts.monthly import GAME_MONTH
from viewmart.plans.marts.refresh import (
    GAME_TOTALS,
    refresh_game_totals,
    find_affected_groups,
)
from viewmart.plans.reports.leaderboards import top_games_on_day
from viewmart.plans.staging.deliveries import stage_deliveries
from viewmart.plans.staging.screening import INVALID_TIMES
from viewmart.plans.titles.searches import get_latest_responses
from viewmart.schemas import (
    BROADCASTERS,
    CATALOG,
    GAMES,
    PENDING_STREAMS,
    SEARCHES,
    SNAPSHOTS,
    STAR,
    STREAMS,
    TIME,
)
from viewmart.sources.tables import read_table, create_working_copy

DIMENSION_ROWS = {
    GAMES: [game()],
    BROADCASTERS: [make_broadcaster()],
    TIME: [make_time_row(START_TIME)],
}


@pytest.fixture
def load(warehouse, frame):
    """Return a helper that loads snapshots as one batch; "Red Kiln" is game 1, "Blue Reef" game 2."""
    responses_df = get_latest_responses(
        frame([search(1, "red+kiln", 1), search(2, "blue+reef", 2)], SEARCHES)
    )

    def load_snapshots(*snapshots, **options):
        return load_batch(
            warehouse, frame(snapshots, SNAPSHOTS), responses_df, "batch", **options
        )

    return load_snapshots


@pytest.fixture
def staging_readers(spark, monkeypatch):
    """Record every written or collected DataFrame that reads from the staging table."""
    recorded_dfs = []
    dataframe_cls = type(spark.range(0))
    original_parquet = DataFrameWriter.parquet
    original_collect = dataframe_cls.collect

    def record(df):
        if any("/data/staging/" in path for path in df.inputFiles()):
            recorded_dfs.append(df)
        return df

    def record_and_write(writer, path):
        record(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    monkeypatch.setattr(
        dataframe_cls, "collect", lambda df: original_collect(record(df))
    )
    return recorded_dfs


def read_star_tables(release):
    return [sorted_rows(release.read(table)) for table in STAR]


def test_deduplication_prefers_null_views_and_precedes_game_join(frame):
    snapshots = [
        *(make_snapshot(1, 10), make_snapshot(1, None)),
        *(make_snapshot(2, 9, game_title="Unheard Of"), make_snapshot(2, 5)),
        *(make_snapshot(3, 9, stream_time="never"), make_snapshot(3, 5)),
    ]
    games_df = frame([game("9"), game("10")], GAMES)
    fact_df = build_fact_rows(frame(snapshots, SNAPSHOTS), games_df).select(
        "stream_id", "views", "game_id"
    )
    assert sorted_rows(fact_df) == [(1, None, "10"), (3, 5, "10")]


def test_broadcasters_are_deduplicated_by_id(frame):
    rows = [
        make_snapshot(broadcaster_name="b"),
        make_snapshot(broadcaster_name="a", broadcaster_followers=3),
    ]
    assert sorted_rows(build_broadcaster_rows(frame(rows, SNAPSHOTS))) == [
        (7, "b", 10, "en", False)
    ]


def test_each_table_follows_its_own_upsert_rule(store, load):
    store(
        {
            **DIMENSION_ROWS,
            GAMES: [game(rating_count=4)],
            STREAMS: [stream(1, 8), stream(2, 1)],
        }
    )
    broadcaster_updates = {"broadcaster_name": "renamed", "broadcaster_followers": None}
    release = load(
        make_snapshot(
            1, 4, game_title="Blue Reef", playback_bitrate=9, **broadcaster_updates
        ),
        make_snapshot(3, 6, game_title="RED KILN"),
    )
    columns = ("stream_id", "views", "game_title", "rating_count", "playback_bitrate")
    assert sorted_rows(denormalize_streams(release).select(*columns)) == [
        (1, 4, "RED KILN", None, None),
        (2, 1, "RED KILN", None, None),
        (3, 6, "RED KILN", None, None),
    ]
    assert sorted_rows(release.read(BROADCASTERS)) == [(7, "ann", None, "en", False)]


@pytest.mark.parametrize("keep_aliases", [False, True])
def test_aliases_load_only_when_enabled_and_stored_titles_always_load(
    store, load, keep_aliases
):
    store({GAMES: [game("5", "Never Searched"), game("6", "red: kiln")]})
    titles = [
        "Red Kiln",
        "Red Kiln",
        "Never Searched",
        "red: kiln",
        "RED KILN",
        "Unheard Of",
    ]
    batch = [
        make_snapshot(stream_id, game_title=title)
        for stream_id, title in enumerate(titles)
    ]
    fact_df = load(*batch, keep_aliases=keep_aliases).read(STREAMS)
    base_rows = [(0, "1"), (1, "1"), (2, "5"), (3, "6")]
    alias_rows = [(4, "1")] if keep_aliases else []
    assert sorted_rows(fact_df.select("stream_id", "game_id")) == base_rows + alias_rows


def test_changed_streams_include_only_inserts_and_view_updates(store, load):
    initial = store(
        {**DIMENSION_ROWS, STREAMS: [stream(1, 8), stream(2, 8), stream(3, 8)]}
    )
    batch = (make_snapshot(1, 8), make_snapshot(2, None), make_snapshot(4, None))
    loaded, reloaded = load(*batch), load(*batch)
    assert sorted_rows(get_changed_streams(initial, loaded).select("stream_id")) == [
        (2,),
        (4,),
    ]
    assert get_changed_streams(initial, reloaded).count() == 2
    assert get_changed_streams(loaded, reloaded).count() == 0


def test_daily_report_prunes_fact_partitions_to_one_month(spark, load):
    release = load(
        make_snapshot(1, 8), make_snapshot(2, 3, stream_time="2020-05-01T00:00:00Z")
    )
    top_games_df = top_games_on_day(spark, release, year=2020, month=5, day=1)
    assert sorted_rows(top_games_df) == [(1, "Red Kiln", 1, 3)]
    fact_files = [path for path in top_games_df.inputFiles() if "/streams/" in path]
    assert fact_files and all("202005" in path for path in fact_files)


def test_load_files_is_idempotent_and_reports_skipped_rows(warehouse, store, inbox):
    store({SEARCHES: [search()]})
    lines = [
        make_line(1),
        make_line(2, game_title="Unheard Of"),
        make_line(3, stream_time="25 o'clock"),
    ]
    (inbox / "poll.txt").write_text("\n".join(lines))

    first, second = (load_files(warehouse, str(inbox)) for _ in range(2))
    assert read_star_tables(second) == read_star_tables(first)
    assert sorted_rows(second.read(STREAMS).select("stream_id")) == [(1,)]
    assert sorted_rows(second.read(INVALID_TIMES).select("stream_id")) == [(3,)]
    assert sorted_rows(second.read(SKIPPED_TITLES)) == [
        ("Unheard Of", "unheard+of", "not_searched", 1)
    ]


def test_failed_load_publishes_nothing_and_restart_reuses_dimensions(
    warehouse, store, load
):
    before = store({STREAMS: []})
    draft_parts = {}

    def simulate_failure(draft):
        draft_parts.update(draft.parts)
        raise OSError("made-up outage")

    with pytest.raises(OSError, match="outage"):
        load(make_snapshot(), before_fact=simulate_failure)
    assert warehouse.current() == before

    after = load(make_snapshot())
    assert after.parts_of(GAMES) == draft_parts[GAMES.name]
    assert [len(rows) for rows in read_star_tables(after)] == [1, 1, 1, 1]


def test_restart_with_changed_input_matches_clean_run(warehouse, frame, load):
    def simulate_failure(_draft):
        raise OSError("made-up outage")

    batch = [
        make_snapshot(1, broadcaster_followers=99),
        make_snapshot(2, game_title="Blue Reef"),
    ]
    empty_responses_df = get_latest_responses(frame([], SEARCHES))
    with pytest.raises(OSError, match="outage"):
        load(make_snapshot(1, broadcaster_followers=1), before_fact=simulate_failure)
    with pytest.raises(OSError, match="outage"):
        load_batch(
            warehouse,
            frame(batch, SNAPSHOTS),
            empty_responses_df,
            "batch",
            before_fact=simulate_failure,
        )
    denormalized_df = denormalize_streams(load(*batch)).select(
        "stream_id", "game_id", "broadcaster_followers"
    )
    assert sorted_rows(denormalized_df) == [(1, "1", 99), (2, "2", 99)]


def test_restart_picks_up_changed_views_and_invalid_times(load):
    def simulate_failure(_draft):
        raise OSError("made-up outage")

    with pytest.raises(OSError, match="outage"):
        load(
            make_snapshot(1, 5),
            make_snapshot(2, stream_time="never"),
            before_fact=simulate_failure,
        )
    release = load(make_snapshot(1, 6), make_snapshot(2, stream_time="soon"))
    assert sorted_rows(release.read(STREAMS).select("stream_id", "views")) == [(1, 6)]
    assert sorted_rows(release.read(INVALID_TIMES).select("stream_time")) == [("soon",)]


def test_load_partitions_by_month_and_rewrites_only_affected_partitions(load):
    first = load(make_snapshot(1), make_snapshot(2, stream_time="2020-05-01T00:00:00Z"))
    assert set(first.parts_of(STREAMS)) == {"202005", "202101"}
    assert load(make_snapshot(1, 6), make_snapshot(3)).parts_changed_since(
        first, STREAMS
    ) == {"202101"}


def test_streams_skipped_during_search_outage_load_on_next_run(warehouse, inbox):
    success_response = (200, make_match_response(1))
    (inbox / "monday.txt").write_text(f"{make_line(1)}\n{make_line(2, views=9)}")
    assert (
        load_files(warehouse, str(inbox), search=lambda key: (503, None))
        .read(STREAMS)
        .isEmpty()
    )

    (inbox / "tuesday.txt").write_text(make_line(2, views=3))
    release = load_files(warehouse, str(inbox), search=lambda key: success_response)
    assert sorted_rows(release.read(STREAMS).select("stream_id", "views")) == [
        (1, 5),
        (2, 3),
    ]
    assert release.read(SKIPPED_TITLES).isEmpty()


def test_marts_are_published_atomically_with_load(warehouse, store, inbox, monkeypatch):
    store({SEARCHES: [search()]})
    (inbox / "may.txt").write_text(make_line(1, stream_time="2020-05-01T00:00:00Z"))
    before = load_files(warehouse, str(inbox), marts=True)
    (inbox / "january.txt").write_text(make_line(2, game_title="RED KILN", views=8))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            "viewmart.plans.loading.star.refresh_monthly_marts", lambda draft: 1 / 0
        )
        load_files(warehouse, str(inbox), marts=True)
    assert read_star_tables(warehouse.current()) == read_star_tables(before)

    mart_df = load_files(warehouse, str(inbox), marts=True).read(GAME_MONTH)
    assert sorted_rows(mart_df.select("year", "game_title", "total_views")) == [
        (2020, "RED KILN", 5),
        (2021, "RED KILN", 8),
    ]


def test_cumulative_load_retries_lookups_until_matched_and_keeps_max_views(
    spark, warehouse, store, frame
):
    blue_reef_fields = {"game_title": "Blue Reef"}
    snapshots = [
        make_snapshot(1, 5),
        make_snapshot(2, 9, **blue_reef_fields),
        make_snapshot(3, game_title="Unheard Of"),
    ]
    snapshots += [
        make_snapshot(2, 1, batch_date=day(day_number), **blue_reef_fields)
        for day_number in (3, 4)
    ]
    red_kiln_searches = [search(1, status_code=503), search(2), search(3, game_id=8)]
    source = store({SEARCHES: [*red_kiln_searches, search(4, "blue+reef", 2)]})
    stage_deliveries(warehouse, frame(snapshots, SNAPSHOTS))

    fact_df = load_with_lookup_retries(spark, source, warehouse.folder.location)
    assert sorted_rows(
        fact_df.select("stream_id", "game_id", "views", "inserted_on")
    ) == [
        (1, "1", 5, day(3)),
        (2, "2", 9, day(2)),
    ]
    request_counts_df = warehouse.current().read(REQUESTS).groupBy("search_key").count()
    assert sorted_rows(request_counts_df) == [
        ("blue+reef", 1),
        ("red+kiln", 2),
        ("unheard+of", 3),
    ]
    assert sorted_rows(warehouse.current().read(SKIPPED_TITLES)) == [
        ("Unheard Of", "unheard+of", "request_failed", 1)
    ]


def test_cumulative_load_extracts_ids_times_and_titles_once_per_delivery(
    spark, warehouse, store, frame, staging_readers
):
    snapshots = [
        make_snapshot(1),
        make_snapshot(1),
        make_snapshot(None),
        make_snapshot(2, game_title=None),
    ]
    snapshots += [
        make_snapshot(3, broadcaster_id=None),
        make_snapshot(4, stream_time="never"),
    ]
    snapshots += [make_snapshot(None, game_title="Unheard Of", stream_time=None)] * 3
    source = store({SEARCHES: [search()]})
    stage_deliveries(warehouse, frame(snapshots, SNAPSHOTS))

    fact_df = load_with_lookup_retries(spark, source, warehouse.folder.location)
    assert sorted_rows(fact_df.select("stream_id", "game_id", "views")) == [(1, "1", 5)]
    release = warehouse.current()
    assert [len(rows) for rows in read_star_tables(release)] == [1, 1, 1, 1]
    assert sorted_rows(release.read(INVALID_TIMES).select("stream_id")) == [(4,)]
    assert sorted_rows(release.read(SKIPPED_TITLES).select("snapshots")) == [(3,)]
    assert len(staging_readers) == 4


def test_load_with_primary_key_violation_is_not_published(warehouse, store, load):
    before = store({GAMES: [game("5", "Twin"), game("5", "Twin")]})
    with pytest.raises(ConstraintError, match="2 rows break primary_key"):
        load(make_snapshot(game_title="Twin"))
    assert warehouse.current() == before
    assert load(make_snapshot()).read(STREAMS).count() == 1


def test_foreign_keys_are_validated_only_for_new_streams(store, load):
    store({STREAMS: [stream(9, game_id="gone")]})
    assert load(make_snapshot(1)).read(STREAMS).count() == 2

    def truncate_time_dimension(draft):
        draft.replace(TIME, draft.read(TIME).limit(0))

    with pytest.raises(
        ConstraintError, match="^1 rows break foreign_key on fact_streams.time_id$"
    ):
        load(make_snapshot(2), before_fact=truncate_time_dimension)


def test_backlog_loads_each_delivery_once_in_order(warehouse, store, frame):
    store({SEARCHES: [search()]})
    rows = [
        make_snapshot(1, 9, batch_date=day(2)),
        make_snapshot(1, 3, batch_date=day(10)),
    ]
    stage_deliveries(warehouse, frame(rows, SNAPSHOTS))

    assert load_backlog(warehouse, until=day(9)) == ["2021-01-02"]
    assert backlog(warehouse.current()) == load_backlog(warehouse) == ["2021-01-10"]
    final_release = warehouse.current()
    assert load_backlog(warehouse) == []
    assert warehouse.current() == final_release
    assert sorted_rows(final_release.read(STREAMS).select("views")) == [(3,)]


def test_fingerprinting_does_not_rescan_delivery(
    warehouse, store, frame, staging_readers
):
    store({SEARCHES: [search()]})
    rows = [
        make_snapshot(1),
        make_snapshot(1),
        make_snapshot(None),
        make_snapshot(2, game_title=None),
    ]
    rows += [
        make_snapshot(3, stream_time=None),
        *[make_snapshot(4, stream_time="never")] * 2,
    ]
    stage_deliveries(warehouse, frame(rows, SNAPSHOTS))

    load_backlog(warehouse)
    release = warehouse.current()
    assert [len(rows) for rows in read_star_tables(release)] == [1, 1, 1, 1]
    assert sorted_rows(release.read(INVALID_TIMES).select("stream_id")) == [(4,), (4,)]
    assert len(staging_readers) == 5


def test_daily_loads_match_reference_sql_with_partitioned_fact(
    spark, awkward_folder, tmp_path
):
    warehouse = create_working_copy(
        spark, awkward_folder, str(tmp_path), *STAR, SEARCHES
    )
    stage_deliveries(warehouse, read_table(spark, awkward_folder, SNAPSHOTS))
    load_backlog(warehouse)
    release = warehouse.current()
    assert {"0", "201911", "202101"} <= set(release.parts_of(STREAMS))
    assert_matches_sql(
        denormalize_streams(release),
        awkward_folder,
        expected_sql.STAR_AFTER_DAILY_LOADS,
    )


def test_quarantined_load_is_published_later_without_overwriting_newer_load(
    warehouse, store, frame
):
    store({**DIMENSION_ROWS, STREAMS: [stream(1, 5)]})
    first_day_rows = [
        stream(1, 1, load_date=day(1)),
        stream(2, 2, game_id="2", load_date=day(1)),
    ]
    pending_df = frame(
        [*first_day_rows, stream(1, 9, load_date=day(2))], PENDING_STREAMS
    )

    first_release = publish_pending(warehouse, pending_df)
    assert sorted_rows(first_release.read(LOAD_VALIDATION_RESULTS)) == [
        (day(1), 2, False, {"missing_game_id": 1}),
        (day(2), 1, True, {}),
    ]
    assert first_release.read(QUARANTINED_STREAMS).count() == 2
    assert sorted_rows(first_release.read(STREAMS).select("stream_id", "views")) == [
        (1, 9)
    ]

    store({GAMES: [game("1"), game("2")]})
    retry_release = publish_pending(warehouse, pending_df)
    assert retry_release.read(QUARANTINED_STREAMS).count() == 0
    assert sorted_rows(retry_release.read(STREAMS).select("stream_id", "views")) == [
        (1, 9),
        (2, 2),
    ]
    assert read_star_tables(publish_pending(warehouse, pending_df)) == read_star_tables(
        retry_release
    )


def test_refresh_recomputes_only_affected_groups(warehouse, store, frame):
    may = datetime(2020, 5, 1)
    june = datetime(2020, 6, 1)
    streams = [
        stream(1, 50),
        stream(2, 7),
        stream(3, 4, time_id=may),
        stream(4, 2, time_id=june),
    ]
    store(
        {
            **DIMENSION_ROWS,
            TIME: [make_time_row(START_TIME), make_time_row(may)],
            STREAMS: streams,
        }
    )
    before = refresh_game_totals(warehouse)

    publish_pending(
        warehouse, frame([stream(1, 3, time_id=may, load_date=day(1))], PENDING_STREAMS)
    )
    after = store(
        {TIME: [make_time_row(timestamp) for timestamp in (START_TIME, may, june)]}
    )
    assert sorted_rows(find_affected_groups(before, after)) == [
        ("1", 2020, 6),
        ("1", 2021, 1),
    ]
    assert sorted_rows(refresh_game_totals(warehouse).read(GAME_TOTALS)) == [
        ("1", 2020, 5, 1, 4, 4),
        ("1", 2020, 6, 1, 2, 2),
        ("1", 2021, 1, 2, 10, 7),
    ]


def test_invalid_catalog_entries_are_quarantined(spark, warehouse, store):
    valid_fields = {"slug": "s", "game_name": "Name", "updated_at": START_TIME}
    entries = [
        valid_fields | {"entry_id": 1, "game_id": "1"},
        valid_fields | {"entry_id": 2, "game_id": "1", "released": "TBA"},
        valid_fields | {"entry_id": 3},
    ]
    source = store({CATALOG: entries, GAMES: []})
    assert (
        refresh_games_from_catalog(spark, source, warehouse.folder.location).count()
        == 0
    )
    rejected_df = (
        warehouse.current().read(REJECTED_ENTRIES).select("entry_id", "reason")
    )
    assert sorted_rows(rejected_df) == [(2, "bad_release_date"), (3, "no_game_id")]
