import itertools
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.rows import START_TIME, day, game, make_snapshot
from tests.support import make_arrow_table, sorted_rows
from viewmart.plans.staging.screening import INVALID_TIMES
from viewmart.schemas import BROADCASTERS, GAMES, SNAPSHOTS, STREAMS, TIME
from viewmart.sources.warehouse import Draft
from viewmart.streaming.dimensions import start_broadcaster_upserts, start_time_appends
from viewmart.streaming.hourly_mart import read_game_hour_audience, start_game_hour_mart
from viewmart.streaming.replay import read_landing_stream
from viewmart.streaming.streams import (
    BEST_SNAPSHOTS,
    start_best_snapshots,
    start_stream_upserts,
)


@pytest.fixture
def deliver(spark, warehouse, inbox):
    """Return a helper that lands any given snapshots and runs a streaming query to completion."""
    file_counter = itertools.count()

    def run_query(start_query, *snapshots):
        if snapshots:
            pq.write_table(
                make_arrow_table(SNAPSHOTS, snapshots),
                inbox / f"{next(file_counter)}.parquet",
            )
        start_query(
            read_landing_stream(spark, str(inbox), SNAPSHOTS), warehouse
        ).awaitTermination()
        return warehouse.current()

    return run_query


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_interrupted_batch_is_applied_exactly_once(
    warehouse, deliver, monkeypatch, published
):
    initial_release = warehouse.draft().publish()
    original_publish = Draft.publish

    def failing_publish(draft):
        if published:
            original_publish(draft)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(Draft, "publish", failing_publish)
        deliver(
            start_time_appends, make_snapshot(1), make_snapshot(2, stream_time="noon")
        )

    release = deliver(start_time_appends)
    assert release.number == initial_release.number + 1
    assert sorted_rows(release.read(TIME).select("time_id")) == [(START_TIME,)]
    assert sorted_rows(release.read(INVALID_TIMES).select("stream_time")) == [("noon",)]


def test_concurrent_queries_write_to_same_warehouse(spark, warehouse, store, inbox):
    store({GAMES: [game()]})
    pq.write_table(
        make_arrow_table(SNAPSHOTS, [make_snapshot()]), inbox / "delivery.parquet"
    )
    start_fns = (start_broadcaster_upserts, start_time_appends, start_stream_upserts)
    for query in [
        start(read_landing_stream(spark, str(inbox), SNAPSHOTS), warehouse)
        for start in start_fns
    ]:
        query.awaitTermination()
    release = warehouse.current()
    assert [release.read(table).count() for table in (BROADCASTERS, TIME, STREAMS)] == [
        1,
        1,
        1,
    ]


def test_missing_checkpoint_fails_instead_of_skipping_batches(warehouse, deliver):
    draft = warehouse.draft()
    draft.notes["time_appends_last_batch"] = 4
    draft.publish()
    with pytest.raises(FileNotFoundError, match="has run before"):
        deliver(start_time_appends, make_snapshot())


def test_replayed_stale_delivery_does_not_revert_fact_row(store, deliver):
    store({GAMES: [game()]})
    old = make_snapshot(1, 9, batch_date=day(2))
    new = make_snapshot(1, None, batch_date=day(3))
    for delivery in (old, new, old):
        release = deliver(start_stream_upserts, delivery)
    assert sorted_rows(release.read(STREAMS).select("stream_id", "views")) == [
        (1, None)
    ]


def test_replayed_stale_delivery_does_not_revert_broadcaster(deliver):
    old = make_snapshot(broadcaster_followers=50, batch_date=day(2))
    new = make_snapshot(
        broadcaster_followers=3, broadcaster_name="renamed", batch_date=day(3)
    )
    deliver(start_broadcaster_upserts, new, old)
    release = deliver(start_broadcaster_upserts, old)
    assert sorted_rows(release.read(BROADCASTERS)) == [(7, "ann", 3, "en", False)]


def test_new_best_snapshot_moves_stream_to_another_partition(deliver):
    deliver(start_best_snapshots, make_snapshot(1, 5))
    release = deliver(
        start_best_snapshots, make_snapshot(1, 6, stream_time="2020-07-01T00:00:00Z")
    )
    assert set(release.parts_of(BEST_SNAPSHOTS)) == {"202007"}
    assert sorted_rows(release.read(BEST_SNAPSHOTS).select("stream_id", "views")) == [
        (1, 6)
    ]


def test_hourly_mart_applies_late_rows_and_deduplicates(store, deliver):
    store({GAMES: [game()]})
    hour = START_TIME.replace(minute=0, second=0)
    next_year = START_TIME.replace(2022, minute=0, second=0)
    deliver(
        start_game_hour_mart,
        make_snapshot(1, 4),
        make_snapshot(2, None),
        make_snapshot(2, None),
    )
    deliver(start_game_hour_mart, make_snapshot(1, None, captured_at=next_year))
    release = deliver(start_game_hour_mart, make_snapshot(2, None), make_snapshot(3, 9))
    assert sorted_rows(read_game_hour_audience(release)) == [
        ("1", hour, 3, 6.5, 9),
        ("1", next_year, 1, None, None),
    ]
