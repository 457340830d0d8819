"""Staging tests against files on disk. The malformed lines are synthetic."""

from datetime import datetime

import pytest
from tests.rows import day, make_snapshot
from tests.support import sorted_rows
from viewmart.plans.staging.deliveries import summarize_deliveries, stage_deliveries
from viewmart.plans.staging.screening import (
    COMPLETE_TABLE,
    REJECTED_TABLE,
    rejected_snapshots,
)
from viewmart.schemas import SNAPSHOT_LINES, SNAPSHOT_FIELDS, SNAPSHOTS


def write(directory, filename, *lines, end="\n"):
    (directory / filename).write_bytes("".join(line + end for line in lines).encode())


def test_retried_delivery_overwrites_its_partition_and_keeps_duplicates(
    warehouse, frame
):
    first = make_snapshot(1, batch_date=day(2))
    second = make_snapshot(2, batch_date=day(3))
    before = stage_deliveries(warehouse, frame([first, first, second], SNAPSHOTS))
    after = stage_deliveries(warehouse, frame([first, first], SNAPSHOTS))
    assert after.parts_changed_since(before, SNAPSHOTS) == {"2021-01-02"}
    assert sorted_rows(summarize_deliveries(after.read(SNAPSHOTS))) == [
        (day(2), 2, 1, 10, 0),
        (day(3), 1, 1, 5, 1),
    ]


def test_delivery_requires_batch_date(warehouse, frame):
    with pytest.raises(Exception, match="no batch_date"):
        stage_deliveries(warehouse, frame([make_snapshot(batch_date=None)], SNAPSHOTS))


def test_validation_routes_each_row_to_complete_or_rejected_table(
    spark, warehouse, store
):
    rows = [
        make_snapshot(1, None, game_title=""),
        make_snapshot(None, game_title="-1", stream_time="soon"),
    ]
    rejected_df = rejected_snapshots(
        spark, store({SNAPSHOTS: rows}), warehouse.folder.location
    )
    assert sorted_rows(rejected_df.select("reasons")) == [
        ("no_stream_id,unknown_title,bad_time",)
    ]
    release = warehouse.current()
    assert release.read(REJECTED_TABLE).columns == [*SNAPSHOTS.columns, "reasons"]
    assert sorted_rows(
        release.read(COMPLETE_TABLE).selectExpr("stream_id", "hour(time_id)")
    ) == [(1, 17)]
