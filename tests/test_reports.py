"""Test reports and data quality checks on small datasets against hand-computed results."""

from datetime import date, datetime

import pytest

from tests.awkward_tables import make_time_row
from tests.rows import (
    START_TIME,
    make_broadcaster,
    day,
    game,
    search,
    make_snapshot,
    stream,
)
from tests.support import sorted_rows
from viewmart.plans.marts.monthly import mart_broadcaster_month, mart_game_month
from viewmart.plans.quality.constraints import warehouse_constraint_audit
from viewmart.plans.quality.feed import invalid_start_times, poll_coverage
from viewmart.plans.reports.games import (
    game_launch_curve,
    game_watch_time,
    trending_games,
)
from viewmart.plans.reports.leaderboards import (
    top_broadcasters,
    top_broadcasters_in_month,
)
from viewmart.plans.reports.partners import partner_monitor
from viewmart.plans.reports.periods import followers_by_broadcaster_month
from viewmart.plans.reports.segments import video_quality_profile
from viewmart.schemas import BROADCASTERS, GAMES, SEARCHES, SNAPSHOTS, STREAMS, TIME

DECEMBER = datetime(2020, 12, 5)
EVE = datetime(2020, 12, 31, 23, 59, 59)


@pytest.fixture
def star(store):
    """Star schema with two broadcasters named ann and null views for bob. START_TIME is in January."""
    return store(
        {
            GAMES: [game("1", release_date=date(2021, 1, 1)), game("2", "Blue Reef")],
            BROADCASTERS: [
                make_broadcaster(
                    7, "ann", partner_status=True, broadcaster_followers=30
                ),
                make_broadcaster(
                    8, "ann", partner_status=True, broadcaster_followers=10
                ),
                make_broadcaster(
                    9, "bob", partner_status=False, broadcaster_followers=10
                ),
            ],
            TIME: [
                make_time_row(timestamp) for timestamp in (DECEMBER, EVE, START_TIME)
            ],
            STREAMS: [
                stream(1, 4, time_id=DECEMBER, game_id="2", playback_bitrate=100),
                stream(2, 6, time_id=EVE, playback_bitrate=200),
                stream(3, 7, playback_bitrate=500, delay_setting=3),
                stream(4, 9, broadcaster_id=8, playback_bitrate=1000),
                stream(5, None, broadcaster_id=9, game_id="2"),
                stream(6, 99, broadcaster_id=404, game_id=None, time_id=None),
            ],
        }
    )


def test_top_broadcasters_ranks_null_totals_first_and_groups_by_name(spark, star):
    assert sorted_rows(top_broadcasters(spark, star)) == [
        (1, "bob", 2021, 1, None),
        (2, "ann", 2021, 1, 16),
        (3, "ann", 2020, 12, 10),
    ]


def test_month_filter_includes_last_second_and_handles_empty_month(spark, star):
    assert sorted_rows(top_broadcasters_in_month(spark, star, 2020, 12)) == [
        (1, "ann", 10, 2)
    ]
    assert top_broadcasters_in_month(spark, star, 2020, 11).isEmpty()


def test_month_over_month_comparison_crosses_year_boundary(spark, star):
    assert sorted_rows(trending_games(spark, star)) == [
        (2021, 1, 1, "1", "Red Kiln", 16, 6, 10)
    ]
    assert sorted_rows(partner_monitor(spark, star)) == [
        (7, 2020, 12, 2, 10, None),
        (7, 2021, 1, 1, 7, -3),
        (8, 2020, 12, 0, 0, None),
        (8, 2021, 1, 1, 9, 9),
    ]


def test_launch_curve_assigns_day_before_release_to_week_minus_one(spark, star):
    assert sorted_rows(game_launch_curve(spark, star)) == [
        ("1", -1, 1, 1, 6, 6),
        ("1", 0, 2, 2, 16, 22),
    ]


def test_median_is_interpolated_for_even_row_count(spark, star):
    assert sorted_rows(video_quality_profile(spark, star)) == [
        (None, False, 1, 0, None, None, None),
        (None, True, 4, 1, 450.0, 350.0, 6.5),
    ]


def test_followers_are_counted_once_per_month_and_ties_share_rank(spark, star):
    assert sorted_rows(followers_by_broadcaster_month(spark, star)) == [
        (2020, 12, 7, 30, 1, 1.0),
        (2021, 1, 7, 30, 1, 0.6),
        (2021, 1, 8, 10, 2, 0.2),
        (2021, 1, 9, 10, 2, 0.2),
    ]


def test_marts_count_distinct_days_and_compute_monthly_view_share(spark, star):
    assert sorted_rows(mart_broadcaster_month(spark, star).filter("year = 2020")) == [
        (7, 2020, 12, "ann", 30, True, 2, 2, 2, 10, 5.0, 6)
    ]
    assert sorted_rows(mart_game_month(spark, star)) == [
        ("1", 2020, 12, "Red Kiln", 1, 1, 6, 6.0, 6, 0.6),
        ("1", 2021, 1, "Red Kiln", 2, 2, 16, 8.0, 9, 1.0),
        ("2", 2020, 12, "Blue Reef", 1, 1, 4, 4.0, 4, 0.4),
        ("2", 2021, 1, "Blue Reef", 1, 1, None, None, None, None),
    ]


def test_audit_flags_orphaned_foreign_keys_but_allows_nulls(spark, star):
    failed_df = warehouse_constraint_audit(spark, star).filter("NOT passed")
    assert sorted_rows(failed_df) == [
        ("fact_streams", "foreign_key", "broadcaster_id", 6, 1, False)
    ]


def test_poll_coverage_zero_fills_days_without_polls(spark, store):
    poll_times = [
        datetime(2021, 1, 2, 17, 15),
        datetime(2021, 1, 2, 17, 15),
        datetime(2021, 1, 4),
    ]
    source = store(
        {
            SNAPSHOTS: [
                make_snapshot(captured_at=ts, batch_date=day(4)) for ts in poll_times
            ]
        }
    )
    polls = sorted_rows(poll_coverage(spark, source))
    assert [poll[1:] for poll in polls if poll[0].date() == day(3)] == [(0, 0, 0)] * 96
    assert [poll for poll in polls if poll[1]] == [
        (poll_times[0], 2, 1, 2),
        (poll_times[2], 1, 1, 0),
    ]
    assert len(polls) == 3 * 96


def test_invalid_start_times_distinguishes_impossible_dates_from_bad_formats(
    spark, store
):
    raw_times = ["2021-02-30T00:00:00Z", "noon", "noon", None]
    source = store(
        {
            SNAPSHOTS: [
                make_snapshot(),
                *(make_snapshot(stream_time=raw_time) for raw_time in raw_times),
            ]
        }
    )
    assert sorted_rows(invalid_start_times(spark, source)) == [
        (raw_times[0], "impossible", 1, day(2), day(2)),
        ("noon", "bad_format", 2, day(2), day(2)),
    ]


def test_watch_time_includes_title_aliases_and_streams_with_null_views(spark, store):
    snapshots = [
        make_snapshot(1, 8),
        make_snapshot(1, 4, game_title="RED KILN"),
        make_snapshot(2, None),
    ]
    snapshots += [
        make_snapshot(3, 12, game_title="red: kiln"),
        make_snapshot(4, 99, game_title="Unheard Of"),
    ]
    source = store({GAMES: [game()], SEARCHES: [search()], SNAPSHOTS: snapshots})
    assert sorted_rows(game_watch_time(spark, source)) == [
        ("1", day(2), "Red Kiln", 0.75, 5.0)
    ]
