"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.awkward_tables import make_time_row
from tests.rows import START_TIME, make_broadcaster, game, search, make_snapshot, stream
from tests.support import get_sample_dir, sorted_rows
from viewmart.operators.merge import merge_matching_rows, upsert
from viewmart.operators.skew import skew_join
from viewmart.plans.loading.batches import get_rows_to_validate
from viewmart.plans.loading.broadcasters import latest_broadcasters
from viewmart.plans.loading.cumulative import load_with_lookup_retries
from viewmart.plans.loading.streams import best_stream_snapshot, build_fact_rows
from viewmart.plans.marts.refresh import recompute_groups
from viewmart.plans.quality.constraints import fk_violations, warehouse_constraint_audit
from viewmart.plans.quality.feed import poll_coverage
from viewmart.plans.quality.outcomes import stream_load_outcomes
from viewmart.plans.reports.games import game_peak_audience, trending_games
from viewmart.plans.reports.leaderboards import (
    top_broadcasters,
    top_broadcasters_in_month,
    top_games,
    top_games_on_day,
)
from viewmart.plans.reports.partners import partner_monitor, top_non_partners
from viewmart.plans.reports.periods import (
    followers_by_game_period,
    views_by_broadcaster_period,
    views_by_game_period,
)
from viewmart.plans.staging.deliveries import stage_deliveries
from viewmart.plans.titles.searches import unmatched_titles
from viewmart.schemas import (
    BROADCASTERS,
    DIMENSIONS,
    GAMES,
    SEARCHES,
    SNAPSHOTS,
    STAR,
    STREAMS,
    TIME,
)
from viewmart.sources.tables import create_working_copy
from viewmart.sources.warehouse import Draft


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture
def explain(capsys):
    def get_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def plan(spark, explain, job):
    return explain(job(spark, get_sample_dir("sf0.001")))


@parametrize_jobs(
    fk_violations,
    partner_monitor,
    poll_coverage,
    stream_load_outcomes,
    top_games_on_day,
    trending_games,
    unmatched_titles,
    warehouse_constraint_audit,
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(plan):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


@parametrize_jobs(
    best_stream_snapshot, latest_broadcasters, top_non_partners, game_peak_audience
)
def test_window_group_limit_is_applied_before_shuffle(plan):
    assert re.search("WindowGroupLimit .*Partial", plan)


@parametrize_jobs(top_broadcasters, top_games)
def test_top_n_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@parametrize_jobs(unmatched_titles)
def test_response_json_is_parsed_once_despite_filter_on_outcome(plan):
    assert plan.count("from_json(ArrayType") == plan.count("from_json(StructField") == 1


@parametrize_jobs(top_broadcasters_in_month, top_games_on_day)
def test_both_period_bounds_are_pushed_down_to_fact_scan(spark, explain, job):
    plan = explain(job(spark, get_sample_dir("sf0.001")), "formatted")
    pushed_filters = re.search(r"fact_streams.parquet\]\nPushedFilters: (.*)", plan)[1]
    assert all(
        f"{comparison}ThanOrEqual(time_id,2020-12" in pushed_filters
        for comparison in ("Greater", "Less")
    )


@pytest.fixture
def stored(spark):
    return create_working_copy(spark, get_sample_dir("sf0.001"), None, *STAR).current()


def test_refresh_filters_streams_before_aggregating(stored, frame, explain, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    groups_df = frame([("1", 2020, 12)], game_id="string", year="int", month="int")
    plan_above_agg, _, plan_below_agg = explain(
        recompute_groups(stored, groups_df)
    ).partition("partial_sum(views")
    assert "Join" not in plan_above_agg and re.search(
        r"Join \[group#.*LeftSemi", plan_below_agg
    )


def test_load_validates_only_keys_in_batch(stored, frame, explain, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch_dfs = (
        frame([stream()], STREAMS),
        frame([make_snapshot()], SNAPSHOTS),
        frame([], GAMES),
    )
    dfs_to_validate = get_rows_to_validate(stored, *batch_dfs)
    for table in DIMENSIONS:
        assert "LeftSemi" in explain(dfs_to_validate[table])
        assert dfs_to_validate[table].count() <= 1 < stored.read(table).count()


def test_small_merge_shuffles_only_matching_existing_rows(stored, frame, explain):
    merge_fn = partial(upsert, key="stream_id", updates=["views"])
    merged_df = merge_matching_rows(
        stored.read(STREAMS), frame([stream()], STREAMS), STREAMS.key, merge_fn
    )
    passthrough_plan, _, merge_plan = explain(merged_df).partition("FullOuter")
    assert "hashpartitioning" not in passthrough_plan
    assert re.search("BroadcastHashJoin .* LeftSemi", merge_plan)


def test_large_merge_shuffles_existing_rows_once(frame, explain, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    existing_df = frame(
        [(1, 1), (1, 2), (2, 3), (None, 4), (None, 4)], id="int", views="int"
    )
    incoming_df = frame([(1, 9), (3, None)], id="int", views="int")
    merged_df = merge_matching_rows(
        existing_df, incoming_df, ["id"], partial(upsert, key="id", updates=["views"])
    )
    assert sorted_rows(merged_df) == [
        (None, 4),
        (None, 4),
        (1, 9),
        (1, 9),
        (2, 3),
        (3, None),
    ]
    assert re.search(r"ReusedExchange \[id#\d+, views#", explain(merged_df))


def test_report_prunes_unused_columns(spark, explain):
    plan = explain(top_games(spark, get_sample_dir("sf0.001")), "formatted")
    assert "ReadSchema: struct<game_id:string,time_id:timestamp_ntz>" in plan


def test_skew_join_splits_hot_key_when_lookup_is_aggregated(spark, explain, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20kb",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20kb",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    ids_df = spark.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    totals_df = joined_df.agg(count("*"), F.max("payload"), F.max("count"))
    assert totals_df.collect()[0][::2] == (90_000, 30_000)
    assert "skew=true" in explain(totals_df)


def test_report_with_self_join_scans_fact_once(spark, explain):
    trending_df = trending_games(spark, get_sample_dir("sf0.001"))
    trending_df.collect()
    final_plan = explain(trending_df).partition("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[\S*views#", final_plan)) == 1


@pytest.fixture
def period_tasks(spark, warehouse, store, explain, tmp_path):
    """Return a helper giving the minimum number of tasks that expand N fact rows by period type."""
    store(
        {
            GAMES: [game()],
            BROADCASTERS: [make_broadcaster()],
            TIME: [make_time_row(START_TIME)],
        }
    )

    def count_tasks(job, num_streams: int) -> int:
        path = str(tmp_path / f"streams-{num_streams}")
        draft = warehouse.draft()
        spark.range(num_streams).toDF("stream_id").write.parquet(path)
        draft.borrow(STREAMS, [path])
        plan_below_stack = explain(job(spark, draft)).partition("Generate stack")[2]
        shuffle = re.search(
            r"Exchange hashpartitioning\(.*, (\d+)\), (\w+)", plan_below_stack
        )
        return int(shuffle[1]) if shuffle[2] == "REPARTITION_BY_NUM" else 1

    return count_tasks


def test_followers_by_period_parallelism_scales_with_fact_size(period_tasks):
    for num_streams in (1_000_000, 4_000_000):
        assert (
            num_streams / period_tasks(followers_by_game_period, num_streams) < 100_000
        )


@parametrize_jobs(views_by_broadcaster_period, views_by_game_period)
def test_views_by_period_parallelism_scales_with_fact_size(period_tasks, job):
    for num_streams in (1_000_000, 4_000_000):
        assert num_streams / period_tasks(job, num_streams) < 100_000


def test_daily_load_joins_dimensions_without_broadcast(
    spark, warehouse, store, frame, explain, monkeypatch
):
    dimension_rows = {
        GAMES: [game()],
        BROADCASTERS: [make_broadcaster()],
        TIME: [make_time_row(START_TIME)],
    }
    source = store(dimension_rows | {SEARCHES: [search()]})
    snapshots_df = frame([make_snapshot()], SNAPSHOTS)
    stage_deliveries(warehouse, snapshots_df)
    written_dfs, original_write = {}, Draft._write

    def record_and_write(draft, table, df, *partition_by):
        written_dfs[table.name] = df
        return original_write(draft, table, df, *partition_by)

    monkeypatch.setattr(Draft, "_write", record_and_write)
    assert (
        load_with_lookup_retries(spark, source, warehouse.folder.location).count() == 1
    )
    for table_name in (
        "broadcasters",
        "games",
        "time",
        "search_requests",
        "skipped_titles",
    ):
        assert "BroadcastExchange" not in explain(written_dfs[table_name]), table_name
    assert "BroadcastExchange" not in explain(
        build_fact_rows(snapshots_df, source.read(GAMES))
    )
