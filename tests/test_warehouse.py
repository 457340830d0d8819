import shutil
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.rows import game
from tests.support import sorted_rows
from viewmart import Warehouse
from viewmart.operators.constraints import ConstraintError
from viewmart.operators.merge import upsert
from viewmart.plans.loading.setup import CONSTRAINTS, drop_table, initialise
from viewmart.plans.reports.adhoc import run_sql
from viewmart.schemas import GAMES, STREAMS, Table
from viewmart.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    temporary_table,
)
from viewmart.sources.warehouse import PublishConflict

SCORES = Table(
    "scores", {"id": "int", "month": "int", "views": "int"}, ("id",), split_by="month"
)
upsert_views = partial(upsert, key="id", updates=["views"])


def test_readers_are_isolated_from_drafts_and_later_releases(warehouse, frame):
    warehouse.publish_table("notes", frame([("old",)], text="string"))
    pinned_release = warehouse.current()
    draft = warehouse.draft()
    draft.replace("notes", frame([("new",)], text="string"))
    assert sorted_rows(warehouse.current().read("notes")) == [("old",)]

    draft.publish()
    assert sorted_rows(warehouse.current().read("notes")) == [("new",)]
    assert sorted_rows(pinned_release.read("notes")) == [("old",)]


def test_failed_write_leaves_table_unchanged(warehouse, frame):
    df = warehouse.publish_table("notes", frame([("old",)], text="string"))
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.publish_table(
            "notes", df.filter(raise_error("disk on fire").isNull())
        )
    assert sorted_rows(warehouse.current().read("notes")) == [("old",)]


def test_concurrent_writes_to_same_table_conflict(warehouse, frame):
    first = warehouse.draft()
    second = warehouse.draft()
    first.replace("notes", frame([("first",)], text="string"))
    second.replace("notes", frame([("second",)], text="string"))
    first.publish()
    with pytest.raises(PublishConflict):
        second.publish()
    assert sorted_rows(warehouse.current().read("notes")) == [("first",)]


def test_concurrent_writes_to_different_tables_both_publish(warehouse, frame):
    df = warehouse.publish_table("left", frame([("old",)], text="string"))
    first, second, third = (warehouse.draft() for _ in range(3))
    first.replace("left", frame([("new",)], text="string"))
    second.replace("right", df)
    second.notes["right_written"] = True
    third.replace("left", df)

    first.publish()
    release = second.publish()
    assert (release.number, release.notes) == (3, {"right_written": True})
    assert sorted_rows(release.read("left").union(release.read("right"))) == [
        ("new",),
        ("old",),
    ]
    with pytest.raises(PublishConflict, match="changed left first"):
        third.publish()


def test_draft_created_before_reset_cannot_publish(warehouse):
    warehouse.draft().publish()
    stale_draft = warehouse.draft()
    warehouse.draft(empty=True).publish()
    with pytest.raises(PublishConflict, match="reset"):
        stale_draft.publish()


def test_append_returns_new_rows_and_compacts_partition_folders(
    warehouse, frame, monkeypatch
):
    monkeypatch.setattr("viewmart.sources.warehouse.MAX_FOLDERS", 3)
    draft = warehouse.draft()
    rows = [(row_id, 1, 0) for row_id in range(5)]
    for row in rows:
        assert sorted_rows(draft.append(SCORES, frame([row], **SCORES.columns))) == [
            row
        ]
        assert len(draft.paths(SCORES)) <= 3
    assert sorted_rows(draft.read(SCORES)) == rows


def test_only_folders_unreferenced_by_retained_releases_expire(warehouse, store):
    games_df = store({GAMES: [game()]}).read(GAMES)
    for name in ("untouched", "games", "games"):
        warehouse.publish_table(name, games_df)
    warehouse.draft().replace("unfinished", games_df)
    assert warehouse.expired_folders(keep=2) == []
    assert warehouse.expired_folders(keep=1) == warehouse.release(3).paths(GAMES)


def test_temporary_table_cleans_up_only_its_own_files_on_failure(frame):
    df = frame([("text",)], text="string")
    materialized_df = materialize(df, "lasting")
    with pytest.raises(OSError, match="outage"), temporary_table(df) as temp_df:
        files = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
        assert files and all(file.exists() for file in files)
        raise OSError("made-up outage")
    assert not any(file.exists() for file in files)
    assert materialized_df.count() == df.count() == 1


def test_finds_latest_release_for_any_history_length(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.current()
    for release_number in range(1, 19):
        warehouse.draft().publish()
        assert warehouse.latest() == release_number


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, frame):
    draft = Warehouse(spark, str(tmp_path / "split")).draft()
    draft.replace(SCORES, frame([(1, 1, 10), (2, 2, 20), (3, 3, 30)], **SCORES.columns))
    before = draft.publish()

    draft = before.warehouse.draft()
    draft.merge(SCORES, frame([(1, 4, 11), (5, 5, 50)], **SCORES.columns), upsert_views)
    after = draft.publish()
    assert sorted_rows(after.read(SCORES)) == [
        (1, 1, 11),
        (2, 2, 20),
        (3, 3, 30),
        (5, 5, 50),
    ]
    assert after.parts_changed_since(before, SCORES) == {"1", "5"}


def test_merge_skips_key_lookup_in_partitions_already_being_rewritten(
    warehouse, frame, monkeypatch
):
    draft = warehouse.draft()
    draft.replace(
        SCORES, frame([(1, 1, 10), (2, 2, 20), (None, 2, 0)], **SCORES.columns)
    )
    scanned_partitions = []
    original_parts_holding = draft.parts_holding

    def spy_parts_holding(table, df):
        scanned_partitions.extend(
            path.split("/")[-2] for path in df.inputFiles() if "/scores/" in path
        )
        return original_parts_holding(table, df)

    monkeypatch.setattr(draft, "parts_holding", spy_parts_holding)
    draft.merge(SCORES, frame([(1, 2, 11), (2, 2, 21)], **SCORES.columns), upsert_views)
    assert scanned_partitions == ["stored_part=1"]
    draft.merge(SCORES, frame([], **SCORES.columns), upsert_views)
    assert sorted_rows(draft.read(SCORES)) == [(None, 2, 0), (1, 1, 11), (2, 2, 21)]


def test_table_is_partitioned_from_first_write(warehouse, store, frame):
    store({SCORES: [{"id": 1, "month": 1, "views": 10}]})
    draft = warehouse.draft()
    draft.merge(SCORES, frame([(2, 2, 20)], **SCORES.columns), upsert_views)
    assert set(draft.parts_of(SCORES)) == {"1", "2"}
    draft.append(SCORES, frame([(3, 3, 30)], **SCORES.columns))
    assert set(draft.parts_of(SCORES)) == {"1", "2", "3"}
    assert sorted_rows(draft.read(SCORES)) == [(1, 1, 10), (2, 2, 20), (3, 3, 30)]


def test_modified_table_no_longer_references_source_location(
    spark, tmp_path, warehouse, store
):
    source_df = store({GAMES: [game("1")]}).read(GAMES)
    draft = warehouse.draft()
    draft.append(GAMES, source_df.withColumn("game_id", lit("2")))
    draft.publish()

    copy_path = shutil.copytree(tmp_path / "warehouse", tmp_path / "copy [1]")
    games_df = Warehouse(spark, str(copy_path)).current().read(GAMES)
    assert sorted_rows(games_df.select("game_id")) == [("1",), ("2",)]
    assert all("/copy" in path for path in games_df.inputFiles())


def test_reinitialising_requires_reset_and_preserves_earlier_releases(warehouse, store):
    old_release = store({GAMES: [game()]})
    with pytest.raises(FileExistsError):
        initialise(warehouse)
    reset_release = initialise(warehouse, reset=True)
    assert (reset_release.read(GAMES).count(), old_release.read(GAMES).count()) == (
        0,
        1,
    )
    assert reset_release.notes[CONSTRAINTS]["streams"]["foreign_keys"] == {
        "broadcaster_id": "broadcasters",
        "game_id": "games",
        "time_id": "time",
    }


def test_dimension_cannot_be_dropped_before_fact_table(warehouse, store):
    store({GAMES: [game()], STREAMS: []})
    with pytest.raises(ConstraintError, match="streams depends on games"):
        drop_table(warehouse, "games")
    concurrent_draft = warehouse.draft()
    for name in ("streams", "games", "never_created"):
        drop_table(warehouse, name)
    assert concurrent_draft.publish().parts == {}


def test_sql_binds_parameters_and_reads_pinned_release(spark, store):
    pinned_release = store(
        {GAMES: [game("1", "it's {x}"), game("2", "other"), game("3", "it's {x}")]}
    )
    store({GAMES: []})
    query = """WITH named AS (SELECT * FROM games WHERE game_title = :title)
        SELECT game_id, '{x}' FROM named ORDER BY game_id DESC -- newest first"""
    assert run_sql(pinned_release, query, {"title": "it's {x}"}).collect() == [
        ("3", "{x}"),
        ("1", "{x}"),
    ]
    assert run_sql(pinned_release, query, {"title": "' OR '' = '"}).collect() == []
    assert not spark.catalog.tableExists("games")


def test_sql_is_read_only(store):
    with pytest.raises(PySparkException, match="PARSE_SYNTAX_ERROR"):
        run_sql(
            store({GAMES: [game()]}),
            "INSERT OVERWRITE games SELECT * FROM games LIMIT 0",
        )


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(cluster_session, "ids")

    cluster_session.conf[CHECKPOINT_SETTING] = "hdfs:///shared/"
    assert scratch_path(cluster_session, "ids").startswith(
        "hdfs:///shared/viewmart-app/ids-"
    )
