import json

import pyarrow.parquet as pq
import pytest

from tests.rows import make_match_response, make_line, search, make_snapshot
from tests.support import make_arrow_table, sorted_rows
from viewmart.cli import discover_jobs, main
from viewmart.operators.constraints import ConstraintError
from viewmart.schemas import SEARCHES, SNAPSHOTS, STREAMS


@pytest.fixture
def run(warehouse, tmp_path, capsys):
    """Provide a CLI runner that passes the test warehouse via an argument file and returns stdout."""
    args_file = tmp_path / "settings"
    args_file.write_text(f"--warehouse\n{warehouse.folder.location}\n")

    def run_command(*args) -> str:
        main([f"@{args_file}", *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_creates_loads_and_queries_warehouse(spark, tmp_path, inbox, run):
    responses_file = tmp_path / "answers.json"
    responses_file.write_text(json.dumps(search(fetched_at="2021-01-02T00:00:00")))
    (inbox / "poll.txt").write_text(
        f"names\n{make_line(1, ',', views=40)}\n{make_line(2, ',', views=2)}"
    )
    (inbox / "cut.txt").write_text("names\n3,4")
    next_batch_dir = tmp_path / "later"
    next_batch_dir.mkdir()
    (next_batch_dir / "poll.txt").write_text(make_line(2, views=60))

    run("init")
    run("import", "game_searches", responses_file, "--format", "json")
    assert "cut.txt" in run("load", inbox, "--delimiter", ",", "--header")
    assert "|42" in run(
        "sql", "SELECT sum(views) FROM streams WHERE views > :least", "least=1"
    )

    run("ingest", next_batch_dir)
    run("catch-up")
    run(
        "run",
        "top_broadcasters_in_month",
        "year=2021",
        "month=1",
        "--output",
        tmp_path / "top",
    )
    assert sorted_rows(spark.read.parquet(str(tmp_path / "top"))) == [
        (1, "ann", 100, 2)
    ]
    run("run", "mart_game_month")
    assert "|100" in run("sql", "SELECT total_views FROM mart_game_month")

    with pytest.raises(FileExistsError):
        run("init")


def test_loads_streams_and_aggregates_parquet_snapshots(store, inbox, run):
    store({SEARCHES: [search()]})
    pq.write_table(
        make_arrow_table(SNAPSHOTS, [make_snapshot(1, 31), make_snapshot(2, 40)]),
        inbox / "a.parquet",
    )

    run("refresh")
    run("stage", inbox)
    assert json.loads(run("status"))["backlog"] == ["2021-01-02"]
    run("catch-up")
    run("check")
    run("refresh")
    assert "|71" in run("sql", "SELECT total_views FROM game_month_totals")

    run("stream", "game_hours", inbox)
    assert "|40" in run("sql", "SELECT peak_views FROM game_hours")
    run("refresh", "--rebuild")
    assert "/data/game_month_totals/" in run("expired", "--keep", 1)


def test_next_load_retries_search_after_outage(inbox, run, monkeypatch):
    # The search service is mocked and its URL is fake; no connection is opened.
    (inbox / "poll.txt").write_text(make_line(1, views=44))
    for response in [(503, None), (200, make_match_response(1))]:
        monkeypatch.setattr(
            "viewmart.cli.http_search", lambda url: lambda key: response
        )
        run("load", inbox, "--search-url", "https://games.invalid/{key}")
    assert "|44" in run("sql", "SELECT views FROM streams")

    (inbox / "later.txt").write_text(make_line(2, views=55))
    run("ingest", inbox)
    run("accumulate", "https://games.invalid/{key}")
    assert "|99" in run("sql", "SELECT sum(views) FROM streams")


def test_check_fails_on_foreign_key_violation(store, run):
    store({STREAMS: [{"stream_id": 1, "game_id": "gone"}]})
    with pytest.raises(
        ConstraintError, match="1 rows break foreign_key on fact_streams.game_id"
    ):
        run("check")


def test_every_job_has_docstring():
    jobs = discover_jobs()
    assert {"top_games", "upsert_streams", "fuzzy_title_match"} <= jobs.keys()
    assert all(job.__doc__ for job in jobs.values())
