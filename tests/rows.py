"""Test row factories with sensible defaults, so each test specifies only the relevant fields."""

import json
from datetime import date, datetime

from viewmart.schemas import SNAPSHOT_FIELDS

START_TIME = datetime(2021, 1, 2, 17, 5, 9)


def day(day_of_month: int) -> date:
    return date(2021, 1, day_of_month)


def make_snapshot(
    stream_id: int | None = 1, views: int | None = 5, **overrides
) -> dict:
    return {
        "stream_id": stream_id,
        "views": views,
        "stream_time": "2021-01-02T17:05:09Z",
        "game_title": "Red Kiln",
        "broadcaster_id": 7,
        "broadcaster_name": "ann",
        "broadcaster_followers": 10,
        "partner_status": "-1",
        "broadcaster_language": "EN",
        "captured_at": datetime(2021, 1, 2, 17, 15),
        "batch_date": day(2),
    } | overrides


def make_line(stream_id: object = 1, delimiter: str = "\t", **overrides) -> str:
    row = make_snapshot(stream_id, **overrides)
    return delimiter.join(str(row.get(name, "")) for name in SNAPSHOT_FIELDS)


def stream(stream_id: int | None = 1, views: int | None = 5, **overrides) -> dict:
    keys = {
        "stream_id": stream_id,
        "broadcaster_id": 7,
        "game_id": "1",
        "time_id": START_TIME,
    }
    return keys | {"views": views} | overrides


def game(game_id: str = "1", game_title: str = "Red Kiln", **overrides) -> dict:
    return {
        "game_id": game_id,
        "game_slug": f"game-{game_id}",
        "game_title": game_title,
    } | overrides


def make_broadcaster(
    broadcaster_id: int = 7, broadcaster_name: str = "ann", **overrides
) -> dict:
    return {
        "broadcaster_id": broadcaster_id,
        "broadcaster_name": broadcaster_name,
    } | overrides


def make_match_response(game_id: int) -> str:
    return json.dumps(
        {"count": 1, "results": [{"id": game_id, "slug": f"game-{game_id}"}]}
    )


def search(
    search_id: int = 1, search_key: str = "red+kiln", game_id: int = 1, **overrides
) -> dict:
    response = {
        "fetched_at": START_TIME,
        "status_code": 200,
        "body": make_match_response(game_id),
    }
    return {"search_id": search_id, "search_key": search_key} | response | overrides
