"""Small input tables sampled from edge-case values to produce many ties, nulls and key conflicts.

All data here, including the malformed lines and response bodies, is synthetic.
"""

import json
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

from viewmart import schemas
from viewmart.schemas import Table

TITLES = [
    *(
        "Red Kiln",
        "red kiln",
        "Red: Kiln",
        " Red Kiln ",
        "Red Kiln 2",
        "Red Kiln II",
        "Rde Kiln",
    ),
    *(
        "Blue/Reef",
        "blue reef",
        "lue Reef",
        "Blue Reef",
        'The "Pale" Mill',
        "Back\\slash",
    ),
    *(
        "Über Café",
        "uber cafe",
        "タネデチ Saga",
        "🎮 Saga",
        "🎮🎮 Saga",
        "ab",
        "x",
        "",
        " ",
        "a+b",
    ),
    "Long " + "quiet harbor " * 150,
    "Long " + "quiet harbor " * 149 + "quiet harbour ",
]
GAME_IDS = ["1", "10", "9", "012", "12", "77", "100", "2", "3", "4", "5", "6", "7", "8"]
BROADCASTER_IDS = [-5, 0, *range(1, 22), 2**40]
NAMES = ["ann", "Ann", "ann ", "bo", "çelik", "", "🎮", "￮"]
LANGUAGES = ["en", "EN", " pt-BR", "-1", "", None]
STATUSES = ["-1", "-1", "True", "true", "", " -1", None]
RESOLUTIONS = ["1280x720", "640x360", "-1", None]
VIEW_COUNTS = [0, 0, 1, 1, 2, 7, 500, -3, 2**33, None]
BITRATES = [0, 1, -40, 800_000, 800_001, 2_500_000, 2**45, None]

STORED_TIMESTAMPS = [
    datetime(2019, 11, 30, 23, 59, 59),
    datetime(2019, 12, 31, 13, 0),
    datetime(2020, 1, 1),
    datetime(2020, 3, 8, 2, 30),
    datetime(2020, 11, 1, 1, 30),
    datetime(2020, 12, 6, 12, 0),
    datetime(2020, 12, 26),
    datetime(2020, 12, 26, 18, 4, 5),
]
TIMESTAMP_STRINGS = [
    *("2020-12-26T00:00:00Z", "2021-01-01T13:05:09Z", "2021-01-03T23:59:59Z") * 6,
    *("2021-03-14T02:30:00Z", "2020-02-29T00:00:00Z", "1582-10-10T00:00:00Z"),
    *("0001-01-01T00:00:00Z", "9999-12-31T23:59:59Z"),
    *(
        "0000-01-01T00:00:00Z",
        "2021-02-29T00:00:00Z",
        "2021-01-01T24:00:00Z",
        "2021-1-1T1:00:00Z",
    ),
    *(
        "2021-01-01T00:00:60Z",
        "2021-01-01T00:00:00",
        "2021-01-01T00:00:00Z\n",
        "-1",
        "",
        None,
    ),
]
POLL_TIMES = [
    datetime(2021, 3, 12, 23, 30) + timedelta(minutes=15 * n)
    for n in (0, 1, 2, 3, 108, 500)
]
BATCH_DATES = [date(2021, 3, 13), date(2021, 3, 14), date(2021, 3, 20)]

RELEASE_DATE_STRINGS = [
    "2020-12-27",
    "2019-01-01",
    "1500-01-01",
    "2021-02-30",
    "2020-1-1",
    "TBA",
    None,
]
EDGE_CASE_FIELDS = [
    *({"id": value} for value in ("5", 5.5, None, -4)),
    *({"slug": value} for value in (5, None, "")),
    *({"released": text} for text in RELEASE_DATE_STRINGS),
    *(
        {"released": 20200101},
        {"rating": "4"},
        {"rating": None},
        {"rating": 4},
        {"rating": 1e-3},
    ),
    *(
        {"ratings_count": 2**31},
        {"ratings_count": 3.5},
        {"ratings_count": True},
        {"rating": [1]},
    ),
]
EDGE_CASE_BODIES = [
    *(
        None,
        "",
        "null",
        "[]",
        "{}",
        "7",
        "<html>gone</html>",
        '{"count":1,"results":[{"id":1,',
    ),
    '{"count":1,"results":[{"id":1,"slug":"a"}]} trailing',
    '{"count":1,"results":[{"id":1,"slug":"a"}]}]',
    '[{"count":1,"results":[{"id":1,"slug":"a"}]}]',
    "{'count':1,'results':[{'id':1,'slug':'a'}]}",
    '{"count":0,"results":[{"id":1,"slug":"a"}]}',
    '{"count":"1","results":[{"id":1,"slug":"a"}]}',
    '{"count":2,"results":[null,{"id":1,"slug":"a"}]}',
    '{"count":2,"results":[{"id":1,"slug":"a"},7,{"id":"x"}],"next":{"id":[]}}',
    ' {"results":[{"slug":"caf\\u00e9","id":1}],"count":9} ',
    *('{"count":3,"results":[]}', '{"count":1,"results":{"id":1,"slug":"a"}}'),
]
VALID_INTEGERS = [
    "",
    "0",
    "-0",
    "+7",
    " 12 ",
    "0" * 30 + "5",
    "2147483647",
    "-2147483648",
]
INVALID_INTEGERS = [
    " ",
    "+",
    "1.0",
    "1e3",
    "1,204",
    "n/a",
    "- 1",
    "１２",
    "7 ",
    str(2**63),
]
FILE_NAMES = [
    "a.txt",
    "B.TSV",
    "_Under.txt",
    "_k=v",
    ".hidden",
    "with space %41+.txt",
    "é[1]*{x}",
]


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    return {
        schemas.SNAPSHOTS: _generate_snapshots(rng),
        schemas.SNAPSHOT_LINES: _generate_lines(rng),
        schemas.SEARCHES: _generate_searches(rng),
        schemas.CATALOG: _generate_catalog(rng),
        schemas.TITLE_REVIEWS: _generate_verdicts(rng),
        schemas.GAMES: _generate_games(rng),
        schemas.BROADCASTERS: _generate_broadcasters(rng),
        schemas.TIME: [make_time_row(timestamp) for timestamp in STORED_TIMESTAMPS],
        schemas.STREAMS: [
            _stream(rng, stream_id, dangling=True) for stream_id in range(30, 330)
        ],
        schemas.PENDING_STREAMS: _generate_pending(rng),
    }


def make_time_row(timestamp: datetime) -> dict:
    return {
        "time_id": timestamp,
        "hour": timestamp.hour,
        "day": timestamp.day,
        "week": timestamp.isocalendar().week,
        "month": timestamp.month,
        "year": timestamp.year,
        "weekday": timestamp.isoweekday() % 7,
    }


def _random_row(rng: random.Random, **column_values) -> dict:
    return {column: rng.choice(values) for column, values in column_values.items()}


def _random_snapshot(rng: random.Random) -> dict:
    return _random_row(
        rng,
        stream_id=[*range(60), None],
        views=VIEW_COUNTS,
        stream_time=TIMESTAMP_STRINGS,
        game_title=[*TITLES, "-1", None],
        broadcaster_id=[*BROADCASTER_IDS, None],
        broadcaster_name=[*NAMES, None],
        delay_setting=[0, 30, None],
        broadcaster_followers=[0, 0, 5, 5, 9] * 4 + [None],
        partner_status=STATUSES,
        broadcaster_language=LANGUAGES,
        broadcaster_total_views=[-1, 3, None],
        playback_bitrate=BITRATES,
        source_resolution=RESOLUTIONS,
        captured_at=POLL_TIMES,
        batch_date=BATCH_DATES,
    )


def _generate_snapshots(rng: random.Random) -> list[dict]:
    rows = [_random_snapshot(rng) for _ in range(500)]
    return rows + [row | _random_row(rng, batch_date=BATCH_DATES) for row in rows[:80]]


def _generate_lines(rng: random.Random) -> list[dict]:
    def line(**overrides: str) -> str:
        row = (
            _random_snapshot(rng)
            | _random_row(rng, delay_setting=VALID_INTEGERS)
            | overrides
        )
        fields = (row.get(name) for name in schemas.SNAPSHOT_FIELDS)
        return "\t".join(
            "" if field is None else str(field) for field in fields
        ).replace("\n", "")

    files = {name: [line() for _ in range(25)] for name in FILE_NAMES}
    files["resent.txt"] = files["a.txt"]
    files["reversed.txt"] = files["a.txt"][::-1]
    files["edges.txt"] = [
        "\t" * 15,
        line(views=str(2**63 - 1)),
        line(views=str(-(2**63))),
    ]
    files["mistyped.txt"] = [line(), *(line(views=text) for text in INVALID_INTEGERS)]
    files["_too-wide.txt"] = [
        line(),
        line(delay_setting=str(2**31), playback_bitrate="x"),
    ]
    files["blank.txt"] = [line(), "", line()]
    files["ragged.txt"] = [
        line() + "\t",
        line()[:-1],
        "\t".join(schemas.SNAPSHOT_FIELDS),
    ]
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return rng.sample(rows, len(rows))


def _generate_searches(rng: random.Random) -> list[dict]:
    def body(**overrides) -> str:
        game_id = rng.randrange(1, 14)
        result = {
            "id": game_id,
            "slug": f"game-{game_id}",
            "released": "2020-12-01",
            "rating": 4.25,
        }
        return json.dumps({"count": 1, "results": [result | overrides]})

    search_keys = sorted({re.sub("[ .,;:/]+", "+", title.lower()) for title in TITLES})
    edge_case_bodies = EDGE_CASE_BODIES + [
        body(**overrides) for overrides in EDGE_CASE_FIELDS
    ]
    responses = [(rng.choice(search_keys[2:]), 200, text) for text in edge_case_bodies]
    responses += [
        (key, rng.choice([200] * 9 + [503, None]), body()) for key in search_keys[5:]
    ]
    return [
        dict(
            zip(schemas.SEARCHES.columns, (search_id, key, POLL_TIMES[0], status, text))
        )
        for search_id, (key, status, text) in enumerate(responses)
    ]


def _generate_catalog(rng: random.Random) -> list[dict]:
    array_values = [None, [], [None], ["A"], ["a", "A", "A"], ["B", None, "A"]]
    return [
        _random_row(
            rng,
            entry_id=[entry_id],
            game_id=[*GAME_IDS[:-2], "555", "556", "557", None],
            slug=["slug", "", "other", None],
            game_name=[*TITLES, "-1", None],
            released=RELEASE_DATE_STRINGS + RELEASE_DATE_STRINGS[:3],
            rating=[Decimal("4.99"), Decimal(0), None],
            ratings_count=[0, 12, None],
            genres=array_values,
            publishers=array_values,
            updated_at=POLL_TIMES[3:],
        )
        for entry_id in range(60)
    ]


def _generate_verdicts(rng: random.Random) -> list[dict]:
    titles = [*TITLES, "-1", "Judged Only"]
    column_values = {
        "game_id": [*GAME_IDS, "555", "404"],
        "is_match": [True, False, False, False, None],
    }
    return [
        _random_row(rng, review_id=[review_id], game_title=titles, **column_values)
        for review_id in range(45)
    ]


def _generate_games(rng: random.Random) -> list[dict]:
    return [
        _random_row(
            rng,
            game_id=[game_id],
            game_slug=["stored"],
            game_title=[*TITLES[:9], "-1"],
            release_date=[
                date(2019, 12, 1),
                date(2020, 12, 27),
                date(1999, 1, 1),
                None,
            ],
            rating=[Decimal("0.5"), Decimal(4), Decimal("4.9999999999"), None],
            rating_count=[1, None],
        )
        for game_id in GAME_IDS[:-1]
    ]


def _generate_broadcasters(rng: random.Random) -> list[dict]:
    return [
        _random_row(
            rng,
            broadcaster_id=[broadcaster_id],
            broadcaster_name=NAMES,
            broadcaster_followers=[0, 0, 5, 5, -2, 100_000, 100_001, None],
            broadcaster_language=["en", "de", None],
            partner_status=[True, False, False, False, None],
        )
        for broadcaster_id in BROADCASTER_IDS[:-3]
    ]


def _stream(rng: random.Random, stream_id: int | None, dangling: bool = False) -> dict:
    return _random_row(
        rng,
        stream_id=[stream_id],
        broadcaster_id=[*(BROADCASTER_IDS if dangling else BROADCASTER_IDS[:-3]), None],
        game_id=[*(GAME_IDS if dangling else GAME_IDS[:-1]), None],
        time_id=[
            *STORED_TIMESTAMPS,
            datetime(2021, 1, 1, 13, 5, 9) if dangling else None,
            None,
        ],
        views=VIEW_COUNTS,
        delay_setting=[0, 30, -1, None],
        playback_bitrate=BITRATES,
        source_resolution=RESOLUTIONS,
    )


def _generate_pending(rng: random.Random) -> list[dict]:
    batches = [
        [_stream(rng, stream_id) for stream_id in rng.sample(range(60), 25)]
        for _ in range(8)
    ]
    batches[1] += [_stream(rng, None), _stream(rng, None)]
    batches[2] += [
        batches[2][0],
        batches[2][1],
        _stream(rng, batches[2][1]["stream_id"]),
    ]
    batches[4] += [
        _stream(rng, stream_id, dangling=True) for stream_id in range(400, 440)
    ]
    return [
        row | {"load_date": date(2021, 1, day)}
        for day, batch in enumerate(batches, start=1)
        for row in batch
    ]
