"""Fuzz test of search response parsing, with Python's JSON parser as the reference.

The response bodies are synthetic and randomly corrupted.
"""

import json
import random
import re
from datetime import date
from decimal import Decimal

from tests.rows import search
from tests.support import sorted_rows
from viewmart.plans.titles.searches import parse_first_hits
from viewmart.schemas import SEARCHES

NULL_GAME = (None,) * 5
VALID_RESULT = {
    "id": 71,
    "slug": "café",
    "released": "2020-02-29",
    "rating": 4.25,
    "ratings_count": 12,
}
MISTYPED_VALUES = [
    None,
    True,
    0,
    -7,
    2**31,
    3.0,
    0.5,
    "",
    "8",
    "TBA",
    [],
    [1],
    {},
    json.dumps(VALID_RESULT),
]


def generate_malformed_body(rng: random.Random) -> str:
    result = dict(VALID_RESULT)
    document = {
        "count": 2,
        "results": [result, rng.choice([VALID_RESULT, *MISTYPED_VALUES])],
    }
    for container in (result, document, document["results"]):
        if rng.random() < 0.25:
            key = rng.choice(list(container)) if isinstance(container, dict) else 0
            container[key] = rng.choice(MISTYPED_VALUES)
    text = json.dumps(document)
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", *'{}[]",:\\ x0\t'])
            + text[pos + rng.randrange(2) :]
        )
    return text


def expected_parsed_response(body: str) -> tuple:
    try:
        document = json.loads(body, parse_float=Decimal)
    except ValueError:
        return "bad_body", *NULL_GAME
    match document:
        case {"count": count, "results": [dict(result), *_]} if (
            type(count) is int and count > 0
        ):
            game = expected_game(*map(result.get, VALID_RESULT))
            return ("hit", *game) if game else ("no_hit", *NULL_GAME)
        case dict():
            return "no_hit", *NULL_GAME
    return "bad_body", *NULL_GAME


def expected_game(game_id, slug, released, rating, rating_count) -> tuple | None:
    has_valid_types = (
        type(game_id) is int
        and type(slug) is str
        and (released is None or re.fullmatch(r"\d{4}-\d\d-\d\d", str(released)))
        and (rating is None or type(rating) in (int, Decimal))
        and (
            rating_count is None
            or type(rating_count) is int
            and -(2**31) <= rating_count < 2**31
        )
    )
    if not has_valid_types:
        return None
    try:
        return (
            str(game_id),
            slug,
            released and date.fromisoformat(released),
            rating,
            rating_count,
        )
    except ValueError:
        return None


def test_parsing_malformed_bodies_matches_reference_parser(frame):
    rng = random.Random(11)
    bodies = [generate_malformed_body(rng) for _ in range(6000)]
    searches_df = frame(
        [search(search_id, body=body) for search_id, body in enumerate(bodies)],
        SEARCHES,
    )
    parsed_rows = [row[2:] for row in sorted_rows(parse_first_hits(searches_df))]
    assert {parsed[0] for parsed in parsed_rows} == {"hit", "no_hit", "bad_body"}
    cases = zip(bodies, parsed_rows, strict=True)
    assert [
        (body, parsed)
        for body, parsed in cases
        if parsed != expected_parsed_response(body)
    ] == []
