import random
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col
from viewmart.functions.dates import calendar_fields, hour_start, parse_timestamp
from viewmart.functions.snapshots import is_partner, normalized_language
from viewmart.functions.text import search_key, trigrams, words


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates an expression on a string column as an {input: result} dict."""

    def evaluate_expression(expression, texts, column="text"):
        df = frame([(text,) for text in texts], **{column: "string"})
        return dict(df.select(column, expression.alias("value")).collect())

    return evaluate_expression


def test_search_key_normalizes_case_and_separators_without_trimming(evaluate):
    expected = {
        "A/B; C": "a+b+c",
        " x ": "+x+",
        "C++ .: Mill": "c+++mill",
        "tab\tand space": "tab\tand space",
        "ΟΔΟΣ İÉ": "οδος+i̇é",
        "": "",
    }
    assert evaluate(search_key("text"), expected) == expected


def test_trigrams_count_code_points(evaluate):
    expected = {"ab": [], "aaaa": ["aaa"], "🎮a\n🎮": ["🎮a\n", "a\n🎮"]}
    assert evaluate(trigrams("text"), expected) == expected


def test_words_keep_letters_and_digits_of_any_script(evaluate):
    expected = {
        "Dr. Über\\Kiln™ 2": ["dr", "über", "kiln", "2"],
        "タネ 🎮": ["タネ"],
        "++": [],
    }
    assert evaluate(words("text"), expected) == expected


def test_parse_timestamp_accepts_only_strict_24_hour_format(evaluate):
    expected = {
        "2021-01-02T00:00:00Z": datetime(2021, 1, 2),
        "2021-01-02T13:05:09Z": datetime(2021, 1, 2, 13, 5, 9),
        "2021-03-14T02:30:00Z": datetime(2021, 3, 14, 2, 30),
        "2021-02-29T00:00:00Z": None,
        "2021-01-02T24:00:00Z": None,
        "2021-01-02 13:05:09": None,
        " 2021-01-02T13:05:09Z": None,
        "２０２１-01-02T13:05:09Z": None,
    }
    assert evaluate(parse_timestamp(col("text")), expected) == expected


def test_calendar_fields_use_iso_week_calendar_year_and_sunday_based_weekday(frame):
    timestamps_df = frame(
        [(datetime(2021, 1, 1, 13),), (datetime(2021, 1, 3),)], at="timestamp_ntz"
    )
    rows = (
        timestamps_df.withColumns(calendar_fields("at"))
        .orderBy("at")
        .drop("at")
        .collect()
    )
    assert [row.asDict() for row in rows] == [
        {"hour": 13, "day": 1, "week": 53, "month": 1, "year": 2021, "weekday": 5},
        {"hour": 0, "day": 3, "week": 53, "month": 1, "year": 2021, "weekday": 0},
    ]


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(frame):
    timestamps_df = frame([(datetime(2021, 3, 14, 2, 45, 1, 7),)], at="timestamp_ntz")
    assert timestamps_df.select(hour_start(col("at"))).first()[0] == datetime(
        2021, 3, 14, 2
    )


def test_unknown_sentinel_requires_exact_match(evaluate):
    statuses = {"-1": False, " -1": True, "false": True, None: True}
    languages = {"-1": None, " PT-br": " pt-br", None: None}
    assert evaluate(is_partner(), statuses, "partner_status") == statuses
    assert (
        evaluate(normalized_language(), languages, "broadcaster_language") == languages
    )
