"""Strict date parsing and calendar arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    dayofweek,
    expr,
    hour,
    make_dt_interval,
    month,
    regexp_extract,
    regexp_replace,
    weekofyear,
    when,
    year,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# SQL expression for the period key at each grain, over the time dimension's columns. The week
# key combines the calendar year with the ISO week, as stored in the dimension.
PERIOD_EXPRESSIONS = {
    "year": "year",
    "month": "year * 100L + month",
    "week": "year * 100L + week",
    "day": "year * 10000L + month * 100L + day",
    "hour": "hour",
    "weekday": "weekday",
}


def parse_timestamp(text: Column) -> Column:
    """Text exactly like ``2021-01-02T17:05:09Z`` as UTC wall clock; null for anything else."""
    matches_format = text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z")
    return when(matches_format, text.substr(1, 19).try_cast("timestamp_ntz"))


def matches_timestamp_format(text: Column) -> Column:
    """Check that text matches the timestamp format, without validating the date or time values."""
    return text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z")


def parse_date(text: Column) -> Column:
    """Parse the exact format ``2021-01-02`` as a date; null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_filename_timestamp(filename: Column) -> Column:
    """Parse a filename timestamp like ``20210102T1715`` or ``2021-01-02-17-15``, else return null."""
    timestamp_text = regexp_extract(
        filename, r"(?<!\d)\d{4}-?\d\d-?\d\d[T_-]\d\d-?\d\d", 0
    )
    digits = regexp_replace(timestamp_text, r"\D", "")
    return parse_timestamp(
        regexp_replace(digits, "(....)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:00Z")
    )


def calendar_fields(timestamp_col: str) -> dict[str, Column]:
    """Derive the time dimension's attributes. Weeks are ISO weeks; weekdays start at Sunday = 0."""
    return {
        "hour": hour(timestamp_col),
        "day": dayofmonth(timestamp_col),
        "week": weekofyear(timestamp_col),
        "month": month(timestamp_col),
        "year": year(timestamp_col),
        "weekday": dayofweek(timestamp_col) - 1,
    }


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would use the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def month_index() -> Column:
    """Combine ``year`` and ``month`` into an index that increases by one each month."""
    return expr("year * 12L + month")


def explode_periods() -> Column:
    """Unpivot a row's calendar fields into one (``grain``, ``period``) row per grain."""
    stack_args = ", ".join(
        f"'{grain}', bigint({period})" for grain, period in PERIOD_EXPRESSIONS.items()
    )
    return expr(f"stack({len(PERIOD_EXPRESSIONS)}, {stack_args})").alias(
        "grain", "period"
    )
