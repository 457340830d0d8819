"""Column expressions that parse staged snapshots and validate them for the fact table."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    raise_error,
    when,
)

from viewmart.functions.dates import parse_timestamp

# Sentinel value the feed uses for an unknown title or language, and for "not a partner".
UNKNOWN_SENTINEL = "-1"

# The feed polls all live streams at this interval, starting at midnight.
POLL_INTERVAL_MINUTES = 15

# Fields required to load a snapshot into the fact table.
REQUIRED_FIELDS = (
    "stream_id",
    "stream_time",
    "game_title",
    "broadcaster_id",
    "broadcaster_name",
)


def parse_start_time() -> Column:
    """Parse the broadcast start time; null if ``stream_time`` is missing or invalid."""
    return parse_timestamp(col("stream_time"))


def required_batch_date() -> Column:
    """Return ``batch_date``, raising an error if it is null because deliveries are ordered by it."""
    return coalesce("batch_date", raise_error("a delivered snapshot has no batch_date"))


def has_invalid_time() -> Column:
    """Check whether ``stream_time`` is present but cannot be parsed."""
    return isnotnull("stream_time") & parse_start_time().isNull()


def has_title() -> Column:
    return expr(f"game_title IS NOT NULL AND game_title <> '{UNKNOWN_SENTINEL}'")


def has_broadcaster() -> Column:
    return expr("broadcaster_id IS NOT NULL AND broadcaster_name IS NOT NULL")


def is_complete() -> Column:
    """Check for a stream ID, broadcaster, known game title and valid start time. Never null."""
    return (
        isnotnull("stream_id")
        & has_broadcaster()
        & has_title()
        & parse_start_time().isNotNull()
    )


def rejection_reasons() -> Column:
    """Return a comma-separated reason code for each completeness check the snapshot fails."""
    failure_conditions = {
        "no_stream_id": isnull("stream_id"),
        "no_title": isnull("game_title"),
        "unknown_title": col("game_title") == UNKNOWN_SENTINEL,
        "no_broadcaster_id": isnull("broadcaster_id"),
        "no_broadcaster_name": isnull("broadcaster_name"),
        "no_time": isnull("stream_time"),
        "bad_time": has_invalid_time(),
    }
    return concat_ws(
        ",",
        *(when(condition, reason) for reason, condition in failure_conditions.items()),
    )


def normalized_language() -> Column:
    """Return the broadcaster's language in lowercase; null if unknown."""
    return lower(nullif(col("broadcaster_language"), lit(UNKNOWN_SENTINEL)))


def is_partner() -> Column:
    """Return false only for the sentinel value; a null ``partner_status`` counts as a partner."""
    return ~col("partner_status").eqNullSafe(UNKNOWN_SENTINEL)
