"""DuckDB reference queries that give the expected quality check results in tests."""

from viewmart.plans.loading.expected_sql import (
    BEST_SNAPSHOTS,
    CATALOG_GAMES,
    FLAGGED_PENDING,
)
from viewmart.plans.staging.expected_sql import IS_COMPLETE, START_TIME
from viewmart.plans.titles.expected_sql import TITLE_BRIDGE
from viewmart.schemas import PENDING_STREAMS, SNAPSHOT_FIELDS, STAR, Table

KEY_VIOLATIONS = """
SELECT load_date, stream_id, if(stream_id IS NULL, 'null_key', 'repeated_key') AS violation,
    count(*) AS row_count, count(DISTINCT pending_streams) AS versions
FROM pending_streams
GROUP BY load_date, stream_id
HAVING stream_id IS NULL OR count(*) > 1
"""

FOREIGN_KEY_VIOLATIONS = f"""
SELECT load_date, stream_id, broadcaster_id, game_id, time_id,
    missing_broadcaster, missing_game, missing_time
FROM ({FLAGGED_PENDING})
WHERE missing_broadcaster OR missing_game OR missing_time
"""


def _get_constraint_rules(table: Table) -> list[tuple[str, str, str]]:
    key = table.key[-1]
    is_duplicate = f"count(*) OVER (PARTITION BY {', '.join(table.key)}) > 1"
    rules = [("primary_key", key, f"{key} IS NULL OR {is_duplicate}")]
    rules += [("not_null", column, f'"{column}" IS NULL') for column in table.not_null]
    for parent in table.parents:
        (column,) = parent.key
        is_orphan = f"{column} NOT IN (SELECT {column} FROM {parent.export_name})"
        rules.append(("foreign_key", column, f"{column} IS NOT NULL AND {is_orphan}"))
    return rules


CONSTRAINT_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table.export_name or table.name}' AS table_name, '{rule}' AS rule,
        '{column}' AS column_name, count(*) AS checked_rows,
        count(*) FILTER (broken) AS violations, violations = 0 AS passed
    FROM (SELECT {is_violation} AS broken FROM {table.export_name or table.name})
    """
    for table in (*STAR, PENDING_STREAMS)
    for rule, column, is_violation in _get_constraint_rules(table)
)

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT batch_date, '{column}' AS column_name,
        column_name IN (
            'stream_id', 'stream_time', 'game_title', 'broadcaster_id', 'broadcaster_name'
        ) AS is_required,
        count(*) AS staged_rows, count(*) FILTER ({column} IS NULL) AS null_rows,
        count(*) FILTER ({data_type == "string"} AND {column}::VARCHAR = '-1') AS sentinel_rows
    FROM stream_snapshots
    GROUP BY batch_date
    """ for column, data_type in SNAPSHOT_FIELDS.items())

DELIVERY_METRICS = f"""
SELECT batch_date, count(*) AS staged_rows, count(stream) AS complete_rows,
    count(DISTINCT title) AS titles,
    count(DISTINCT title) FILTER (title NOT IN (SELECT game_title FROM dim_games)) AS new_titles,
    count(DISTINCT who) AS broadcasters,
    count(DISTINCT who) FILTER (who NOT IN (SELECT broadcaster_id FROM dim_broadcasters))
        AS new_broadcasters,
    count(DISTINCT began) AS times,
    count(DISTINCT began) FILTER (began NOT IN (SELECT time_id FROM dim_time)) AS new_times,
    count(DISTINCT stream) AS streams,
    count(DISTINCT stream) FILTER (stream NOT IN (SELECT stream_id FROM fact_streams))
        AS new_streams
FROM (
    SELECT batch_date, nullif(game_title, '-1') AS title, {START_TIME} AS began,
        if(broadcaster_name IS NULL, NULL, broadcaster_id) AS who,
        if({IS_COMPLETE}, stream_id, NULL) AS stream
    FROM stream_snapshots
)
GROUP BY batch_date
"""

NAME_CONFLICTS = """
SELECT broadcaster_id, staged.broadcaster_name, dim_broadcasters.broadcaster_name AS stored_name,
    snapshots, first_seen, last_seen
FROM (
    SELECT broadcaster_id, broadcaster_name, count(*) AS snapshots,
        min(captured_at) AS first_seen, max(captured_at) AS last_seen
    FROM stream_snapshots
    WHERE broadcaster_id IS NOT NULL AND broadcaster_name IS NOT NULL
    GROUP BY ALL
) staged
LEFT JOIN dim_broadcasters USING (broadcaster_id)
QUALIFY count(*) OVER (PARTITION BY broadcaster_id) > 1 OR staged.broadcaster_name <> stored_name
"""

TITLE_CONFLICTS = """
SELECT game_id, game_title, count(*) OVER namesakes AS games,
    game_id = min(game_id) OVER namesakes AS is_chosen, coalesce(streams, 0) AS staged_streams
FROM dim_games
LEFT JOIN (
    SELECT game_title, count(DISTINCT stream_id) AS streams FROM stream_snapshots GROUP BY ALL
) USING (game_title)
WINDOW namesakes AS (PARTITION BY game_title)
QUALIFY games > 1
"""

LOAD_OUTCOMES = f"""
SELECT staged.stream_id,
    CASE
        WHEN best.stream_id IS NULL THEN 'incomplete'
        WHEN game_title NOT IN (SELECT game_title FROM dim_games) THEN 'no_game'
        WHEN fact.stream_id IS NULL THEN 'inserted'
        WHEN fact.views IS NOT DISTINCT FROM best.views THEN 'unchanged'
        ELSE 'updated'
    END AS outcome,
    fact.views AS stored_views, best.views AS staged_views
FROM (SELECT DISTINCT stream_id FROM stream_snapshots WHERE stream_id IS NOT NULL) staged
LEFT JOIN ({BEST_SNAPSHOTS}) best ON best.stream_id = staged.stream_id
LEFT JOIN fact_streams fact ON fact.stream_id = staged.stream_id
"""

ALIAS_LOSSES = f"""
WITH bridge AS ({TITLE_BRIDGE})
SELECT game_id, main_title, count(*) FILTER (is_main) AS kept_streams,
    count(*) FILTER (NOT is_main) AS lost_streams,
    count(DISTINCT game_title) FILTER (NOT is_main) AS lost_titles,
    (sum(views) FILTER (NOT is_main))::BIGINT AS lost_views
FROM ({BEST_SNAPSHOTS})
JOIN bridge USING (game_title)
JOIN (SELECT game_id, game_title AS main_title FROM bridge WHERE is_main) USING (game_id)
GROUP BY game_id, main_title
HAVING lost_streams > 0
"""

INVALID_TIME_TEXTS = rf"""
SELECT stream_time,
    if(stream_time SIMILAR TO '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ', 'impossible', 'bad_format')
        AS fault,
    count(*) AS snapshots, min(batch_date) AS first_delivery, max(batch_date) AS last_delivery
FROM stream_snapshots
WHERE stream_time IS NOT NULL AND {START_TIME} IS NULL
GROUP BY stream_time
"""

SCHEDULED_POLLS = """
SELECT poll_time, count(captured_at) AS snapshots, count(DISTINCT stream_id) AS streams,
    count(*) FILTER (captured_at::DATE < batch_date) AS late_snapshots
FROM (
    SELECT unnest(range(first_day::TIMESTAMP, last_day + 1, INTERVAL 15 MINUTES)) AS poll_time
    FROM (SELECT min(captured_at)::DATE first_day, max(captured_at)::DATE last_day
        FROM stream_snapshots)
)
LEFT JOIN stream_snapshots ON time_bucket(INTERVAL 15 MINUTES, captured_at) = poll_time
GROUP BY poll_time
"""

CATALOG_CHANGES = f"""
SELECT game_id, kept.game_title AS stored_title, fresh.game_title AS catalog_title,
    concat_ws(',',
        if(kept.game_slug IS DISTINCT FROM fresh.game_slug, 'game_slug', NULL),
        if(kept.game_title IS DISTINCT FROM fresh.game_title, 'game_title', NULL),
        if(kept.release_date IS DISTINCT FROM fresh.release_date, 'release_date', NULL),
        if(kept.rating IS DISTINCT FROM fresh.rating, 'rating', NULL),
        if(kept.rating_count IS DISTINCT FROM fresh.rating_count, 'rating_count', NULL)
    ) AS changed_columns
FROM dim_games kept JOIN ({CATALOG_GAMES}) fresh USING (game_id)
WHERE changed_columns <> ''
"""
