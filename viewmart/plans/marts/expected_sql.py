"""DuckDB reference queries that give the expected mart contents in tests."""

from viewmart.plans.loading.expected_sql import PUBLISHED_STREAMS
from viewmart.plans.reports.expected_sql import (
    STREAMS_WITH_BROADCASTER,
    STREAMS_WITH_GAME,
    STREAMS_WITH_TIME,
)

BROADCASTER_MONTHS = f"""
SELECT broadcaster_id, year, month, broadcaster_name, broadcaster_followers, partner_status,
    count(*) AS streams, count(DISTINCT game_id) AS games, count(DISTINCT day) AS active_days,
    sum(views)::BIGINT AS total_views, avg(views) AS avg_views, max(views) AS peak_views
FROM {STREAMS_WITH_BROADCASTER}
GROUP BY ALL
"""

GAME_MONTHS = f"""
SELECT *, total_views / nullif(sum(total_views) OVER (PARTITION BY year, month), 0) AS view_share
FROM (
    SELECT game_id, year, month, game_title, count(*) AS streams,
        count(DISTINCT broadcaster_id) AS broadcasters, sum(views)::BIGINT AS total_views,
        avg(views) AS avg_views, max(views) AS peak_views
    FROM {STREAMS_WITH_GAME}
    GROUP BY ALL
)
"""

EXACT_REACH = " UNION ALL ".join(
    f"""
    SELECT game_id, '{grain}' AS grain, ({period})::BIGINT AS period, count(*) AS streams,
        count(DISTINCT broadcaster_id) AS broadcasters
    FROM {STREAMS_WITH_TIME}
    WHERE game_id IS NOT NULL AND broadcaster_id IS NOT NULL
    GROUP BY ALL
    """
    for grain, period in {
        "month": "year * 100 + month",
        "year": "year",
        "all": "0",
    }.items()
)


def _game_totals_sql(fact_table: str) -> str:
    return f"""
    SELECT game_id, year, month, count(*) AS streams, sum(views)::BIGINT AS total_views,
        max(views) AS peak_views
    FROM {fact_table} JOIN dim_time USING (time_id)
    WHERE game_id IS NOT NULL
    GROUP BY ALL
    """


REFRESHED_GAME_TOTALS = f"""
SELECT rebuilt.*,
    CASE
        WHEN earlier.streams IS NULL THEN 'new'
        WHEN earlier.streams = rebuilt.streams
            AND earlier.total_views IS NOT DISTINCT FROM rebuilt.total_views
            AND earlier.peak_views IS NOT DISTINCT FROM rebuilt.peak_views THEN 'same'
        ELSE 'changed'
    END AS row_state
FROM ({_game_totals_sql(f"({PUBLISHED_STREAMS})")}) rebuilt
LEFT JOIN ({_game_totals_sql("fact_streams")}) earlier USING (game_id, year, month)
"""
