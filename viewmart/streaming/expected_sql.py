"""DuckDB reference queries that define the expected output of the streaming jobs in tests."""

from viewmart.plans.loading import expected_sql as loading
from viewmart.plans.titles import expected_sql as titles

FINAL_BEST_SNAPSHOTS = loading.BEST_SNAPSHOTS

APPENDED_TIMES = loading.NEW_TIMES

CURRENT_CATALOG = titles.CURRENT_ENTRIES

BROADCASTERS_AFTER_DELIVERIES = (
    f"WITH {loading.DAILY_BATCHES_CTE} {loading.BROADCASTERS_AFTER_BATCHES}"
)

STREAMS_AFTER_DELIVERIES = (
    f"WITH {loading.DAILY_BATCHES_CTE} {loading.STREAMS_AFTER_BATCHES}"
)

GAME_HOURS = """
SELECT game_id, date_trunc('hour', captured_at) AS hour_start, count(*) AS snapshots,
    avg(views) AS avg_views, max(views) AS peak_views
FROM (SELECT DISTINCT stream_id, captured_at, game_title, views FROM stream_snapshots)
JOIN (SELECT game_title, min(game_id) AS game_id FROM dim_games GROUP BY ALL) USING (game_title)
WHERE stream_id IS NOT NULL AND game_title <> '-1'
GROUP BY ALL
"""
