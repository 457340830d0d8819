"""DuckDB reference queries that produce the expected report results for tests."""

from viewmart.plans.titles.expected_sql import CURRENT_ENTRIES, TITLE_BRIDGE

STREAMS_WITH_TIME = "fact_streams JOIN dim_time USING (time_id)"
STREAMS_WITH_GAME = f"{STREAMS_WITH_TIME} JOIN dim_games USING (game_id)"
STREAMS_WITH_BROADCASTER = (
    f"{STREAMS_WITH_TIME} JOIN dim_broadcasters USING (broadcaster_id)"
)


def _top_ten_sql(
    query: str,
    order_by: str,
    columns: str = "place, * EXCLUDE (place)",
    partition_clause: str = "",
):
    return f"""
    SELECT {columns}
    FROM (SELECT *, (row_number() OVER ({partition_clause} ORDER BY {order_by}))::INT AS place FROM ({query}))
    WHERE place <= 10
    """


TOP_BROADCASTER_MONTHS = _top_ten_sql(
    f"""
    SELECT broadcaster_name, year, month, sum(views)::BIGINT AS views
    FROM {STREAMS_WITH_BROADCASTER} GROUP BY ALL
    """,
    "views DESC NULLS FIRST, broadcaster_name, year, month",
)

TOP_GAME_MONTHS = _top_ten_sql(
    f"SELECT game_title, year, month, count(*) AS streams FROM {STREAMS_WITH_GAME} GROUP BY ALL",
    "streams DESC, game_title, year, month",
)

TOP_BROADCASTERS_IN_MONTH = _top_ten_sql(
    f"""
    SELECT broadcaster_name, sum(views)::BIGINT AS views, count(*) AS streams
    FROM {STREAMS_WITH_BROADCASTER} WHERE year = 2020 AND month = 12 GROUP BY ALL
    """,
    "views DESC NULLS FIRST, broadcaster_name",
)

TOP_GAMES_ON_DAY = _top_ten_sql(
    f"""
    SELECT game_title, count(*) AS streams, sum(views)::BIGINT AS views
    FROM {STREAMS_WITH_GAME} WHERE year = 2020 AND month = 12 AND day = 26 GROUP BY ALL
    """,
    "streams DESC, game_title",
)

_PERIODS = """(
    UNPIVOT (
        SELECT time_id, year::BIGINT AS year, year * 100 + month AS month,
            year * 100 + week AS week, year * 10000 + month * 100 + day AS day, hour, weekday
        FROM dim_time
    ) ON year, month, week, day, hour, weekday INTO NAME grain VALUE period
)"""

VIEWS_BY_GAME_PERIOD = f"""
SELECT game_id, grain, period, game_title, count(*) AS streams,
    sum(views)::BIGINT AS total_views, avg(views) AS avg_views
FROM fact_streams JOIN {_PERIODS} USING (time_id) JOIN dim_games USING (game_id)
GROUP BY ALL
"""

VIEWS_BY_BROADCASTER_PERIOD = f"""
SELECT broadcaster_id, grain, period, broadcaster_name, count(*) AS streams,
    sum(views)::BIGINT AS total_views, avg(views) AS avg_views
FROM fact_streams JOIN {_PERIODS} USING (time_id) JOIN dim_broadcasters USING (broadcaster_id)
GROUP BY ALL
"""

FOLLOWERS_BY_GAME_PERIOD = f"""
SELECT game_id, grain, period, count(*) AS broadcasters,
    sum(broadcaster_followers)::BIGINT AS total_followers,
    avg(broadcaster_followers) AS avg_followers
FROM (
    SELECT DISTINCT game_id, grain, period, broadcaster_id
    FROM fact_streams JOIN {_PERIODS} USING (time_id)
    WHERE game_id IS NOT NULL
) JOIN dim_broadcasters USING (broadcaster_id)
GROUP BY ALL
"""

FOLLOWER_RANKS = f"""
SELECT *,
    CASE WHEN broadcaster_followers IS NOT NULL
        THEN rank() OVER (PARTITION BY year, month ORDER BY broadcaster_followers DESC)
    END AS place,
    broadcaster_followers / nullif(sum(broadcaster_followers) OVER (PARTITION BY year, month), 0)
        AS follower_share
FROM (SELECT DISTINCT year, month, broadcaster_id, broadcaster_followers FROM {STREAMS_WITH_BROADCASTER})
"""

TOP_NON_PARTNERS = _top_ten_sql(
    f"""
    SELECT year, month, broadcaster_id, broadcaster_name, broadcaster_followers,
        count(*) AS streams, coalesce(sum(views), 0)::BIGINT AS views
    FROM {STREAMS_WITH_BROADCASTER} WHERE NOT partner_status GROUP BY ALL
    """,
    "views DESC, broadcaster_id",
    "year, month, place, * EXCLUDE (year, month, place)",
    "PARTITION BY year, month",
)

PARTNER_MONTHS = f"""
WITH grid AS (
    SELECT broadcaster_id,
        unnest((SELECT list(DISTINCT {{year: year, month: month}}) FROM dim_time), max_depth := 2)
    FROM dim_broadcasters WHERE partner_status
), activity AS (
    SELECT broadcaster_id, year, month, count(stream_id) AS streams,
        coalesce(sum(views), 0)::BIGINT AS views
    FROM grid LEFT JOIN (FROM {STREAMS_WITH_TIME}) USING (broadcaster_id, year, month)
    GROUP BY ALL
)
SELECT activity.*, activity.views - earlier.views AS views_change
FROM activity
LEFT JOIN activity earlier ON earlier.broadcaster_id = activity.broadcaster_id
    AND earlier.year * 12 + earlier.month + 1 = activity.year * 12 + activity.month
"""

PARTNER_CHANGES = """
SELECT broadcaster_id, captured_at AS changed_at, lag(captured_at) OVER polls AS previous_seen_at,
    is_partner
FROM (
    SELECT broadcaster_id, captured_at, bool_or(partner_status <> '-1') AS is_partner
    FROM stream_snapshots
    WHERE broadcaster_id IS NOT NULL AND partner_status IS NOT NULL
    GROUP BY ALL
)
WINDOW polls AS (PARTITION BY broadcaster_id ORDER BY captured_at)
QUALIFY is_partner <> lag(is_partner) OVER polls
"""

FOLLOWER_GROWTH = """
SELECT *, followers - lag(followers) OVER own_days AS gain,
    (seen_date - lag(seen_date) OVER own_days)::INT AS days_between,
    gain / nullif(lag(followers) OVER own_days, 0) AS growth_rate
FROM (
    SELECT broadcaster_id, captured_at::DATE AS seen_date,
        last(broadcaster_followers ORDER BY captured_at, broadcaster_followers) AS followers
    FROM stream_snapshots
    WHERE broadcaster_id IS NOT NULL AND broadcaster_followers IS NOT NULL
    GROUP BY ALL
)
WINDOW own_days AS (PARTITION BY broadcaster_id ORDER BY seen_date)
"""

TRENDING_GAMES = _top_ten_sql(
    f"""
    WITH monthly AS (
        SELECT year, month, game_id, game_title, coalesce(sum(views), 0)::BIGINT AS views
        FROM {STREAMS_WITH_GAME} GROUP BY ALL
    )
    SELECT monthly.*, coalesce(earlier.views, 0) AS previous_views,
        monthly.views - previous_views AS gain
    FROM monthly
    LEFT JOIN monthly earlier ON earlier.game_id = monthly.game_id
        AND earlier.year * 12 + earlier.month + 1 = monthly.year * 12 + monthly.month
    WHERE gain > 0
        AND monthly.year * 12 + monthly.month IN (SELECT year * 12 + month + 1 FROM monthly)
    """,
    "gain DESC, game_id",
    "year, month, place, * EXCLUDE (year, month, place)",
    "PARTITION BY year, month",
)

TOP_BROADCASTERS_PER_GAME = _top_ten_sql(
    """
    SELECT *, views / nullif(sum(views) OVER (PARTITION BY game_id), 0) AS view_share
    FROM (
        SELECT game_id, game_title, broadcaster_id, broadcaster_name, partner_status,
            count(*) AS streams, coalesce(sum(views), 0)::BIGINT AS views
        FROM fact_streams
        JOIN dim_games USING (game_id)
        JOIN dim_broadcasters USING (broadcaster_id)
        GROUP BY ALL
    )
    """,
    "views DESC, broadcaster_id",
    "game_id, place, * EXCLUDE (game_id, place)",
    "PARTITION BY game_id",
)

LAUNCH_CURVES = """
SELECT *,
    (sum(views) OVER (PARTITION BY game_id ORDER BY weeks_since_release))::BIGINT cumulative_views
FROM (
    SELECT game_id, floor((time_id::DATE - release_date) / 7)::INT AS weeks_since_release,
        count(*) AS streams, count(DISTINCT broadcaster_id) AS broadcasters,
        coalesce(sum(views), 0)::BIGINT AS views
    FROM fact_streams JOIN dim_games USING (game_id)
    WHERE weeks_since_release IS NOT NULL
    GROUP BY ALL
)
"""

PEAK_AUDIENCES = """
SELECT DISTINCT ON (game_title, seen_date) *
FROM (
    SELECT game_title, captured_at::DATE AS seen_date, sum(views)::BIGINT AS peak_views,
        captured_at AS peak_at, count(*) AS live_streams
    FROM (
        SELECT game_title, captured_at, stream_id, max(views) AS views
        FROM stream_snapshots
        WHERE stream_id IS NOT NULL AND views IS NOT NULL AND game_title <> '-1'
        GROUP BY ALL
    )
    GROUP BY ALL
)
ORDER BY peak_views DESC, peak_at
"""

VIEWS_BY_RELEASE_AND_RATING = """
SELECT year(release_date)::INT AS release_year, floor(rating)::INT AS rating_band,
    count(DISTINCT game_id) AS games, count(*) AS streams, sum(views)::BIGINT AS total_views,
    avg(views) AS avg_views
FROM fact_streams JOIN dim_games USING (game_id)
GROUP BY ALL
"""

VIEWS_BY_GENRE_MONTH = f"""
WITH entries AS ({CURRENT_ENTRIES})
SELECT genre, year, month, count(*) AS streams, count(DISTINCT game_id) AS games,
    count(DISTINCT broadcaster_id) AS broadcasters, sum(views)::BIGINT AS total_views
FROM {STREAMS_WITH_TIME}
JOIN entries USING (game_id)
LEFT JOIN (SELECT game_id, unnest(list_distinct(genres)) AS genre FROM entries) USING (game_id)
GROUP BY ALL
"""

VIEWS_BY_PUBLISHER = f"""
SELECT publisher, count(*) AS catalog_games, count(game_streams) AS streamed_games,
    coalesce(sum(game_streams), 0)::BIGINT AS streams,
    coalesce(sum(game_views), 0)::BIGINT AS total_views,
    first(game_id ORDER BY game_views DESC, game_id) FILTER (game_streams > 0) AS top_game_id
FROM (SELECT game_id, unnest(list_distinct(publishers)) AS publisher FROM ({CURRENT_ENTRIES}))
LEFT JOIN (
    SELECT game_id, count(*) AS game_streams, coalesce(sum(views), 0) AS game_views
    FROM fact_streams GROUP BY ALL
) USING (game_id)
GROUP BY publisher
"""

AUDIENCE_BY_WEEKDAY_HOUR = f"""
SELECT broadcaster_language, weekday, hour, count(*) AS streams,
    count(DISTINCT broadcaster_id) AS broadcasters, sum(views)::BIGINT AS total_views,
    avg(views) AS avg_views
FROM {STREAMS_WITH_BROADCASTER}
GROUP BY ALL
"""

VIDEO_QUALITY = """
SELECT source_resolution, partner_status, count(*) AS streams,
    count(*) FILTER (delay_setting > 0) AS delayed_streams, avg(playback_bitrate) AS avg_bitrate,
    median(playback_bitrate) AS median_bitrate, avg(views) AS avg_views
FROM fact_streams JOIN dim_broadcasters USING (broadcaster_id)
GROUP BY ALL
"""

_LINKS_CTES = """links AS (
    SELECT DISTINCT game_id, broadcaster_id FROM fact_streams
    WHERE game_id IS NOT NULL AND broadcaster_id IS NOT NULL
), sizes AS (SELECT game_id, count(*) AS broadcasters FROM links GROUP BY game_id)"""

COOCCURRING_GAMES = _top_ten_sql(
    f"""
    WITH {_LINKS_CTES}, sized AS (FROM links JOIN sizes USING (game_id))
    SELECT one.game_id, another.game_id AS other_game_id, count(*) AS shared_broadcasters,
        count(*) / (max(one.broadcasters + another.broadcasters) - count(*)) AS overlap
    FROM sized one JOIN sized another USING (broadcaster_id)
    WHERE one.game_id <> another.game_id
    GROUP BY ALL
    """,
    "shared_broadcasters DESC, other_game_id",
    "game_id, place, * EXCLUDE (game_id, place)",
    "PARTITION BY game_id",
)

_PICKS_CTES = ", ".join(f"""picks_{pick_no} AS MATERIALIZED (
        FROM picks_{pick_no - 1}
        UNION ALL (
            SELECT {pick_no}, game_id, count(*) AS added
            FROM links
            ANTI JOIN (FROM links JOIN picks_{pick_no - 1} USING (game_id)) USING (broadcaster_id)
            GROUP BY game_id ORDER BY added DESC, game_id LIMIT 1
        )
    )""" for pick_no in range(1, 11))

CAMPAIGN_PICKS = f"""
WITH {_LINKS_CTES},
picks_0 AS (SELECT 0 AS pick_no, game_id, broadcasters AS added FROM sizes LIMIT 0), {_PICKS_CTES}
SELECT pick_no, game_id, broadcasters, added, (sum(added) OVER (ORDER BY pick_no))::BIGINT reached
FROM picks_10 JOIN sizes USING (game_id)
"""

PARTNER_AUDIENCE_IN_2020 = f"""
SELECT game_id, game_title, count(*) AS streams, sum(views)::BIGINT AS views
FROM {STREAMS_WITH_GAME} JOIN dim_broadcasters USING (broadcaster_id)
WHERE year = 2020 AND partner_status
GROUP BY ALL
"""

WATCH_TIME = f"""
SELECT game_id, captured_at::DATE AS seen_date, game_title, count(*) / 4 AS hours_broadcast,
    sum(views) / 4 AS hours_watched
FROM (
    SELECT coalesce(stored_id, bridge.game_id) AS game_id, captured_at, stream_id,
        max(views) AS views
    FROM stream_snapshots
    LEFT JOIN (SELECT game_title, min(game_id) AS stored_id FROM dim_games GROUP BY ALL)
        USING (game_title)
    LEFT JOIN ({TITLE_BRIDGE}) bridge USING (game_title)
    WHERE game_title <> '-1' AND stream_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN dim_games USING (game_id)
WHERE game_id IS NOT NULL
GROUP BY ALL
"""

RETENTION = f"""
WITH months AS (
    SELECT DISTINCT broadcaster_id, make_date(year, month, 1) AS active_in FROM {STREAMS_WITH_TIME}
), debuts AS (
    SELECT broadcaster_id, min(active_in) AS debut,
        count(*) OVER (PARTITION BY min(active_in)) AS newcomers
    FROM months
    WHERE broadcaster_id IS NOT NULL
    GROUP BY broadcaster_id
)
SELECT year(debut)::INT AS debut_year, month(debut)::INT AS debut_month,
    date_diff('month', debut, active_in)::INT AS months_later, newcomers, count(*) AS active,
    count(*) / newcomers AS retention
FROM months JOIN debuts USING (broadcaster_id)
GROUP BY debut, active_in, newcomers
"""

RENAMES = """
SELECT broadcaster_id, captured_at AS changed_at,
    lag(new_name) OVER (PARTITION BY broadcaster_id ORDER BY captured_at) AS old_name, new_name
FROM (
    SELECT broadcaster_id, captured_at, min(broadcaster_name) AS new_name
    FROM stream_snapshots
    WHERE broadcaster_id IS NOT NULL AND broadcaster_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY old_name <> new_name
"""
