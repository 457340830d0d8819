"""DuckDB reference queries that compute the expected output of the load jobs for tests.

Most read from a ``batches`` relation, which tags each snapshot with the ``batch`` that loads it.
"""

from viewmart.plans.staging.expected_sql import IS_COMPLETE, START_TIME
from viewmart.plans.titles.expected_sql import (
    TITLES_WITH_SEARCH_RESULTS,
    CURRENT_ENTRIES,
    FIRST_HITS,
    NEAREST_GAMES,
    STAGED_TITLES,
)
from viewmart.schemas import STAGING, STAR

SINGLE_BATCH_CTE = "batches AS (SELECT *, 0 AS batch FROM stream_snapshots)"
DAILY_BATCHES_CTE = "batches AS (SELECT *, batch_date AS batch FROM stream_snapshots)"

WAREHOUSE_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, {position} AS column_no,
        '{dtype}' AS data_type, {column in table.key} AS is_primary_key,
        {column in table.key + table.not_null} AS is_required, count("{column}") AS filled_rows
    FROM {table.export_name} WHERE {table is not STAGING}
    """
    for table in (STAGING, *STAR)
    for position, (column, dtype) in enumerate(table.columns.items(), start=1)
)


def _best_broadcaster_rows_sql(dedup_keys: str) -> str:
    return f"""
    SELECT batch, broadcaster_id, broadcaster_name, broadcaster_followers,
        lower(nullif(broadcaster_language, '-1')) AS broadcaster_language,
        partner_status IS DISTINCT FROM '-1' AS partner_status
    FROM (
        SELECT DISTINCT ON ({dedup_keys}) * FROM batches
        WHERE broadcaster_id IS NOT NULL AND broadcaster_name IS NOT NULL
        ORDER BY broadcaster_followers DESC NULLS FIRST, partner_status DESC NULLS FIRST,
            broadcaster_name, broadcaster_language
    )
    """


LATEST_BROADCASTERS = f"""
WITH {SINGLE_BATCH_CTE}
SELECT * EXCLUDE (batch) FROM ({_best_broadcaster_rows_sql("broadcaster_id, broadcaster_name")})
"""

BROADCASTERS_AFTER_BATCHES = f"""
SELECT broadcaster_id,
    first(broadcaster_name ORDER BY batch NULLS FIRST) AS broadcaster_name,
    last(broadcaster_followers ORDER BY batch NULLS FIRST) AS broadcaster_followers,
    last(broadcaster_language ORDER BY batch NULLS FIRST) AS broadcaster_language,
    last(partner_status ORDER BY batch NULLS FIRST) AS partner_status
FROM ({_best_broadcaster_rows_sql("broadcaster_id, batch")} UNION ALL BY NAME FROM dim_broadcasters)
GROUP BY broadcaster_id
"""

MERGED_BROADCASTERS = f"WITH {SINGLE_BATCH_CTE} {BROADCASTERS_AFTER_BATCHES}"

NEW_TIMES = f"""
SELECT time_id, hour(time_id)::INT AS hour, day(time_id)::INT AS day, week(time_id)::INT AS week,
    month(time_id)::INT AS month, year(time_id)::INT AS year, dayofweek(time_id)::INT AS weekday
FROM (SELECT {START_TIME} AS time_id FROM stream_snapshots EXCEPT SELECT time_id FROM dim_time)
WHERE time_id IS NOT NULL
"""

MERGED_TIME = f"SELECT * FROM dim_time UNION ALL {NEW_TIMES}"


def _game_versions_sql(hits_sql: str, hit_filter: str = "true") -> str:
    return f"""
    (
        SELECT DISTINCT ON (batch, game_id)
            batch, game_id, game_slug, game_title, release_date, rating, rating_count
        FROM (SELECT batch, game_title, count(*) AS batch_rows FROM batches GROUP BY ALL)
        JOIN ({hits_sql}) USING (game_title)
        WHERE outcome = 'hit' AND {hit_filter}
        ORDER BY batch_rows DESC, game_title DESC
    ) UNION ALL BY NAME FROM dim_games
    """


_GAME_VERSIONS = _game_versions_sql(TITLES_WITH_SEARCH_RESULTS)

_GAMES_AFTER_BATCHES = f"""
SELECT DISTINCT ON (game_id) * EXCLUDE (batch) FROM ({_GAME_VERSIONS}) ORDER BY batch DESC
"""

MERGED_GAMES = f"WITH {SINGLE_BATCH_CTE} {_GAMES_AFTER_BATCHES}"

CATALOG_GAMES = rf"""
WITH accepted AS (
    SELECT game_id, slug AS game_slug, game_name AS game_title,
        try_cast(released AS DATE) AS release_date, rating::DECIMAL(38, 10) AS rating,
        ratings_count AS rating_count
    FROM ({CURRENT_ENTRIES})
    WHERE slug IS NOT NULL AND game_name IS NOT NULL AND (released IS NULL
        OR regexp_full_match(released, '\d\d\d\d-\d\d-\d\d') AND release_date >= DATE '0001-01-01')
)
FROM accepted UNION ALL FROM dim_games ANTI JOIN accepted USING (game_id)
"""

_BEST_SNAPSHOTS_PER_BATCH = f"""
SELECT DISTINCT ON (batch, stream_id) batch, stream_id, broadcaster_id, game_title,
    {START_TIME} AS time_id, views, delay_setting, playback_bitrate, source_resolution
FROM batches
WHERE {IS_COMPLETE}
ORDER BY views DESC NULLS FIRST, stream_time, game_title, broadcaster_id, delay_setting,
    playback_bitrate, source_resolution
"""

BEST_SNAPSHOTS = f"WITH {SINGLE_BATCH_CTE} SELECT * EXCLUDE (batch) FROM ({_BEST_SNAPSHOTS_PER_BATCH})"


def _merged_fact_sql(loads_sql: str, *extra_columns: str) -> str:
    """Build the merged fact query: ``views`` from the last batch, other columns from the first."""
    columns = ", ".join(
        ("kept.delay_setting", "kept.playback_bitrate", "kept.source_resolution")
    )
    return f"""
    SELECT stream_id, kept.broadcaster_id, kept.game_id, kept.time_id, latest.views,
        {", ".join((columns, *extra_columns))}
    FROM (
        SELECT stream_id, first(versions ORDER BY batch NULLS FIRST) AS kept,
            last(versions ORDER BY batch NULLS FIRST) AS latest
        FROM (({loads_sql}) UNION ALL BY NAME FROM fact_streams) versions
        GROUP BY stream_id
    )
    """


STREAMS_AFTER_BATCHES = _merged_fact_sql(f"""
    FROM ({_BEST_SNAPSHOTS_PER_BATCH})
    JOIN (SELECT game_title, min(game_id) AS game_id FROM dim_games GROUP BY ALL) USING (game_title)
""")

MERGED_STREAMS = f"WITH {SINGLE_BATCH_CTE} {STREAMS_AFTER_BATCHES}"

MERGED_STREAMS_WITH_ALIASES = f"WITH {SINGLE_BATCH_CTE} " + _merged_fact_sql(f"""
    FROM ({_BEST_SNAPSHOTS_PER_BATCH})
    JOIN (
        SELECT DISTINCT ON (game_title) game_title, game_id
        FROM (
            SELECT game_title, game_id, 1 AS choice FROM ({_GAMES_AFTER_BATCHES})
            UNION ALL SELECT game_title, game_id, 2 FROM ({TITLES_WITH_SEARCH_RESULTS}) WHERE outcome = 'hit'
        )
        ORDER BY choice, game_id
    ) USING (game_title)
""")

CATALOG_STREAMS = f"""
SELECT stream_id, broadcaster_id, game_id, time_id, views, delay_setting, playback_bitrate,
    source_resolution, distance
FROM ({BEST_SNAPSHOTS}) JOIN ({NEAREST_GAMES}) USING (game_title)
WHERE game_id IS NOT NULL
"""


def _best_snapshots_with_games_sql(game_versions_sql: str) -> str:
    return f"""
    FROM ({_BEST_SNAPSHOTS_PER_BATCH})
    JOIN (
        SELECT batch, game_title, min(game_id) AS game_id
        FROM (
            SELECT DISTINCT ON (due.batch, game_id) due.batch, game_id, game_title
            FROM (SELECT DISTINCT batch FROM batches) due
            JOIN ({game_versions_sql}) versions ON coalesce(versions.batch <= due.batch, true)
            ORDER BY versions.batch DESC
        )
        GROUP BY ALL
    ) USING (batch, game_title)
    """


LOADED_TABLES_CTES = f"""
loaded_games AS ({_GAMES_AFTER_BATCHES}),
loaded_broadcasters AS ({BROADCASTERS_AFTER_BATCHES}),
loaded_time AS ({MERGED_TIME}),
loaded_streams AS ({_merged_fact_sql(_best_snapshots_with_games_sql(_GAME_VERSIONS))})
"""

_WIDE_STREAMS = """
SELECT loaded_streams.*, loaded_broadcasters.* EXCLUDE (broadcaster_id),
    loaded_games.* EXCLUDE (game_id), week, weekday
FROM loaded_streams
LEFT JOIN loaded_broadcasters USING (broadcaster_id)
LEFT JOIN loaded_games USING (game_id)
LEFT JOIN loaded_time USING (time_id)
"""

STAR_AFTER_ONE_LOAD = f"WITH {SINGLE_BATCH_CTE}, {LOADED_TABLES_CTES} {_WIDE_STREAMS}"

STAR_AFTER_DAILY_LOADS = (
    f"WITH {DAILY_BATCHES_CTE}, {LOADED_TABLES_CTES} {_WIDE_STREAMS}"
)

_REPLAYED_HITS = f"""
SELECT game_title, hit.*, known_from
FROM ({STAGED_TITLES})
JOIN (
    SELECT DISTINCT ON (search_key) *
    FROM (
        SELECT *, row_number() OVER (PARTITION BY search_key ORDER BY search_id) AS attempt
        FROM ({FIRST_HITS})
    )
    WHERE outcome = 'hit'
    ORDER BY attempt
) hit USING (search_key)
JOIN (
    SELECT search_key, min(run_no) AS first_run
    FROM stream_snapshots JOIN ({STAGED_TITLES}) USING (game_title) JOIN runs ON batch = batch_date
    GROUP BY ALL
) USING (search_key)
JOIN (SELECT batch AS known_from, run_no FROM runs) ON run_no = first_run + attempt - 1
"""

FACT_AFTER_CUMULATIVE_LOADS = f"""
WITH runs AS (
    SELECT batch, row_number() OVER (ORDER BY batch) AS run_no
    FROM (SELECT DISTINCT batch_date AS batch FROM stream_snapshots)
),
batches AS (FROM stream_snapshots JOIN runs ON batch_date <= batch),
game_versions AS ({_game_versions_sql(_REPLAYED_HITS, "known_from <= batch")})
SELECT loaded.* EXCLUDE (inserted_on), game_title, inserted_on
FROM ({_merged_fact_sql(_best_snapshots_with_games_sql("FROM game_versions"), "kept.batch AS inserted_on")}) loaded
LEFT JOIN (SELECT DISTINCT ON (game_id) * FROM game_versions ORDER BY batch DESC) USING (game_id)
"""

RECOVERY_COUNTS = f"WITH {SINGLE_BATCH_CTE}, {LOADED_TABLES_CTES} " + " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, old_rows AS rows_before, old_rows AS rows_at_stop,
        new_rows AS rows_after, new_rows - old_rows AS inserted, changed
    FROM (SELECT
        (SELECT count(*) FROM {table.export_name}) AS old_rows,
        (SELECT count(*) FROM loaded_{table.name}) AS new_rows,
        (SELECT count(*) FROM (FROM {table.export_name} EXCEPT FROM loaded_{table.name})) AS changed
    )
    """ for table in STAR
)

FLAGGED_PENDING = """
SELECT *,
    broadcaster_id IS NOT NULL
        AND broadcaster_id NOT IN (SELECT broadcaster_id FROM dim_broadcasters) missing_broadcaster,
    game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM dim_games) AS missing_game,
    time_id IS NOT NULL AND time_id NOT IN (SELECT time_id FROM dim_time) AS missing_time
FROM pending_streams
"""

PUBLISHED_STREAMS = _merged_fact_sql(
    f"""
    SELECT *, load_date AS batch FROM pending_streams
    WHERE load_date IN (
        SELECT load_date FROM ({FLAGGED_PENDING})
        GROUP BY load_date
        HAVING count(DISTINCT stream_id) = count(*)
            AND NOT bool_or(missing_broadcaster OR missing_game OR missing_time)
    )
    """,
    "latest.batch AS last_load_date",
)
