"""DuckDB reference queries that define the expected output of the title jobs in tests."""


def _search_key_sql(title: str) -> str:
    return f"regexp_replace(lower({title}), '[ .,;:/]+', '+', 'g')"


def _trigrams_sql(key: str) -> str:
    return f"list_distinct([substr({key}, start, 3) FOR start IN range(1, length({key}) - 1)])"


def _single_byte_encode_sql(key: str) -> str:
    """Build SQL that encodes each character as its position in the pair's shared alphabet.

    This is needed because DuckDB's edit distance counts bytes rather than characters.
    """
    return f"array_to_string([chr(list_position(alphabet, c)) FOR c IN split({key}, '')], '')"


STAGED_TITLES = f"""
SELECT game_title, {_search_key_sql("game_title")} AS search_key, count(*) AS snapshots,
    count(DISTINCT stream_id) AS streams
FROM stream_snapshots
WHERE game_title <> '-1'
GROUP BY game_title
"""

TITLE_KEYS = f"""
SELECT game_title, search_key, snapshots, count(*) OVER (PARTITION BY search_key) AS spellings
FROM ({STAGED_TITLES})
"""

FIRST_HITS = r"""
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM game_searches
), members AS (
    SELECT *, json_extract(document, '$.results[0]') AS hit FROM parsed
), typed AS (
    SELECT *,
        CASE WHEN json_type(hit, '$.id') LIKE '%BIGINT' THEN hit ->> 'id' END AS id,
        CASE WHEN json_type(hit, '$.slug') = 'VARCHAR' THEN hit ->> 'slug' END AS slug,
        CASE WHEN regexp_full_match(hit ->> 'released', '\d{4}-\d\d-\d\d')
            AND (hit ->> 'released') >= '0001'
            THEN try_cast(hit ->> 'released' AS DATE) END AS released,
        CASE WHEN json_type(hit, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(hit ->> 'rating' AS DECIMAL(38, 10)) END AS stars,
        CASE WHEN json_type(hit, '$.ratings_count') LIKE '%BIGINT'
            THEN try_cast(hit ->> 'ratings_count' AS INT) END AS votes
    FROM members
), judged AS (
    SELECT *,
        CASE
            WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN json_type(document, '$.count') = 'UBIGINT' AND (document ->> 'count') <> '0'
                AND id IS NOT NULL AND slug IS NOT NULL
                AND (released IS NULL) = ((hit ->> 'released') IS NULL)
                AND (stars IS NULL) = ((hit ->> 'rating') IS NULL)
                AND (votes IS NULL) = ((hit ->> 'ratings_count') IS NULL) THEN 'hit'
            ELSE 'no_hit'
        END AS outcome
    FROM typed
)
SELECT search_id, search_key, outcome,
    if(outcome = 'hit', id, NULL) AS game_id,
    if(outcome = 'hit', slug, NULL) AS game_slug,
    if(outcome = 'hit', released, NULL) AS release_date,
    if(outcome = 'hit', stars, NULL) AS rating,
    if(outcome = 'hit', votes, NULL) AS rating_count
FROM judged
"""

TITLES_WITH_SEARCH_RESULTS = f"""
SELECT *
FROM ({STAGED_TITLES})
LEFT JOIN (
    SELECT * FROM ({FIRST_HITS}) QUALIFY search_id = max(search_id) OVER (PARTITION BY search_key)
) USING (search_key)
"""

TITLE_BRIDGE = f"""
SELECT game_title, game_id, game_slug, snapshots,
    row_number() OVER (PARTITION BY game_id ORDER BY snapshots DESC, game_title DESC) = 1 AS is_main
FROM ({TITLES_WITH_SEARCH_RESULTS})
WHERE outcome = 'hit'
"""

UNMATCHED_TITLES = f"""
SELECT game_title, search_key,
    CASE
        WHEN outcome IS NULL THEN 'not_searched'
        WHEN outcome = 'http_error' THEN 'request_failed'
        ELSE 'no_hit'
    END AS reason,
    snapshots, streams
FROM ({TITLES_WITH_SEARCH_RESULTS})
WHERE outcome IS DISTINCT FROM 'hit'
"""

CURRENT_ENTRIES = """
SELECT * FROM game_catalog
WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, entry_id DESC) = 1
"""

_NAMED_GAMES = f"""
SELECT game_id, game_name, {_search_key_sql("game_name")} AS name_key
FROM ({CURRENT_ENTRIES})
WHERE game_name IS NOT NULL
"""

NEAREST_GAMES = f"""
WITH titles AS ({STAGED_TITLES}), pairs AS (
    SELECT *, list_distinct(split(search_key || name_key, '')) AS alphabet
    FROM titles JOIN ({_NAMED_GAMES}) ON abs(length(search_key) - length(name_key)) <= 2
), nearest AS (
    SELECT game_title, game_id, game_name,
        levenshtein(
            if(search_key = '', '', {_single_byte_encode_sql("search_key")}),
            if(name_key = '', '', {_single_byte_encode_sql("name_key")})
        )::INT AS distance
    FROM pairs
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY game_title ORDER BY distance, game_id) = 1
)
SELECT game_title, game_id, game_name, distance FROM titles LEFT JOIN nearest USING (game_title)
"""

ALL_SIMILAR_PAIRS = f"""
SELECT game_title, game_id,
    len(list_intersect(title_grams, name_grams)) / len(list_distinct(title_grams || name_grams))
        AS similarity
FROM (SELECT game_title, {_trigrams_sql("search_key")} AS title_grams FROM ({STAGED_TITLES}))
JOIN (SELECT game_id, {_trigrams_sql("name_key")} AS name_grams FROM ({_NAMED_GAMES}))
    ON list_has_any(title_grams, name_grams)
WHERE similarity >= 0.6::DOUBLE
"""

ALIAS_CLUSTERS = f"""
WITH RECURSIVE ties AS (
    SELECT * FROM (
        SELECT game_title, game_id FROM dim_games
        UNION SELECT game_title, game_id FROM title_reviews WHERE is_match
        UNION SELECT game_title, NULL FROM stream_snapshots
    ) WHERE game_title <> '-1'
), marks AS (
    SELECT game_title, 'key ' || {_search_key_sql("game_title")} AS mark FROM ties
    UNION SELECT game_title, 'game ' || game_id FROM ties
), links AS (
    SELECT DISTINCT one.game_title AS here, another.game_title AS there
    FROM marks one JOIN marks another USING (mark)
), reach AS (
    SELECT here AS game_title, there FROM links
    UNION SELECT game_title, links.there FROM reach JOIN links ON links.here = reach.there
)
SELECT reach.game_title, min(there) AS cluster_title, count(DISTINCT there) AS cluster_size,
    count(DISTINCT game_id) AS games
FROM reach JOIN ties ON ties.game_title = there
GROUP BY reach.game_title
"""
