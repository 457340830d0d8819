"""DuckDB reference queries that define the expected output of the staging jobs in tests."""

from viewmart.schemas import SNAPSHOT_FIELDS

START_TIME = r"""CASE
    WHEN regexp_full_match(stream_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
        AND stream_time >= '0001'
    THEN try_strptime(stream_time, '%Y-%m-%dT%H:%M:%SZ')
END"""

IS_COMPLETE = f"""coalesce(
    stream_id IS NOT NULL AND broadcaster_id IS NOT NULL AND broadcaster_name IS NOT NULL
    AND game_title <> '-1' AND {START_TIME} IS NOT NULL, false)"""

_FIRST_BAD_INTEGER = " ".join(
    f"""WHEN fields[{position}] <> '' AND (try_cast(fields[{position}] AS {data_type}) IS NULL
        OR NOT regexp_full_match(fields[{position}], ' *[+-]?[0-9]+ *')) THEN '{name}'"""
    for position, (name, data_type) in enumerate(SNAPSHOT_FIELDS.items(), start=1)
    if data_type != "string"
)

VALIDATED_LINES = f"""
SELECT *,
    len(fields)::INT AS field_count,
    CASE WHEN field_count <> 16 THEN NULL {_FIRST_BAD_INTEGER} END AS bad_column,
    CASE
        WHEN field_count < 16 THEN 'too_few_fields'
        WHEN field_count > 16 THEN 'too_many_fields'
        WHEN bad_column IS NOT NULL THEN 'bad_integer'
    END AS reason
FROM (SELECT *, string_split(line_text, chr(9)) AS fields FROM snapshot_lines)
"""

BAD_LINES = f"""
SELECT file_name, line_no, line_text, field_count, reason, bad_column
FROM ({VALIDATED_LINES})
WHERE reason IS NOT NULL AND file_name NOT LIKE '.%'
"""

FILE_VALIDATION_RESULTS = f"""
SELECT file_name,
    CASE
        WHEN file_name LIKE '.%' THEN 'skipped'
        WHEN count(reason) > 0 THEN 'rejected'
        ELSE 'loaded'
    END AS status,
    count(*) AS line_count,
    CASE WHEN status <> 'skipped' THEN count(reason) END AS bad_lines,
    CASE WHEN status <> 'skipped' THEN min(line_no) FILTER (reason IS NOT NULL) END first_bad_line,
    CASE WHEN status = 'loaded' THEN count(*) ELSE 0 END AS loaded_rows
FROM ({VALIDATED_LINES})
GROUP BY file_name
"""

DUPLICATE_FILES = """
SELECT file_name, min(file_name) OVER (PARTITION BY content) AS original_name,
    len(content) AS line_count
FROM (
    SELECT file_name, list((line_no, line_text) ORDER BY line_no) AS content
    FROM snapshot_lines
    WHERE file_name NOT LIKE '.%'
    GROUP BY file_name
)
QUALIFY file_name <> original_name
"""

REJECTED_SNAPSHOTS = f"""
SELECT batch_date, captured_at, stream_id, game_title, broadcaster_id, broadcaster_name,
    stream_time,
    concat_ws(',',
        CASE WHEN stream_id IS NULL THEN 'no_stream_id' END,
        CASE WHEN game_title IS NULL THEN 'no_title' END,
        CASE WHEN game_title = '-1' THEN 'unknown_title' END,
        CASE WHEN broadcaster_id IS NULL THEN 'no_broadcaster_id' END,
        CASE WHEN broadcaster_name IS NULL THEN 'no_broadcaster_name' END,
        CASE WHEN stream_time IS NULL THEN 'no_time' WHEN {START_TIME} IS NULL THEN 'bad_time' END
    ) AS reasons
FROM stream_snapshots
WHERE NOT {IS_COMPLETE}
"""
