"""DuckDB reference queries for the plans in :mod:`plaudit.plans.topics`."""

from plaudit.plans import common_sql as sql

PARSE_COMMENT_RECORDS = f"""
    SELECT partition_no, record_offset, status, video_id, {sql.format_iso("created_at")} AS created_at, video_title, comment
    FROM {sql.PARSED_TOPIC}"""

PAYLOAD_FIELD_PROFILE = f"""
    SELECT field.key AS field_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(field.type)
                ELSE 'number' END AS json_type,
        count(DISTINCT (partition_no, record_offset)) AS records,
        min({sql.to_utc("appended_at")}) AS first_seen, max({sql.to_utc("appended_at")}) AS last_seen,
        field.key IN ('videoId', 'videoTitle', 'created_at', 'comment') AS declared
    FROM {sql.PARSED_TOPIC}, json_each(doc) AS field GROUP BY ALL"""

REPLAY_TOPIC_AS_GROUP = """
    SELECT topic, partition_no, count(*) AS records, count(*) - count(record_value) AS null_values,
        CAST(coalesce(sum(octet_length(record_value)), 0) AS BIGINT) AS value_bytes,
        min(record_offset) AS first_offset, max(record_offset) + 1 AS next_offset,
        max(record_offset) + 1 - min(record_offset) - count(*) AS missing_offsets
    FROM topic_records GROUP BY ALL"""

TOPIC_TO_FILE_LINES = f"""
    SELECT partition_no, record_offset, CASE WHEN line_text IS NULL THEN 'rejected'
        ELSE 'written' END AS status, line_text
    FROM (SELECT *, ({sql.json_object(sql.RECORD_TEXT)}) ->> 'payload' AS line_text
        FROM topic_records WHERE topic = 'connect-test')"""

# Exact delays per day, sorted ascending: the baseline for ``approx_topic_delay_percentiles``.
SORTED_TOPIC_DELAYS = f"""
    SELECT {sql.day("appended_at")} AS append_day,
        list_sort(list({sql.epoch_seconds("appended_at")} - {sql.epoch_seconds("created_at")})) AS delays
    FROM {sql.ACCEPTED_RECORDS} WHERE created_at IS NOT NULL GROUP BY ALL"""
