"""DuckDB SQL equivalents of the plans in :mod:`plaudit.plans.ingest`."""

from plaudit.plans import common_sql as sql

# The events from ``ingest_requests_to_topic``, excluding the raw JSON because its exact serialization is unspecified.
FORWARDED_EVENTS = f"""
    SELECT {sql.to_utc("received_at")} AS created_at, video_id, video_title, comment,
        array_to_string(list_sort(list_distinct(list_append({sql.PAYLOAD_FIELDS}, 'created_at'))), ',') AS field_names
    FROM {sql.PARSED_POST_REQUESTS} WHERE doc IS NOT NULL"""

STREAM_INGEST_ONCE = f"""
    SELECT DISTINCT request_id, {sql.to_utc("received_at")} AS created_at, video_id, video_title, comment
    FROM {sql.PARSED_POST_REQUESTS} WHERE doc IS NOT NULL"""

INGEST_OUTCOMES_HOURLY = f"""
    SELECT {sql.hour("received_at")} AS hour_start,
        CASE WHEN http.method IS NULL THEN 'no_method' WHEN http.method <> 'POST' THEN 'not_post'
            WHEN doc IS NULL THEN 'bad_body' WHEN video_id IS NULL OR comment IS NULL THEN 'incomplete'
            ELSE 'complete' END AS outcome,
        count(*) AS deliveries, count(DISTINCT request_id) AS requests
    FROM {sql.parsed("http_requests", "body")} GROUP BY ALL"""

COMMENT_ARRIVAL_LAG = f"""
    WITH lags AS (
        SELECT DISTINCT request_id, video_id, {sql.epoch_seconds("received_at")} - {sql.epoch_seconds("created_at")} AS lag
        FROM {sql.PARSED_POST_REQUESTS} WHERE video_id IS NOT NULL AND created_at IS NOT NULL)
    SELECT video_id, count(*) AS comments,
        count(*) FILTER (lag < 0) AS future_comments, count(*) FILTER (lag > 900) AS stale_comments,
        min(lag) AS min_lag, list_sort(list(lag))[(count(*) + 1) // 2] AS median_lag,
        list_sort(list(lag))[(95 * count(*) + 99) // 100] AS p95_lag, max(lag) AS max_lag
    FROM lags GROUP BY video_id"""

SENTIMENT_BY_PUBLISH_DAY = f"""
    SELECT video_id, {sql.day("created_at")} AS publish_day, {sql.SENTIMENT_COUNTS}, {sql.POSITIVE_SHARE},
        count(*) FILTER ({sql.day("received_at")} <> {sql.day("created_at")}) AS arrived_other_day
    FROM {sql.with_predictions(sql.PARSED_POST_REQUESTS)} WHERE status = 'accepted' AND created_at IS NOT NULL GROUP BY ALL"""
