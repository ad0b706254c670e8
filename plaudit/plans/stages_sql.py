"""DuckDB reference queries for the plans in :mod:`plaudit.plans.stages`."""

from plaudit.plans import common_sql as sql
from plaudit.plans.collection_sql import FETCH_ERROR_REPORT
from plaudit.plans.features_sql import TOKENIZE_COMMENTS
from plaudit.plans.scoring_sql import SCORED_RECORDS
from plaudit.plans.shares_sql import BATCH_RESULTS

_ENTRY_COLUMNS = "chart_id, region_code, chart_pos, video_id, video_title"
_THREAD_COLUMNS = "response_id, thread_pos, published_at, comment"
_RECEIVED_AT_UTC = sql.to_utc("received_at")

ITALIAN_CHARTS = f"""
    SELECT chart_id, run_id, region_code, {sql.to_utc("fetched_at")} AS fetched_at FROM chart_responses
    WHERE region_code = 'IT'"""

CHART_ENTRIES = f"SELECT {_ENTRY_COLUMNS} FROM {sql.ALL_ENTRIES}"

LEADING_ENTRIES = (
    f"SELECT {_ENTRY_COLUMNS} FROM {sql.TOP_ENTRIES} WHERE region_code IS NOT NULL"
)

ENTRIES_WITHOUT_FAILED_CALLS = f"""
    SELECT * FROM ({LEADING_ENTRIES})
    ANTI JOIN (SELECT * FROM thread_responses WHERE error_body IS NOT NULL) USING (chart_id, video_id)"""

THREAD_COMMENTS = f"SELECT video_id, {_THREAD_COLUMNS} FROM {sql.ALL_THREADS}"

FIRST_PAGE_COMMENTS = (
    f"SELECT video_id, {_THREAD_COLUMNS} FROM {sql.FIRST_PAGE_THREADS}"
)

COMMENTS_WITH_VIDEOS = f"""
    SELECT {_ENTRY_COLUMNS}, {_THREAD_COLUMNS} FROM {sql.ALL_ENTRIES} JOIN {sql.ALL_THREADS} USING (chart_id, video_id)
    WHERE error_body IS NULL"""

COMMENTS_OF_ALL_REGIONS = (
    f"SELECT {_ENTRY_COLUMNS}, {_THREAD_COLUMNS} FROM {sql.COLLECTED_COMMENTS}"
)

FAILED_COMMENT_CALLS = f"""
    SELECT response_id, video_id, {sql.ERROR_REASON} AS reason FROM thread_responses WHERE error_body IS NOT NULL"""

ERROR_MESSAGE_COUNTS = (
    f"SELECT message, count(*) AS calls FROM ({FETCH_ERROR_REPORT}) GROUP BY message"
)

PUBLISHED_REQUESTS = f"""
    SELECT {sql.to_utc("coalesce(fetched_at, charted_at, to_timestamp(0))")} AS received_at, 'POST' AS method,
        video_id, video_title, comment
    FROM {sql.COLLECTED_COMMENTS_ITALY}"""

POST_REQUESTS = f"SELECT request_id, {_RECEIVED_AT_UTC} AS received_at, body FROM http_requests WHERE http.method = 'POST'"

EVENT_FIELDS = f"""
    SELECT request_id, coalesce(array_to_string(list_sort(list_distinct({sql.PAYLOAD_FIELDS})), ','), '') AS field_names
    FROM {sql.PARSED_POST_REQUESTS} WHERE doc IS NOT NULL"""

EVENT_TIMES = f"""
    SELECT request_id, {sql.to_utc("created_at")} AS sent_time, {_RECEIVED_AT_UTC} AS created_at FROM {sql.PARSED_POST_REQUESTS}
    WHERE doc IS NOT NULL"""

APPENDED_EVENTS = f"""
    SELECT 'comments' AS topic, status, video_id, {_RECEIVED_AT_UTC} AS created_at, comment FROM {sql.PARSED_POST_REQUESTS}
    WHERE doc IS NOT NULL"""

LOG_EVENTS = """
    SELECT CAST(json_object('message', line_text, 'type', 'nginx', 'path',
        CAST(file_id AS VARCHAR)) AS VARCHAR) AS record_value
    FROM access_log_lines"""

TOPIC_VALUES = f"SELECT topic, partition_no, record_offset, {sql.RECORD_TEXT} AS text FROM topic_records"

ACCEPTED_COMMENTS = f"""
    SELECT video_id, {sql.to_utc("created_at")} AS created_at, video_title, comment FROM {sql.ACCEPTED_RECORDS}"""

CLASSIFIER_TOKENS = f"""
    SELECT result_id, CAST(count(token) AS INTEGER) AS tokens,
        coalesce(string_agg(token, ' ' ORDER BY token_pos), '') AS kept_text
    FROM scored_comments LEFT JOIN (SELECT * FROM ({TOKENIZE_COMMENTS}) WHERE kept) USING (result_id)
    WHERE comment IS NOT NULL GROUP BY result_id"""

PREDICTED_COMMENTS = f"SELECT video_id, created_at, video_title, comment, prediction FROM ({SCORED_RECORDS})"

STREAMED_PREDICTIONS = PREDICTED_COMMENTS

STORED_AS_ONE_BATCH = f"""
    SELECT partition_no, record_offset, CAST(0 AS BIGINT) AS batch_id, video_id, created_at, video_title, comment,
        prediction,
        {sql.WINDOWED_SHARES}
    FROM ({SCORED_RECORDS}) WINDOW grp AS (PARTITION BY video_id)"""

RESULT_TIMES = f"SELECT result_id, {sql.format_iso('created_at')} AS created_at FROM scored_comments"

VIDEO_COUNTS = f"SELECT video_id, {sql.SENTIMENT_COUNTS} FROM scored_comments WHERE video_id IS NOT NULL GROUP BY ALL"

BATCH_PERCENTAGES = f"""
    SELECT batch_no, video_id, {sql.SHARES} FROM scored_comments WHERE video_id IS NOT NULL GROUP BY ALL"""

COMMENTS_WITH_BATCH_COUNTS = f"""
    SELECT result_id, batch_no, video_id, positive_comments, negative_comments FROM ({BATCH_RESULTS})"""

COMMENTS_WITH_OVERALL_SHARES = f"""
    SELECT result_id, video_id, {sql.to_utc("created_at")} AS created_at, video_title, comment, prediction,
        {sql.WINDOWED_SHARES}
    FROM scored_comments WHERE video_id IS NOT NULL WINDOW grp AS (PARTITION BY video_id)"""

STORED_BATCHES = """
    SELECT batch_no, count(video_id) AS results, count(*) - count(video_id) AS rejects FROM scored_comments
    GROUP BY batch_no"""

RECENT_COMMENTS = f"""
    SELECT * REPLACE ({sql.to_utc('created_at')} AS created_at) FROM (FROM scored_comments WHERE {sql.IS_RECENT})"""

TERM_FREQUENCIES = f"SELECT * FROM {sql.TERM_COUNTS}"

MESSAGE_SCORES = f"""
    SELECT message_id, message, sentiment_score, polarity FROM {sql.with_lexicon_scores("inbound_messages", "message")}"""

MESSAGE_PLACES = f"""
    SELECT message_id, ip, country_code, city, latitude, longitude FROM {sql.with_ip_location('inbound_messages')}"""

MESSAGES_AS_JSON_LINES = f"SELECT message_id, {_RECEIVED_AT_UTC} AS received_at, message, ip FROM inbound_messages"
