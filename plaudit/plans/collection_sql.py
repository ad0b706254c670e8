"""DuckDB SQL equivalents of the plans in :mod:`plaudit.plans.collection`."""

from plaudit.plans import common_sql as sql

COLLECT_TRENDING_COMMENTS = f"""
    SELECT chart_id, chart_pos, response_id, thread_pos, video_id, video_title, published_at AS created_at, comment
    FROM {sql.COLLECTED_COMMENTS_ITALY}"""

COLLECT_FROM_RAW_RESPONSES = f"""
    SELECT chart_id, chart_pos, response_id, thread_pos, 'comment' AS outcome, video_id, video_title,
        published_at AS created_at, comment, NULL AS message
    FROM {sql.RAW_ENTRIES} JOIN {sql.RAW_THREADS} USING (chart_id, video_id)
    UNION ALL
    SELECT chart_id, NULL, response_id, NULL, {sql.ERROR_REASON}, video_id, NULL, NULL, NULL, {sql.ERROR_MESSAGE}
    FROM {sql.RAW_CALLS} WHERE answer IS NULL"""

COLLECT_ALL_REGIONS = f"""
    SELECT run_id, video_id, count(DISTINCT region_code) AS regions, count(*) AS records,
        count(DISTINCT [published_at, comment]) AS distinct_comments
    FROM {sql.COLLECTED_COMMENTS} GROUP BY ALL"""

FETCH_ERROR_REPORT = f"""
    SELECT call_kind, call_id, region_code, video_id, {sql.ERROR_MESSAGE} AS message, {sql.ERROR_REASON} AS reason
    FROM (
        SELECT 'chart' AS call_kind, chart_id AS call_id, region_code, NULL AS video_id, error_body FROM chart_responses
        UNION ALL
        SELECT 'thread', response_id, region_code, video_id, t.error_body
        FROM thread_responses t LEFT JOIN chart_responses USING (chart_id))
    WHERE error_body IS NOT NULL"""

COLLECTOR_RUN_COVERAGE = f"""
    WITH judged AS (
        SELECT run_id, CASE
            WHEN count(response_id) = 0 THEN 'missing' WHEN bool_or(error_body IS NULL) THEN 'fetched'
            WHEN bool_or({sql.ERROR_REASON} = 'comments_disabled') THEN 'disabled' ELSE 'failed' END AS outcome
        FROM {sql.TOP_ENTRIES} LEFT JOIN thread_responses USING (chart_id, video_id)
        GROUP BY run_id, chart_id, chart_pos),
    runs AS (SELECT run_id, count(*) AS charts, count(error_body) AS failed_charts FROM chart_responses GROUP BY ALL)
    SELECT run_id, charts, failed_charts, count(outcome) AS entries,
        count(*) FILTER (outcome = 'fetched') AS fetched, count(*) FILTER (outcome = 'disabled') AS disabled,
        count(*) FILTER (outcome = 'failed') AS failed, count(*) FILTER (outcome = 'missing') AS missing
    FROM runs LEFT JOIN judged USING (run_id) GROUP BY ALL"""

CHART_MOVEMENTS = f"""
    WITH charts AS (
        SELECT chart_id, region_code, lag(chart_id) OVER (PARTITION BY region_code
            ORDER BY fetched_at, chart_id) AS previous
        FROM chart_responses WHERE region_code IS NOT NULL AND fetched_at IS NOT NULL AND error_body IS NULL),
    ranks AS (
        SELECT chart_id AS ranked_in, video_id, min(chart_pos) + 1 AS place
        FROM {sql.TOP_ENTRIES} WHERE video_id IS NOT NULL GROUP BY ALL)
    SELECT chart_id, video_id, region_code, chart_rank, previous_rank, CASE
        WHEN previous_rank IS NULL THEN 'new' WHEN chart_rank IS NULL THEN 'dropped'
        WHEN chart_rank < previous_rank THEN 'up' WHEN chart_rank > previous_rank THEN 'down'
            ELSE 'same' END AS movement
    FROM (SELECT chart_id, region_code, video_id, place AS chart_rank FROM charts JOIN ranks ON ranked_in = chart_id)
    FULL JOIN (SELECT chart_id, region_code, video_id, place AS previous_rank
        FROM charts JOIN ranks ON ranked_in = previous)
        USING (chart_id, region_code, video_id)"""

VIDEO_CATALOG_UPSERT = f"""
    SELECT video_id,
        first(video_title ORDER BY charted_at DESC NULLS LAST, chart_id DESC, chart_pos)
            FILTER (video_title IS NOT NULL) AS video_title,
        count(DISTINCT chart_id) AS charts, count(DISTINCT region_code) AS regions, min(chart_pos) + 1 AS best_rank,
        min({sql.to_utc("charted_at")}) AS first_seen, max({sql.to_utc("charted_at")}) AS last_seen
    FROM {sql.TOP_ENTRIES} WHERE video_id IS NOT NULL GROUP BY video_id"""

MERGE_NEW_COMMENTS = f"""
    SELECT video_id, published_at, comment, count(DISTINCT response_id) AS responses,
        min(response_id) AS first_response_id, max(response_id) AS last_response_id
    FROM {sql.FIRST_PAGE_THREADS} WHERE video_id IS NOT NULL AND published_at IS NOT NULL AND comment IS NOT NULL
    GROUP BY ALL"""

REGION_SENTIMENT_SHARES = f"""
    SELECT region_code, video_id, {sql.SENTIMENT_COUNTS}, {sql.POSITIVE_SHARE},
        CAST(sum(count(*)) OVER country AS BIGINT) AS region_comments,
        sum({sql.POSITIVE_COUNT}) OVER country / sum(count(*)) OVER country * 100 AS region_percentuale_positivi
    FROM {sql.with_predictions(sql.COLLECTED_COMMENTS)} GROUP BY region_code, video_id WINDOW country AS (PARTITION BY region_code)"""

CHART_POSITION_SENTIMENT = f"""
    WITH scored AS {sql.with_predictions(sql.COLLECTED_COMMENTS_ITALY)},
    per_chart AS (SELECT chart_pos, {sql.POSITIVE_SHARE} FROM scored GROUP BY chart_pos, chart_id),
    means AS (SELECT chart_pos, avg(percentuale_positivi) AS mean FROM per_chart GROUP BY ALL)
    SELECT chart_pos, count(DISTINCT chart_id) AS charts, count(DISTINCT video_id) AS videos,
        {sql.SENTIMENT_COUNTS}, {sql.POSITIVE_SHARE}, any_value(mean) AS mean_chart_percentuale
    FROM scored JOIN means USING (chart_pos) GROUP BY chart_pos"""

TRENDING_SENTIMENT_END_TO_END = f"""
    SELECT video_id, max(video_title) AS video_title, {sql.SHARES}
    FROM {sql.with_predictions(sql.COLLECTED_COMMENTS_ITALY)} GROUP BY video_id"""

STREAM_MATCH_CHARTS_TO_THREADS = f"""
    SELECT e.chart_id, chart_pos, e.video_id, video_title, response_id,
        CASE WHEN response_id IS NOT NULL THEN CAST(least(coalesce(len(threads), 0), 100) AS INTEGER) END
            AS thread_count
    FROM {sql.TOP_ENTRIES} e LEFT JOIN thread_responses t
        ON t.chart_id = e.chart_id AND t.video_id = e.video_id AND t.error_body IS NULL
        AND t.fetched_at BETWEEN charted_at AND charted_at + INTERVAL 15 MINUTE
    WHERE e.video_id IS NOT NULL AND charted_at IS NOT NULL"""
