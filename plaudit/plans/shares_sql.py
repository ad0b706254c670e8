"""DuckDB reference queries for :mod:`plaudit.plans.shares`."""

from plaudit.plans import common_sql as sql

_COMMENTS_WITH_VIDEO = "(SELECT * FROM scored_comments WHERE video_id IS NOT NULL)"
_COMMENTS_WITH_DAY = f"(SELECT *, {sql.day('created_at')} AS comment_day FROM {_COMMENTS_WITH_VIDEO} WHERE created_at IS NOT NULL)"

# Result table rows, used to build the exported documents.
BATCH_RESULTS = f"""
    SELECT result_id, batch_no, video_id, {sql.format_iso("created_at")} AS created_at, video_title, comment, prediction,
        {sql.WINDOWED_SHARES}
    FROM {_COMMENTS_WITH_VIDEO} WINDOW grp AS (PARTITION BY batch_no, video_id)"""

VIDEO_OVERALL_SHARES = f"""
    SELECT video_id,
        first(video_title ORDER BY batch_no DESC, result_id DESC) FILTER (video_title IS NOT NULL) AS video_title,
        {sql.SHARES}, count(DISTINCT batch_no) AS batches,
        min(r.percentuale_positivi) AS lowest_batch_percentuale,
            max(r.percentuale_positivi) AS highest_batch_percentuale
    FROM ({BATCH_RESULTS}) r GROUP BY video_id"""

DASHBOARD_RECENT_SHARES = f"""
    SELECT video_id,
        first(video_title ORDER BY created_at DESC, result_id DESC) FILTER (video_title IS NOT NULL) AS video_title,
        max({sql.to_utc("created_at")}) AS last_comment_at, {sql.SHARES}
    FROM {_COMMENTS_WITH_VIDEO} WHERE {sql.IS_RECENT} GROUP BY video_id"""

DASHBOARD_PANEL_REFRESH = f"""
    WITH recent AS (SELECT * FROM scored_comments WHERE {sql.IS_RECENT}),
    minutes AS (SELECT prediction, strftime({sql.to_utc("created_at")}, '%Y-%m-%dT%H:%M:00') AS item FROM recent),
    words AS (SELECT prediction, unnest(list_distinct({sql.terms("comment")})) AS item FROM recent)
    SELECT *, (SELECT max({sql.to_utc("created_at")}) FROM recent) AS as_of FROM (
        SELECT 'total' AS panel, 'all' AS item, 'all' AS caption, {sql.SHARES} FROM recent
        UNION ALL SELECT 'video', video_id, coalesce(video_title, video_id), positive_comments, negative_comments,
            percentuale_positivi, percentuale_negativi FROM ({DASHBOARD_RECENT_SHARES})
        UNION ALL SELECT 'minute', item, item, {sql.SHARES} FROM minutes GROUP BY item
        UNION ALL (SELECT 'term', item, item, {sql.SHARES} FROM words GROUP BY item
            ORDER BY count(*) DESC, 2 LIMIT 100))"""

SHARES_WITHOUT_RECOLLECTION = f"""
    SELECT video_id, count(*) AS comments, {sql.POSITIVE_SHARE}, count(*) FILTER (copy_no = 1) AS distinct_comments,
        avg(prediction) FILTER (copy_no = 1) * 100 AS distinct_percentuale_positivi
    FROM (SELECT *, row_number() OVER (PARTITION BY video_id, comment ORDER BY batch_no, result_id) AS copy_no
        FROM {_COMMENTS_WITH_VIDEO} WHERE comment IS NOT NULL)
    GROUP BY video_id"""

SENTIMENT_TIMELINE = f"""
    WITH timed AS (
        SELECT {sql.hour("created_at")} AS hour_start, prediction FROM scored_comments WHERE created_at IS NOT NULL),
    hours AS (
        SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM timed)
    SELECT hour_start, {sql.SENTIMENT_COUNTS}, avg(prediction) * 100 AS percentuale_positivi,
        CAST(sum(count(prediction)) OVER last_day AS BIGINT) AS trailing_comments,
        sum({sql.POSITIVE_COUNT}) OVER last_day / nullif(sum(count(prediction)) OVER last_day, 0) * 100
            AS trailing_percentuale_positivi
    FROM hours LEFT JOIN timed USING (hour_start) GROUP BY hour_start
    WINDOW last_day AS (ORDER BY hour_start ROWS 23 PRECEDING)"""

DAILY_SENTIMENT_ROLLUP = f"""
    SELECT ['day_video', 'day', 'video', 'all'][grouping(comment_day, video_id) + 1] AS grain, comment_day, video_id,
        count(DISTINCT video_id) AS videos, {sql.SENTIMENT_COUNTS}, {sql.POSITIVE_SHARE}
    FROM {_COMMENTS_WITH_DAY} GROUP BY CUBE (comment_day, video_id) HAVING count(*) > 0"""

DAILY_VIDEO_RANKING = f"""
    WITH days AS (
        SELECT comment_day, video_id, count(*) AS comments, {sql.POSITIVE_SHARE}
        FROM {_COMMENTS_WITH_DAY} GROUP BY comment_day, video_id HAVING count(*) >= 5)
    SELECT comment_day, direction,
        CAST(row_number() OVER (PARTITION BY comment_day, direction ORDER BY
            CASE direction WHEN 'best' THEN -1 ELSE 1 END * percentuale_positivi, comments DESC, video_id) AS INTEGER)
            AS video_rank,
        video_id, comments, percentuale_positivi
    FROM (SELECT *, unnest(['best', 'worst']) AS direction FROM days) QUALIFY video_rank <= 10"""

VIDEO_SHARE_HISTORY = f"""
    SELECT *, lag(comment_day) OVER so_far AS previous_day,
        percentuale_positivi - lag(percentuale_positivi) OVER so_far AS change_points,
        CAST(sum(positive_comments + negative_comments) OVER so_far AS BIGINT) AS running_comments,
        sum(positive_comments) OVER so_far / running_comments * 100 AS running_percentuale_positivi
    FROM (SELECT video_id, comment_day, {sql.SENTIMENT_COUNTS}, {sql.POSITIVE_SHARE} FROM {_COMMENTS_WITH_DAY} GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY video_id ORDER BY comment_day)"""

LATEST_VIDEO_SHARES_UPSERT = f"""
    SELECT video_id, batch_no, max({sql.to_utc("created_at")}) AS last_comment_at, {sql.SHARES}
    FROM {_COMMENTS_WITH_VIDEO} GROUP BY video_id, batch_no QUALIFY batch_no = max(batch_no) OVER (PARTITION BY video_id)"""

SEARCH_INDEX_DELIVERY = f"""
    SELECT batch_no, count(*) AS documents, count(*) FILTER (fits) AS delivered, count(*) FILTER (NOT fits) AS refused
    FROM (SELECT batch_no, strlen(video_id) <= 32766 AND coalesce(year(created_at) BETWEEN 0 AND 9999, true) AS fits
        FROM {_COMMENTS_WITH_VIDEO})
    GROUP BY batch_no"""

STREAM_SLIDING_SHARES = f"""
    SELECT video_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, {sql.SENTIMENT_COUNTS}, {sql.POSITIVE_SHARE}
    FROM (SELECT *, date_trunc('minute', {sql.to_utc("created_at")}) - to_minutes(unnest(range(15))) AS window_start
        FROM {_COMMENTS_WITH_DAY})
    GROUP BY video_id, window_start"""

STREAM_HOURLY_SHARES_WITH_CUTOFF = f"""
    WITH judged AS (
        SELECT video_id, prediction, {sql.hour("created_at")} AS hour_start,
            coalesce({sql.hour("created_at")} + INTERVAL 3 HOUR <= max({sql.to_utc("created_at")})
                OVER (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
        FROM {_COMMENTS_WITH_DAY})
    SELECT video_id, hour_start, count(*) FILTER (NOT late AND prediction = 1) AS positive_comments,
        count(*) FILTER (NOT late AND prediction = 0) AS negative_comments,
        avg(prediction) FILTER (NOT late) * 100 AS percentuale_positivi, count(*) FILTER (late) AS late_comments
    FROM judged GROUP BY ALL"""

STREAM_COMMENT_BURSTS = f"""
    WITH marked AS (
        SELECT *, created_at > lag(created_at) OVER (PARTITION BY video_id ORDER BY created_at) + INTERVAL 15 MINUTE
            AS opens
        FROM {_COMMENTS_WITH_DAY}),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY video_id ORDER BY created_at) AS burst FROM marked)
    SELECT video_id, min({sql.to_utc("created_at")}) AS burst_start, max({sql.to_utc("created_at")}) AS burst_end,
        {sql.SENTIMENT_COUNTS}, {sql.POSITIVE_SHARE}
    FROM numbered GROUP BY video_id, burst"""
