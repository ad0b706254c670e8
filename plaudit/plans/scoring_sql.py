"""DuckDB reference queries for :mod:`plaudit.plans.scoring`, using the saved model."""

from plaudit.plans import common_sql as sql

_RESCORED = sql.with_predictions("(SELECT * EXCLUDE (prediction) FROM scored_comments)")
_WEIGHTED_TOKENS = f"{sql.explode_hashed_tokens('scored_comments')} LEFT JOIN model_weights USING (bucket)"

SCORE_WITH_SAVED_MODEL = f"""
    SELECT response_id, thread_pos, video_id, margin, probability, prediction FROM {sql.with_predictions(sql.ALL_THREADS)}"""

EXPLAIN_PREDICTIONS = f"""
    WITH effects AS (
        SELECT result_id, token, count(*) * any_value(idf * weight) AS effect FROM {_WEIGHTED_TOKENS} GROUP BY ALL)
    SELECT result_id, coalesce(sum(effect), 0) + {sql.INTERCEPT} AS margin,
        first(token ORDER BY effect DESC, token) FILTER (effect > 0) AS positive_token,
        max(effect) FILTER (effect > 0) AS positive_effect,
        first(token ORDER BY effect, token) FILTER (effect < 0) AS negative_token,
        min(effect) FILTER (effect < 0) AS negative_effect
    FROM scored_comments LEFT JOIN effects USING (result_id) WHERE comment IS NOT NULL GROUP BY result_id"""

INFLUENTIAL_TOKENS = f"""
    SELECT CASE WHEN effect > 0 THEN 'positive' ELSE 'negative' END AS direction,
        CAST(row_number() OVER (PARTITION BY effect > 0 ORDER BY abs(occurrences * effect) DESC, token) AS INTEGER)
            AS token_rank,
        token, bucket, occurrences, effect, occurrences * effect AS total_effect
    FROM (SELECT token, bucket, idf * weight AS effect, count(*) AS occurrences FROM {_WEIGHTED_TOKENS} GROUP BY ALL)
    WHERE effect <> 0 QUALIFY token_rank <= 50"""

MODEL_COVERAGE_DAILY = f"""
    WITH counted AS (
        SELECT result_id, count(*) AS kept, count(*) FILTER (idf <> 0) AS known FROM {_WEIGHTED_TOKENS} GROUP BY ALL)
    SELECT {sql.day("created_at")} AS comment_day, count(*) AS comments,
        CAST(coalesce(sum(kept), 0) AS BIGINT) AS tokens,
        CAST(coalesce(sum(kept - known), 0) AS BIGINT) AS unknown_tokens, sum(kept - known) / sum(kept) AS unknown_rate,
        count(*) FILTER (coalesce(known, 0) = 0) AS blind_comments
    FROM scored_comments LEFT JOIN counted USING (result_id)
    WHERE comment IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL"""

RESCORE_STORED_COMMENTS = f"""
    SELECT result_id, batch_no, video_id, old_prediction, prediction, prediction <> old_prediction AS changed,
        {sql.WINDOWED_SHARES}
    FROM (SELECT result_id, s.batch_no, s.video_id, s.prediction AS old_prediction,
            coalesce(r.prediction, s.prediction) AS prediction
        FROM scored_comments s LEFT JOIN {_RESCORED} r USING (result_id))
    WHERE video_id IS NOT NULL WINDOW grp AS (PARTITION BY batch_no, video_id)"""

REPLAY_TOPIC_SINCE = f"""
    WITH log AS (SELECT * FROM topic_records WHERE topic = 'comments'),
    starts AS (
        SELECT partition_no, min(record_offset) AS first_offset FROM log
        WHERE appended_at >= (SELECT max(appended_at) FROM log) - INTERVAL 168 HOUR GROUP BY ALL)
    SELECT partition_no, record_offset, {sql.to_utc("appended_at")} AS appended_at, video_id,
        {sql.format_iso("created_at")} AS created_at, prediction
    FROM {sql.with_predictions(sql.ACCEPTED_RECORDS)} JOIN starts USING (partition_no) WHERE record_offset >= first_offset"""

_UNWRAPPED_REJECTS = f"""(
    SELECT partition_no, record_offset, status AS old_status, {sql.RECORD_TEXT} AS original,
        CASE WHEN try(json_array_length(original)) = 1 THEN CAST(try(json_extract(original, '$[0]')) AS VARCHAR)
            ELSE original END AS unwrapped
    FROM {sql.PARSED_TOPIC} WHERE status <> 'accepted')"""

RECOVER_REJECTED_RECORDS = f"""
    WITH titles AS (
        SELECT video_title, min(video_id) AS agreed FROM {sql.ACCEPTED_RECORDS}
        GROUP BY ALL HAVING count(DISTINCT video_id) = 1),
    repaired AS (
        SELECT partition_no, record_offset, old_status,
            CASE WHEN status = 'no_video' AND agreed IS NOT NULL THEN 'accepted' ELSE status END AS status,
            coalesce(video_id, agreed) AS video_id, {sql.format_iso("created_at")} AS created_at, video_title, comment
        FROM {sql.parsed(_UNWRAPPED_REJECTS, "unwrapped")} LEFT JOIN titles USING (video_title))
    SELECT repaired.*, prediction FROM repaired
    LEFT JOIN {sql.with_predictions("(FROM repaired WHERE status = 'accepted')")} USING (partition_no, record_offset)"""

STREAM_RUNNING_SHARES = f"""
    SELECT video_id, max({sql.to_utc("appended_at")}) AS last_appended_at, {sql.SHARES}
    FROM {sql.with_predictions(sql.ACCEPTED_RECORDS)} GROUP BY video_id"""

# Expected output of a scoring stream, excluding columns that depend on micro-batch boundaries.
SCORED_RECORDS = f"""
    SELECT partition_no, record_offset, video_id, {sql.format_iso("created_at")} AS created_at, video_title, comment,
        prediction
    FROM {sql.with_predictions(sql.ACCEPTED_RECORDS)}"""

# Exact values that ``sampled_video_shares`` estimates.
RESCORED_VIDEO_SHARES = f"""
    SELECT video_id, count(*) AS comments, {sql.POSITIVE_SHARE} FROM {_RESCORED} WHERE video_id IS NOT NULL
    GROUP BY ALL"""
