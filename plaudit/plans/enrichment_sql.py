"""DuckDB SQL equivalents of the plans in :mod:`plaudit.plans.enrichment`."""

from plaudit.plans import common_sql as sql

ENRICH_MESSAGES_TO_FILES = f"""
    SELECT message_id, {sql.to_utc("received_at")} AS received_at, message, ip, sentiment_score, polarity,
        country_code, city, latitude, longitude
    FROM {sql.with_ip_location(sql.with_lexicon_scores("inbound_messages", "message"))}"""

MESSAGE_SENTIMENT_BY_COUNTRY = f"""
    SELECT CAST(received_at AS DATE) AS message_day, coalesce(country_code, 'unknown') AS country_code,
        count(*) FILTER (polarity = 'positive') AS positive_messages,
        count(*) FILTER (polarity = 'negative') AS negative_messages,
        count(*) FILTER (polarity = 'neutral') AS neutral_messages, avg(sentiment_score) AS mean_score
    FROM (SELECT DISTINCT * FROM ({ENRICH_MESSAGES_TO_FILES})) GROUP BY ALL"""

_CLASS_SUMS = ", ".join(
    f"coalesce(sum(CAST({name}_weight AS DECIMAL(28, 9))), 0) AS {name}"
    for name in ("negative", "neutral", "positive")
)

PRETRAINED_MESSAGE_SENTIMENT = f"""
    WITH features AS (
        SELECT message_id, unnest([''] || words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])
            AS feature
        FROM (SELECT DISTINCT message_id, {sql.terms("message")} AS words FROM inbound_messages)),
    scores AS (
        SELECT message_id, {_CLASS_SUMS} FROM features LEFT JOIN general_sentiment_weights USING (feature) GROUP BY ALL)
    SELECT message_id, {sql.to_utc("received_at")} AS received_at, message, ip, negative::DOUBLE AS negative_score,
        neutral::DOUBLE AS neutral_score, positive::DOUBLE AS positive_score,
        CASE WHEN positive > greatest(negative, neutral) THEN 'positive'
            WHEN negative > greatest(neutral, positive) THEN 'negative' ELSE 'neutral' END AS polarity
    FROM inbound_messages JOIN scores USING (message_id)"""

LEXICON_MODEL_AGREEMENT = f"""
    SELECT video_id, count(*) FILTER (sentiment_score > 0) AS lexicon_positive,
        count(*) FILTER (sentiment_score < 0) AS lexicon_negative,
            count(*) FILTER (sentiment_score = 0) AS lexicon_neutral,
        count(*) FILTER (sign(sentiment_score) = 2 * prediction - 1) AS agreements,
        agreements / nullif(lexicon_positive + lexicon_negative, 0) AS agreement_rate
    FROM {sql.with_lexicon_scores("scored_comments", "comment")} WHERE video_id IS NOT NULL GROUP BY video_id"""

VALIDATE_IP_RANGES = """
    WITH valid AS (SELECT * FROM ip_ranges WHERE 0 <= ip_from AND ip_from <= ip_to AND ip_to <= 4294967295),
    shared AS (
        SELECT a.range_id, count(*) AS others, min(b.range_id) AS first_overlap_id
        FROM valid a JOIN valid b ON a.ip_from <= b.ip_to AND b.ip_from <= a.ip_to AND a.range_id <> b.range_id
        GROUP BY ALL)
    SELECT range_id,
        CASE WHEN range_id NOT IN (SELECT range_id FROM valid) THEN 'invalid'
            WHEN others > 0 THEN 'overlapping' ELSE 'ok' END AS status,
        coalesce(others, 0) AS overlap_count, first_overlap_id
    FROM ip_ranges LEFT JOIN shared USING (range_id)"""

ACCESS_LOG_BY_COUNTRY = f"""
    SELECT coalesce(country_code, 'unknown') AS country_code, count(*) AS line_count,
        count(DISTINCT address) AS addresses,
        count(*) / (SELECT count(*) FROM access_log_lines) * 100 AS traffic_percentage
    FROM {sql.with_ip_location("(SELECT split_part(line_text, ' ', 1) AS ip FROM access_log_lines)")} GROUP BY 1"""

_COMBINED_LOG_PATTERN = (
    r'^ *([^ "]+) [^ "]+ [^ "]+ \[(\d\d/[A-Z][a-z][a-z]/\d{4}:\d\d:\d\d:[0-5]\d) ([+-])(\d\d)([0-5]\d)\] '
    r'"([^ "]+) ([^ "]+) ([^ "]+)" (\d{3}) (\d{1,18}) "([^"]*)" "([^"]*)" *$'
)

LOAD_ACCESS_LOG_REQUESTS = f"""
    WITH cut AS (
        SELECT file_id, line_no, unnest(regexp_extract(line_text, '{_COMBINED_LOG_PATTERN}', ['client', 'clock', 'sign',
            'hh', 'mm', 'method', 'target', 'protocol', 'status', 'size', 'referrer', 'user_agent']))
        FROM access_log_lines),
    timed AS (
        SELECT *, try_strptime(clock, '%d/%b/%Y:%H:%M:%S') AS local_time,
            try_cast(sign || hh AS INTEGER) * 60 + try_cast(sign || mm AS INTEGER) AS ahead
        FROM cut)
    SELECT file_id, line_no, client IS NOT NULL AS parsed, client, local_time - to_minutes(ahead) AS requested_at,
        method, target, protocol, try_cast(status AS INTEGER) AS status_code, try_cast(size AS BIGINT) AS body_bytes,
        referrer, user_agent
    FROM access_log_lines
    LEFT JOIN (FROM timed WHERE year(local_time) > 0 AND abs(ahead) <= 18 * 60) USING (file_id, line_no)"""
