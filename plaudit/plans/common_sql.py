"""SQL fragments shared by the plans' DuckDB queries. Archive tables are referenced by name."""


def to_utc(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def day(timestamp_expr: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST({to_utc(timestamp_expr)} AS DATE)"


def hour(timestamp_expr: str) -> str:
    """Return SQL that truncates a timestamp to the hour in UTC."""
    return f"date_trunc('hour', {to_utc(timestamp_expr)})"


def epoch_seconds(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to whole seconds since the Unix epoch."""
    return f"(epoch_us(date_trunc('second', {to_utc(timestamp_expr)})) // 1000000)"


def format_iso(timestamp_expr: str) -> str:
    """Return SQL that formats a timestamp as ISO 8601 in UTC, with second precision."""
    return f"strftime({to_utc(timestamp_expr)}, '%Y-%m-%dT%H:%M:%S')"


def terms(text_expr: str) -> str:
    """Return SQL that tokenizes text into a list of lowercase search terms."""
    return rf"regexp_extract_all(lower(coalesce({text_expr}, '')), '[\p{{L}}\p{{N}}]+')"


def json_object(text_expr: str) -> str:
    """Return SQL that evaluates to the text if it is a single JSON object, and to null otherwise."""
    return f"CASE WHEN try(json_type({text_expr})) = 'OBJECT' THEN {text_expr} END"


POSITIVE_COUNT = "count(*) FILTER (prediction = 1)"
NEGATIVE_COUNT = "count(*) FILTER (prediction = 0)"
SENTIMENT_COUNTS = (
    f"{POSITIVE_COUNT} AS positive_comments, {NEGATIVE_COUNT} AS negative_comments"
)
POSITIVE_SHARE = f"{POSITIVE_COUNT} / nullif(count(*), 0) * 100 AS percentuale_positivi"
SHARES = f"{SENTIMENT_COUNTS}, {POSITIVE_SHARE}, {NEGATIVE_COUNT} / nullif(count(*), 0) * 100 AS percentuale_negativi"

# The four ``SHARES`` columns as window aggregates. The query must define a window named ``grp``.
WINDOWED_SHARES = f"""
    {POSITIVE_COUNT} OVER grp AS positive_comments, {NEGATIVE_COUNT} OVER grp AS negative_comments,
    {POSITIVE_COUNT} OVER grp / count(*) OVER grp * 100 AS percentuale_positivi,
    {NEGATIVE_COUNT} OVER grp / count(*) OVER grp * 100 AS percentuale_negativi"""

STOP_WORDS = "(SELECT word FROM lexicon WHERE stop_word)"

TRAINING_ROWS = (
    "(SELECT * FROM labelled_comments WHERE positive IN (0, 1) AND comment IS NOT NULL)"
)

TOKENS = r"""CASE
    WHEN comment = '' THEN ['']
    WHEN regexp_full_match(comment, '[\s\x0B]+') THEN []
    ELSE regexp_split_to_array(regexp_replace(lower(comment), '[\s\x0B]+$', ''), '[\s\x0B]') END"""

INTERCEPT = "coalesce((SELECT weight FROM model_weights WHERE bucket = -1), 0)"

IS_RECENT = (
    "created_at >= (SELECT max(created_at) FROM scored_comments) - INTERVAL 15 MINUTE"
)


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value}) * {factor}::UBIGINT % 4294967296::UBIGINT)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} | (({value}) >> {32 - bits}))"


def _murmur_buckets(source: str) -> str:
    """Return a ``(token, bucket)`` subquery that hashes tokens with MurmurHash3 x86_32, seed 42, modulo 65,536."""
    little_endian = " || ".join(
        f"substr(digits, 8 * at_word + {start}, 2)" for start in (7, 5, 3, 1)
    )
    return f"""(
        SELECT token, CAST(xor(third, third >> 16) % 65536 AS INTEGER) AS bucket FROM (
            SELECT token,
                xor(xor(state, words[-1]), strlen(token)::UBIGINT) AS first,
                {_multiply_uint32("xor(first, first >> 16)", 0x85EBCA6B)} AS second,
                {_multiply_uint32("xor(second, second >> 13)", 0xC2B2AE35)} AS third
            FROM (
                SELECT *, list_reduce(
                    list_prepend(42::UBIGINT, words[1:len(words) - 1]),
                    lambda h, k: ({_rotate_left_uint32("xor(h, k)", 13)} * 5 + {0xE6546B64}::UBIGINT) % 4294967296::UBIGINT
                ) AS state
                FROM (
                    SELECT token, list_transform(
                        list_transform(range(strlen(token) // 4 + 1),
                            lambda at_word: ('0x' || {little_endian})::UBIGINT),
                        lambda k: {_multiply_uint32(_rotate_left_uint32(_multiply_uint32("k", 0xCC9E2D51), 15), 0x1B873593)}
                    ) AS words
                    FROM (SELECT DISTINCT token, hex(encode(token)) || '00000000' AS digits FROM {source})))))"""


def explode_hashed_tokens(source: str) -> str:
    """Return a subquery with one row per comment ``token`` and its hash ``bucket``, excluding stop words."""
    return f"""(
        WITH kept AS (SELECT * FROM (SELECT *, unnest({TOKENS}) AS token FROM {source}) WHERE token NOT IN {STOP_WORDS})
        SELECT * FROM kept JOIN {_murmur_buckets("kept")} USING (token))"""


def with_predictions(source: str) -> str:
    """Return a subquery that drops null comments and adds the saved model's margin, probability and prediction."""
    return f"""(
        WITH taken AS (SELECT * FROM {source} WHERE comment IS NOT NULL),
        effects AS (
            SELECT comment, sum(idf * weight) AS effect
            FROM {explode_hashed_tokens("(SELECT DISTINCT comment FROM taken)")} JOIN model_weights USING (bucket) GROUP BY ALL)
        SELECT taken.*, coalesce(effect, 0) + {INTERCEPT} AS margin,
            1 / (1 + exp(-(coalesce(effect, 0) + {INTERCEPT}))) AS probability,
            CAST(coalesce(effect, 0) + {INTERCEPT} > 0 AS DOUBLE) AS prediction
        FROM taken LEFT JOIN effects USING (comment))"""


def parsed(source: str, json_expr: str) -> str:
    """Return a subquery that parses the comment record in ``json_expr``, adding its four fields and parse status."""
    timestamp_pattern = r"(\d{4}-\d\d-\d\d|\d{8})(?:[T ](\d\d(?::?\d\d)?|\d\d:?\d\d:?\d\d(?:[.,]\d+)?)(Z|[+-]\d\d(?::?\d\d)?)?)?"
    return rf"""(
        SELECT * EXCLUDE (part, digits),
            doc ->> 'videoId' AS video_id, doc ->> 'videoTitle' AS video_title, doc ->> 'comment' AS comment,
            CASE WHEN doc IS NULL THEN 'malformed' WHEN (doc ->> 'comment') IS NULL THEN 'no_comment'
                WHEN (doc ->> 'videoId') IS NULL THEN 'no_video' ELSE 'accepted' END AS status,
            CASE WHEN json_type(doc, 'created_at') IN ('BIGINT', 'UBIGINT') THEN try(to_timestamp(sent::BIGINT))
                WHEN part['day'] <> '' THEN try_cast(printf('%s-%s-%sT%s:%s:%s.%s%s',
                    digits[1:4], digits[5:6], digits[7:8], digits[9:10], digits[11:12], digits[13:14], digits[15:20],
                    coalesce(nullif(part['zone'], ''), 'Z')) AS TIMESTAMPTZ) END AS created_at
        FROM (
            SELECT *, doc ->> 'created_at' AS sent, regexp_extract(sent, '^{timestamp_pattern}$', ['day', 'clock', 'zone']) AS part,
                rpad(regexp_replace(part['day'] || part['clock'], '\D', '', 'g'), 20, '0') AS digits
            FROM (SELECT *, {json_object(json_expr)} AS doc FROM {source})))"""


RECORD_TEXT = "try(decode(record_value))"
PARSED_TOPIC = parsed(
    "(SELECT * FROM topic_records WHERE topic = 'comments')", RECORD_TEXT
)
ACCEPTED_RECORDS = f"(SELECT * FROM {PARSED_TOPIC} WHERE status = 'accepted')"
PARSED_POST_REQUESTS = parsed(
    "(SELECT * FROM http_requests WHERE http.method = 'POST')", "body"
)

# Top-level JSON keys of the request body ``doc``, excluding transport metadata fields.
PAYLOAD_FIELDS = """list_filter(json_keys(doc),
    lambda name: name NOT IN ('@timestamp', '@version', 'http', 'url', 'user_agent', 'host', 'event'))"""

ERROR_MESSAGE = f"""CASE WHEN json_type({json_object("error_body")}, '$.error.message') = 'VARCHAR'
    THEN ({json_object("error_body")}) ->> '$.error.message' END"""
ERROR_REASON = f"CASE WHEN contains({ERROR_MESSAGE}, 'disabled comments') THEN 'comments_disabled' ELSE 'other' END"

ALL_ENTRIES = """(
    SELECT chart_id, run_id, region_code, charted_at, chart_failed, chart_pos,
        entry.id AS video_id, entry.snippet.title AS video_title
    FROM (SELECT *, fetched_at AS charted_at, error_body IS NOT NULL AS chart_failed, unnest(entries) AS entry,
        CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS chart_pos FROM chart_responses))"""
TOP_ENTRIES = f"(SELECT * FROM {ALL_ENTRIES} WHERE chart_pos < 10 AND NOT chart_failed)"

ALL_THREADS = """(
    SELECT response_id, chart_id, video_id, fetched_at, error_body, thread_pos,
        thread.snippet.top_level_comment.snippet.published_at AS published_at,
        thread.snippet.top_level_comment.snippet.text_display AS comment
    FROM (SELECT *, unnest(threads) AS thread, CAST(generate_subscripts(threads, 1) - 1 AS INTEGER) AS thread_pos
        FROM thread_responses))"""
FIRST_PAGE_THREADS = (
    f"(SELECT * FROM {ALL_THREADS} WHERE thread_pos < 100 AND error_body IS NULL)"
)

RAW_CALLS = f"""(
    SELECT *, body AS error_body, CASE WHEN http_status = 200 THEN {json_object("body")} END AS answer
    FROM raw_responses WHERE call_kind IN ('chart', 'thread'))"""
_RAW_ITEMS = f"""(
    SELECT *, unnest(listed) AS item, CAST(generate_subscripts(listed, 1) - 1 AS INTEGER) AS position
    FROM (SELECT call_kind, response_id, chart_id, region_code, video_id, fetched_at,
        json_extract(answer, '$.items[*]') AS listed FROM {RAW_CALLS}))"""
RAW_ENTRIES = f"""(
    SELECT response_id AS chart_id, region_code, fetched_at AS charted_at, position AS chart_pos,
        item ->> '$.id' AS video_id, item ->> '$.snippet.title' AS video_title
    FROM {_RAW_ITEMS} WHERE call_kind = 'chart')"""
RAW_THREADS = f"""(
    SELECT response_id, chart_id, video_id, fetched_at, position AS thread_pos,
        item ->> '$.snippet.topLevelComment.snippet.publishedAt' AS published_at,
        item ->> '$.snippet.topLevelComment.snippet.textDisplay' AS comment
    FROM {_RAW_ITEMS} WHERE call_kind = 'thread')"""

COLLECTED_COMMENTS = f"""(
    SELECT * FROM {TOP_ENTRIES} JOIN {FIRST_PAGE_THREADS} USING (chart_id, video_id) WHERE region_code IS NOT NULL)"""
COLLECTED_COMMENTS_ITALY = (
    f"(SELECT * FROM {COLLECTED_COMMENTS} WHERE region_code = 'IT')"
)

TERM_COUNTS = f"""(
    SELECT term, {SENTIMENT_COUNTS}, count(*) AS comments
    FROM (SELECT prediction, unnest(list_distinct({terms("comment")})) AS term FROM scored_comments) GROUP BY term)"""


def with_ip_location(source: str) -> str:
    """Return a subquery that adds the numeric ``address`` and geolocation of each row's ``ip``."""
    return rf"""(
        WITH senders AS (SELECT * FROM {source}),
        numbers AS (
            SELECT ip, ((part[1] * 256 + part[2]) * 256 + part[3]) * 256 + part[4] AS address
            FROM (SELECT DISTINCT ip, try_cast(string_split(ip, '.') AS BIGINT[]) AS part FROM senders
                WHERE regexp_full_match(ip, '[0-9]{{1,3}}(\.[0-9]{{1,3}}){{3}}'))
            WHERE list_max(part) <= 255),
        places AS (
            SELECT ip, country_code, city, latitude, longitude
            FROM numbers JOIN ip_ranges ON address BETWEEN ip_from AND ip_to
            QUALIFY row_number() OVER (PARTITION BY ip ORDER BY ip_to::HUGEINT - ip_from, range_id) = 1)
        SELECT * FROM senders LEFT JOIN numbers USING (ip) LEFT JOIN places USING (ip))"""


def with_lexicon_scores(source: str, text_col: str) -> str:
    """Return a subquery that adds the lexicon-based ``sentiment_score`` and ``polarity`` of ``text_col``."""
    return f"""(
        WITH texts AS (SELECT * FROM {source}),
        totals AS (
            SELECT {text_col}, CAST(sum(weight) AS BIGINT) AS total
            FROM (SELECT {text_col}, unnest({terms(text_col)}) AS word FROM (SELECT DISTINCT {text_col} FROM texts))
            JOIN lexicon USING (word) GROUP BY ALL)
        SELECT texts.*, coalesce(total, 0) AS sentiment_score,
            CASE WHEN total > 0 THEN 'positive' WHEN total < 0 THEN 'negative' ELSE 'neutral' END AS polarity
        FROM texts LEFT JOIN totals USING ({text_col}))"""
