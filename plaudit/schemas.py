"""Explicit Spark DDL schemas for the inputs and stored results. Schema inference is never used."""

CHART_RESPONSES_SCHEMA = """
    chart_id bigint, run_id bigint, region_code string, fetched_at timestamp,
    entries array<struct<id string, snippet struct<title string>, statistics struct<view_count string>>>,
    error_body string"""

THREAD_RESPONSES_SCHEMA = """
    response_id bigint, chart_id bigint, video_id string, fetched_at timestamp,
    threads array<struct<snippet struct<top_level_comment struct<
        snippet struct<published_at string, text_display string>>>>>,
    error_body string"""

RAW_RESPONSES_SCHEMA = """
    response_id bigint, call_kind string, chart_id bigint, region_code string, video_id string,
    fetched_at timestamp, http_status int, body string"""

HTTP_REQUESTS_SCHEMA = """
    request_id bigint, received_at timestamp, event_version string,
    http struct<method string, version string>, url struct<domain string, port int, path string>,
    user_agent struct<original string>, host struct<ip string>, body string"""

TOPIC_RECORDS = """
    topic string, partition_no bigint, record_offset bigint, appended_at timestamp,
    timestamp_type int, record_key binary, record_value binary"""

LABEL_FILES = "file_id bigint, content string"

# Manually annotated label columns of the training data, in CSV field order.
ANNOTATIONS = (
    "subjective",
    "positive",
    "negative",
    "ironic",
    "lpositive",
    "lnegative",
    "top",
)

LABELLED_COMMENTS = (
    f"id string, {', '.join(f'{name} int' for name in ANNOTATIONS)}, comment string"
)

SCORED_COMMENTS = """
    result_id bigint, batch_no bigint, created_at timestamp, video_id string, video_title string,
    comment string, prediction double"""

INBOUND_MESSAGES = "message_id bigint, received_at timestamp, message string, ip string"

ACCESS_LOG_LINES = "file_id bigint, line_no bigint, line_text string"

MODEL_WEIGHTS = "bucket bigint, idf double, weight double"

GENERAL_SENTIMENT_WEIGHTS = "feature string, negative_weight double, neutral_weight double, positive_weight double"

QUEUED_DOCUMENTS = "document_id bigint, batch_no bigint, document string"

SEARCH_REQUESTS = "search_id bigint, search_text string, phrase boolean, from_time timestamp, to_time timestamp"

LEXICON = "word string, stop_word boolean, weight int"

LOCATION_FIELDS = "country_code string, city string, latitude double, longitude double"

IP_RANGES = f"range_id bigint, ip_from bigint, ip_to bigint, {LOCATION_FIELDS}"

ENRICHED_MESSAGES = (
    f"{INBOUND_MESSAGES}, sentiment_score bigint, polarity string, {LOCATION_FIELDS}"
)

# Positive and negative counts and percentages for a group of comments.
SENTIMENT_COUNT_FIELDS = "positive_comments bigint, negative_comments bigint"
SENTIMENT_SHARE_FIELDS = f"{SENTIMENT_COUNT_FIELDS}, percentuale_positivi double, percentuale_negativi double"

# A scored comment with its video's sentiment counts and percentages within the micro-batch.
RESULT = f"""
    video_id string, created_at string, video_title string, comment string, prediction double, {SENTIMENT_SHARE_FIELDS}"""
RESULT_COLUMNS = tuple(field.split()[0] for field in RESULT.split(","))
