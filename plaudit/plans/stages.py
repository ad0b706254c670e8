"""Plans that expose the output of individual pipeline stages, to trace where a row was changed or dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit import schemas
from plaudit.functions import payloads, ratios
from plaudit.functions.addresses import ipv4_number
from plaudit.functions.times import iso_seconds
from plaudit.jobs.results import ResultArchive, build_batch_results
from plaudit.jobs.scoring import ResultStore
from plaudit.model import evaluation, features, training
from plaudit.model.classifier import SentimentModel
from plaudit.model.registry import ModelRelease
from plaudit.operators import collect, documents, ingest, lines, records, shares, terms
from plaudit.operators.scaling import get_time_bounds
from plaudit.plans import inputs
from plaudit.session import materialize, new_scratch_path
from plaudit.sinks.segments import SegmentStore
from plaudit.sources.archive import read_table, read_text_table
from plaudit.sources.topics import COMMENT_TOPIC, FolderTopic, Topic
from plaudit.streaming import backfill, runner

_ENTRY = ("chart_id", "region_code", "chart_pos", "video_id", "video_title")
_THREAD = ("response_id", "thread_pos", "published_at", "comment")


def italian_charts(spark: SparkSession, archive: str) -> DataFrame:
    """Return the chart responses for the collector's default region."""
    charts = collect.filter_by_regions(read_table(spark, archive, "chart_responses"))
    return charts.select("chart_id", "run_id", "region_code", "fetched_at")


def chart_entries(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten all archived charts into one row per entry."""
    return collect.flatten_videos(
        read_table(spark, archive, "chart_responses"), limit=None
    ).select(*_ENTRY)


def leading_entries(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top 10 entries of each successful chart response, across all regions."""
    charts = collect.filter_by_regions(
        collect.filter_successful_responses(
            read_table(spark, archive, "chart_responses")
        ),
        regions=None,
    )
    return collect.flatten_videos(charts).select(*_ENTRY)


def entries_without_failed_calls(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top chart entries that have no failed comment API calls."""
    responses = read_table(spark, archive, "thread_responses")
    return collect.exclude_failed_videos(
        leading_entries(spark, archive), responses
    ).select(*_ENTRY)


def thread_comments(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top-level comment of every archived thread."""
    responses = read_table(spark, archive, "thread_responses")
    return collect.flatten_comments(responses, limit=None).select("video_id", *_THREAD)


def first_page_comments(spark: SparkSession, archive: str) -> DataFrame:
    """Return the first 100 comments of each successful response."""
    responses = collect.filter_successful_responses(
        read_table(spark, archive, "thread_responses")
    )
    return collect.flatten_comments(responses).select("video_id", *_THREAD)


def comments_with_videos(spark: SparkSession, archive: str) -> DataFrame:
    """Join every fetched comment to its chart entry, without applying limits."""
    joined = collect.join_responses_to_videos(
        read_table(spark, archive, "thread_responses"), chart_entries(spark, archive)
    )
    return collect.flatten_comments(joined, limit=None).select(*_ENTRY, *_THREAD)


def comments_of_all_regions(spark: SparkSession, archive: str) -> DataFrame:
    """Collect comments for all regions; a video that appears on two charts is included twice."""
    return collect.collect_comments(
        *inputs.responses(spark, archive), regions=None
    ).select(*_ENTRY, *_THREAD)


def failed_comment_calls(spark: SparkSession, archive: str) -> DataFrame:
    """The failed comment calls, with disabled comments told from other errors."""
    responses = read_table(spark, archive, "thread_responses")
    return collect.classify_errors(responses).select(
        "response_id", "video_id", "reason"
    )


def error_message_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Count failed calls by error message; unparseable error bodies are grouped under null."""
    return (
        collect.get_failed_calls(*inputs.responses(spark, archive))
        .groupBy("message")
        .agg(F.count("*").alias("calls"))
    )


def published_requests(spark: SparkSession, archive: str) -> DataFrame:
    """Write the collector's requests as JSON Lines, then read them back through the ingest parser."""
    outbox = SegmentStore(spark, new_scratch_path(spark, "requests"), "json")
    outbox.append(
        collect.build_post_requests(
            collect.collect_comments(*inputs.responses(spark, archive))
        )
    )
    parsed = ingest.parse_post_requests(outbox.read(schemas.HTTP_REQUESTS_SCHEMA))
    return parsed.select(
        "received_at", "http.method", "video_id", "video_title", "comment"
    )


def post_requests(spark: SparkSession, archive: str) -> DataFrame:
    """Return the requests that pass the ingest HTTP method filter."""
    return ingest.filter_by_method(read_table(spark, archive, "http_requests")).select(
        "request_id", "received_at", "body"
    )


def _build_events(
    spark: SparkSession, archive: str, event_time: ingest.EventTime
) -> DataFrame:
    events = ingest.with_event_payload(
        ingest.filter_by_method(read_text_table(spark, archive, "http_requests")),
        event_time,
    )
    return events.where(F.col("record_value").isNotNull())


def event_fields(spark: SparkSession, archive: str) -> DataFrame:
    """Return the field names left in each forwarded payload after transport fields are dropped."""
    field_names = payloads.field_names(F.col("record_value")).alias("field_names")
    return _build_events(spark, archive, "published").select("request_id", field_names)


def event_times(spark: SparkSession, archive: str) -> DataFrame:
    """Return each forwarded payload's original timestamp and the arrival time that replaces it."""
    parsed_bodies = records.parse_records(
        _build_events(spark, archive, "arrival"), F.col("body")
    )
    parsed_events = records.parse_records(
        parsed_bodies.withColumnRenamed("created_at", "sent_time"),
        F.col("record_value"),
    )
    return parsed_events.select("request_id", "sent_time", "created_at")


def appended_events(spark: SparkSession, archive: str) -> DataFrame:
    """Append all forwarded events to a topic in one batch, then parse them as the scoring job does."""
    topic = FolderTopic(spark, f"{new_scratch_path(spark, 'events')}/{COMMENT_TOPIC}")
    topic.append(_build_events(spark, archive, "arrival"))
    return records.parse_topic_records(topic.read()).select(
        "topic", "status", "video_id", "created_at", "comment"
    )


def log_events(spark: SparkSession, archive: str) -> DataFrame:
    """Convert each archived log line to the tagged event that the log shipper emits."""
    log_lines = read_table(spark, archive, "access_log_lines")
    path = F.col("file_id").cast("string").alias("path")
    return lines.to_log_events(log_lines.select(F.col("line_text").alias("line"), path))


def topic_values(spark: SparkSession, archive: str) -> DataFrame:
    """Decode the record values of all topics as text; invalid UTF-8 yields null."""
    text = payloads.decode_utf8(F.col("record_value")).alias("text")
    return read_table(spark, archive, "topic_records").select(
        "topic", "partition_no", "record_offset", text
    )


def accepted_comments(spark: SparkSession, archive: str) -> DataFrame:
    """Return the four parsed fields of each comment record accepted for scoring."""
    parsed = records.accepted(
        records.parse_topic_records(inputs.read_comment_records(spark, archive))
    )
    return parsed.select("video_id", "created_at", "video_title", "comment")


def classifier_tokens(spark: SparkSession, archive: str) -> DataFrame:
    """Return each stored comment's feature tokens as a count and a space-separated string."""
    tokens = features.feature_tokens(
        "comment", inputs.stop_words(spark, archive)
    ).alias("kept")
    tokenised = inputs.read_comment_texts(spark, archive).select("result_id", tokens)
    return tokenised.select(
        "result_id",
        F.size("kept").alias("tokens"),
        F.array_join("kept", " ").alias("kept_text"),
    )


def _predict_comments(comments: DataFrame, model: SentimentModel) -> DataFrame:
    created_at = iso_seconds("created_at").alias("created_at")
    return model.score(comments).select(
        "video_id", created_at, "video_title", "comment", "prediction"
    )


def predicted_comments(spark: SparkSession, archive: str) -> DataFrame:
    """Return each accepted comment record with the saved model's prediction."""
    return _predict_comments(
        accepted_comments(spark, archive), inputs.load_saved_model(spark, archive)
    )


def streamed_predictions(spark: SparkSession, archive: str) -> DataFrame:
    """Parse and score the comment topic in a streaming query, and return the saved model's predictions."""
    sink = SegmentStore(spark, new_scratch_path(spark, "predictions"))
    model = inputs.load_saved_model(spark, archive)

    def start_query(topic: Topic, checkpoint: str) -> StreamingQuery:
        comments = records.accepted(
            records.parse_topic_records(topic.subscribe(checkpoint))
        )
        return runner.start_append_stream(
            _predict_comments(comments, model), sink, checkpoint
        )

    backfill.backfill_from_topic(
        read_table(spark, archive, "topic_records"), COMMENT_TOPIC, start_query
    )
    return sink.read(
        "video_id string, created_at string, video_title string, comment string, prediction double"
    )


def streamed_batch_shares(spark: SparkSession, archive: str) -> DataFrame:
    """Return the rows that the scoring stream stores for the comment topic using the saved model."""
    return inputs.build_streamed_store(spark, archive).comments()


def stored_as_one_batch(spark: SparkSession, archive: str) -> DataFrame:
    """Score the whole comment topic as a single batch into a new result store, and return the stored comments."""
    store = ResultStore(spark, new_scratch_path(spark, "results"))
    release = ModelRelease(inputs.load_saved_model(spark, archive))
    store.score_batch(
        inputs.read_comment_records(spark, archive), release, batch=("archive", 0)
    )
    return store.comments()


def freshly_trained_shares(spark: SparkSession, archive: str) -> DataFrame:
    """Train on the CSV files, score the whole comment topic and add each video's shares, without storing results."""
    labelled = training.usable(inputs.read_csv_records(spark, archive)).select(
        "comment", "positive"
    )
    model = training.fit(
        training.TrainingExamples.prepare(labelled, inputs.stop_words(spark, archive))
    ).model
    return shares.with_shares(
        materialize(_predict_comments(accepted_comments(spark, archive), model))
    )


def training_accuracy(spark: SparkSession, archive: str) -> DataFrame:
    """Fit the classifier and return the training row count and training accuracy."""
    examples = training.TrainingExamples.prepare(
        inputs.training_rows(spark, archive), inputs.stop_words(spark, archive)
    )
    scored = training.fit(examples, allow_one_class=True).model.score_counts(
        examples.rows
    )
    return scored.agg(
        F.count("*").alias("training_rows"), evaluation.accuracy().alias("accuracy")
    )


def result_times(spark: SparkSession, archive: str) -> DataFrame:
    """Return each stored comment's timestamp in the ISO 8601 format used by results and documents."""
    scored = read_table(spark, archive, "scored_comments")
    return scored.select("result_id", iso_seconds("created_at").alias("created_at"))


def video_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Count positive and negative comments per video."""
    return shares.count_by_sentiment(
        shares.filter_has_video(read_table(spark, archive, "scored_comments")),
        ["video_id"],
    )


def batch_percentages(spark: SparkSession, archive: str) -> DataFrame:
    """Compute sentiment counts and percentages per micro-batch and video."""
    scored = shares.filter_has_video(read_table(spark, archive, "scored_comments"))
    group_keys = ["batch_no", "video_id"]
    return shares.count_by_sentiment(scored, group_keys).select(
        *group_keys, *ratios.share_columns()
    )


def comments_with_batch_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Join each stored comment to the sentiment counts for its micro-batch and video."""
    with_counts = shares.join_sentiment_counts(
        read_table(spark, archive, "scored_comments"), ["batch_no", "video_id"]
    )
    return with_counts.select(
        "result_id", "batch_no", "video_id", ratios.POSITIVE, ratios.NEGATIVE
    )


def comments_with_overall_shares(spark: SparkSession, archive: str) -> DataFrame:
    """Return each stored comment with its video's shares across all batches."""
    enriched = shares.with_shares(read_table(spark, archive, "scored_comments"))
    return enriched.select("result_id", *schemas.RESULT_COLUMNS)


def stored_batches(spark: SparkSession, archive: str) -> DataFrame:
    """Store the archived batches, and count result rows and rejected rows per batch."""
    store = ResultArchive(spark, new_scratch_path(spark, "results"))
    store.store(read_table(spark, archive, "scored_comments"))
    stored_rows = store.results.read().unionByName(
        store.rejects.read().drop("created_at"), allowMissingColumns=True
    )
    return stored_rows.groupBy("batch_no").agg(
        F.count("video_id").alias("results"),
        F.count_if(F.col("video_id").isNull()).alias("rejects"),
    )


def result_documents(spark: SparkSession, archive: str) -> DataFrame:
    """Build the JSON document for each result row without exporting it."""
    return build_batch_results(read_table(spark, archive, "scored_comments")).select(
        "result_id", documents.document()
    )


def recent_comments(spark: SparkSession, archive: str) -> DataFrame:
    """Return the stored comments in the dashboard window: the 15 minutes up to the latest comment."""
    scored = read_table(spark, archive, "scored_comments")
    return scored.where(shares.is_recent(get_time_bounds(scored, "created_at")[1]))


def term_frequencies(spark: SparkSession, archive: str) -> DataFrame:
    """Count the comments that contain each term."""
    return terms.count_term_sentiment(inputs.read_comment_texts(spark, archive))


def message_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the lexicon-based sentiment of each message."""
    scored = inputs.load_sentiment_lexicon(spark, archive).score(
        read_text_table(spark, archive, "inbound_messages"), "message"
    )
    return scored.select("message_id", "message", "sentiment_score", "polarity")


def message_places(spark: SparkSession, archive: str) -> DataFrame:
    """Geolocate each message's sender by IP address."""
    senders = read_table(spark, archive, "inbound_messages").select("message_id", "ip")
    return inputs.load_ip_locator(spark, archive).locate(
        senders, ipv4_number(F.col("ip"))
    )


def messages_as_json_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Append the messages to JSON Lines files and read them back."""
    sink = SegmentStore(spark, new_scratch_path(spark, "messages"), "json")
    sink.append(read_table(spark, archive, "inbound_messages"))
    return sink.read(schemas.INBOUND_MESSAGES)
