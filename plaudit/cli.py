"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaudit import schemas
from plaudit.jobs import catalogs, export
from plaudit.jobs.access_log import RequestLog
from plaudit.jobs.chain import run_pipeline
from plaudit.jobs.collector import FAILED_CALLS_SCHEMA, run_collector, run_raw_collector
from plaudit.jobs.consumer import ConsumerGroup
from plaudit.jobs.recovery import recover_rejects
from plaudit.jobs.results import ResultArchive
from plaudit.jobs.scoring import ResultStore, replay_since
from plaudit.jobs.training import run_training
from plaudit.model.features import collect_stop_words
from plaudit.model.registry import ModelRegistry
from plaudit.operators import collect
from plaudit.operators.geo import IpLocator
from plaudit.operators.lexicon import SentimentLexicon
from plaudit.operators.lines import LOG_TYPE
from plaudit.operators.scaling import TimeRange
from plaudit.operators.shares import DASHBOARD_WINDOW_MINUTES
from plaudit.plans import inputs
from plaudit.plans.catalogue import PLANS, describe_plans
from plaudit.session import build_session
from plaudit.sinks.search_index import open_index
from plaudit.sinks.segments import SegmentStore
from plaudit.sources import landing
from plaudit.sources.topics import Topic, open_topic
from plaudit.sources.training_csv import read_training_csv
from plaudit.streaming import connectors, runner
from plaudit.streaming.bursts import CommentBursts
from plaudit.streaming.dashboard import Dashboard
from plaudit.streaming.enrichment import start_enrichment
from plaudit.streaming.hourly import HourlyShares
from plaudit.streaming.ingest import start_ingest, start_ingest_once
from plaudit.streaming.matching import ChartMatches
from plaudit.streaming.scoring import start_indexing, start_scoring
from plaudit.streaming.sliding import SlidingWindowShares
from plaudit.streaming.totals import RunningShares

Option = tuple[str, dict]
Action = Callable[[SparkSession, Namespace], None]

_COMMAND_REGISTRY: dict[str, tuple[Action, Sequence[Option]]] = {}


def _register_command(name: str, *options: Option) -> Callable[[Action], Action]:
    def register(action: Action) -> Action:
        _COMMAND_REGISTRY[name] = (action, options)
        return action

    return register


def _option(name: str, text: str, **kwargs: object) -> Option:
    return name, {"help": text, **kwargs}


def _required_option(name: str, text: str, **kwargs: object) -> Option:
    return _option(name, text, required=True, **kwargs)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_FORMAT = _option(
    "--format",
    "format of the input files",
    choices=["parquet", "json"],
    default="parquet",
)
_OUTPUT = _required_option("--output", "folder to write to")
_TOPIC = _required_option("--topic", "kafka://host:port/name, or the folder of a topic")
_MODELS = _required_option("--models", "folder of the model registry")
_ARCHIVE = _required_option("--archive", "folder with one <name>.parquet per table")
_SCORED = _required_option("--scored", "folder of archived, scored comments")
_CHARTS = _required_option("--charts", "folder of saved chart responses")
_THREADS = _required_option("--threads", "folder of saved comment-thread responses")
_REQUESTS = _required_option("--requests", "folder of requests")
_FAILURES = _required_option("--failures", "folder for the failed calls")
_STORE = _required_option("--store", "the output folder of the score command")
_LABEL = _option("--label", "name of this run; running it again publishes nothing new")
_DELIVERY_OPTIONS = (
    _FORMAT,
    _required_option("--index", "index URL or bulk folder"),
    _required_option("--refusals", "folder for the refused documents"),
    _LABEL,
)
_LEXICON = _option(
    "--lexicon", "Parquet word list with the stop words (default: Spark's Italian list)"
)
_PENALTY = _option(
    "--penalty", "strength of the squared-weight penalty", type=float, default=0.0
)
_SINGLE_LINE = _option(
    "--single-line",
    "no CSV field spans lines, which makes reading cheaper",
    action="store_true",
)
_TRAINING_OPTIONS = (_LEXICON, _PENALTY, _SINGLE_LINE)
_COLLECTION_OPTIONS = (
    _CHARTS,
    _THREADS,
    _FORMAT,
    _option(
        "--regions",
        "country codes; give none for every country",
        nargs="*",
        default=collect.DEFAULT_REGIONS,
    ),
    _LABEL,
)
_STREAM_OPTIONS = (
    _required_option("--checkpoint", "shared folder for the stream's position"),
    _option(
        "--every",
        "trigger interval such as '60 seconds' (default: process what is there and stop)",
    ),
    _option("--restarts", "how often to restart after a failure", type=int, default=3),
    _option(
        "--read-option",
        "option for Spark's source, such as maxBytesPerTrigger=10g; may be repeated",
        type=_parse_key_value,
        action="append",
        metavar="KEY=VALUE",
    ),
)


def _run_stream(
    args: Namespace, start: Callable[[str, str | None], StreamingQuery]
) -> None:
    runner.run_with_restarts(lambda: start(args.checkpoint, args.every), args.restarts)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()


def _get_read_options(args: Namespace) -> dict[str, str]:
    return dict(getattr(args, "read_option", None) or ())


def _open_topic_from_args(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(spark, args.topic, **_get_read_options(args))


def _read_scored_comments(
    spark: SparkSession, args: Namespace, stream: bool = False
) -> DataFrame:
    return landing.read_folder(
        spark,
        args.scored,
        schemas.SCORED_COMMENTS,
        args.format,
        stream,
        **_get_read_options(args),
    )


@_register_command(
    "collect",
    *_COLLECTION_OPTIONS,
    _REQUESTS,
    _FAILURES,
    _option("--videos", "videos per chart", type=int, default=collect.VIDEOS_PER_CHART),
    _option(
        "--comments", "comments per video", type=int, default=collect.THREADS_PER_VIDEO
    ),
)
def _collect(spark: SparkSession, args: Namespace) -> None:
    """Publish the comments on trending videos as requests."""
    charts = landing.read_charts(spark, args.charts, args.format)
    threads = landing.read_threads(spark, args.threads, args.format)
    requests = SegmentStore(spark, args.requests)
    failures = SegmentStore(spark, args.failures)
    run_collector(
        charts,
        threads,
        requests,
        failures,
        args.regions or None,
        args.videos,
        args.comments,
        args.label,
    )
    failures.read(FAILED_CALLS_SCHEMA).groupBy("call_kind", "reason").count().show()


@_register_command(
    "collect-raw",
    _required_option(
        "--responses", "folder of calls saved with the API's own JSON as their body"
    ),
    _FORMAT,
    _REQUESTS,
    _FAILURES,
    _option("--regions", "country codes (default: all charts)", nargs="*"),
    _option("--videos", "videos per chart (default: all)", type=int),
    _option("--comments", "comments per video (default: all)", type=int),
    _LABEL,
)
def _collect_raw(spark: SparkSession, args: Namespace) -> None:
    """Publish the comments from saved raw API responses."""
    raw_responses = landing.read_raw_responses(spark, args.responses, args.format)
    requests = SegmentStore(spark, args.requests)
    failures = SegmentStore(spark, args.failures)
    outcomes = run_raw_collector(
        raw_responses,
        requests,
        failures,
        args.regions,
        args.videos,
        args.comments,
        args.label,
    )
    outcomes.groupBy("outcome").count().show()


@_register_command(
    "ingest",
    _REQUESTS,
    _FORMAT,
    _TOPIC,
    _required_option("--quarantine", "folder for bodies that are not JSON objects"),
    _option(
        "--event-time",
        "what created_at holds",
        choices=["arrival", "published"],
        default="arrival",
    ),
    *_STREAM_OPTIONS,
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Forward POST requests to the comment topic."""
    requests = landing.read_requests(
        spark, args.requests, args.format, **_get_read_options(args)
    )
    topic = _open_topic_from_args(spark, args)
    quarantine = SegmentStore(spark, args.quarantine)
    _run_stream(
        args,
        partial(start_ingest, requests, topic, quarantine, event_time=args.event_time),
    )


@_register_command("ingest-once", _REQUESTS, _FORMAT, _OUTPUT, *_STREAM_OPTIONS)
def _ingest_once(spark: SparkSession, args: Namespace) -> None:
    """Store each POST request once, deduplicating redeliveries."""
    requests = landing.read_requests(
        spark, args.requests, args.format, **_get_read_options(args)
    )
    _run_stream(
        args, partial(start_ingest_once, requests, SegmentStore(spark, args.output))
    )


@_register_command(
    "train",
    _required_option("--csv", "annotated CSV file or folder"),
    _MODELS,
    _OUTPUT,
    *_TRAINING_OPTIONS,
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the classifier on CSV files and publish it as the next model version."""
    if args.lexicon:
        stop_words = collect_stop_words(
            landing.read_folder(spark, args.lexicon, schemas.LEXICON)
        )
    else:
        stop_words = StopWordsRemover.loadDefaultStopWords("italian")
    records = read_training_csv(spark, args.csv, multi_line=not args.single_line)
    registry = ModelRegistry(spark, args.models)
    run = run_training(
        records, stop_words, f"{args.output}/training-records", registry, args.penalty
    )
    print(f"model version {run.release.version}, training accuracy {run.accuracy:.4f}")


@_register_command("import-model", _ARCHIVE, _MODELS)
def _import_model(spark: SparkSession, args: Namespace) -> None:
    """Publish an archive's weight table and stop words as the next model version."""
    print(
        f"model version {ModelRegistry(spark, args.models).publish(inputs.load_saved_model(spark, args.archive)).version}"
    )


@_register_command(
    "score",
    _TOPIC,
    _MODELS,
    _OUTPUT,
    _option(
        "--start",
        "where a new stream begins",
        choices=["earliest", "latest"],
        default="earliest",
    ),
    _option("--index", "also deliver each batch to this index URL or bulk folder"),
    _option("--csv", "train on these annotated CSV files first"),
    *_TRAINING_OPTIONS,
    *_STREAM_OPTIONS,
)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the comment topic with the latest model, and store each comment with its batch's sentiment shares."""
    if args.csv:
        _train(spark, args)
    scoring_args = (
        _open_topic_from_args(spark, args),
        ModelRegistry(spark, args.models).latest,
        ResultStore(spark, args.output),
    )
    if args.index:
        indexing_args = open_index(spark, args.index), SegmentStore(
            spark, f"{args.output}/refused-documents"
        )
        _run_stream(
            args,
            partial(start_indexing, *scoring_args, *indexing_args, start=args.start),
        )
    else:
        _run_stream(args, partial(start_scoring, *scoring_args, start=args.start))


@_register_command("run-all", *_COLLECTION_OPTIONS, _MODELS, _OUTPUT)
def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Collect, ingest, score and store, then show the sentiment shares of the most commented videos."""
    charts = landing.read_charts(spark, args.charts, args.format)
    threads = landing.read_threads(spark, args.threads, args.format)
    release = ModelRegistry(spark, args.models).latest()
    shares = run_pipeline(
        charts, threads, release, args.output, args.regions or None, args.label
    )
    shares.orderBy(
        F.desc(F.col("positive_comments") + F.col("negative_comments"))
    ).show()


@_register_command(
    "replay",
    _TOPIC,
    _MODELS,
    _OUTPUT,
    _required_option(
        "--since", "ISO 8601 time, UTC unless it has an offset", type=_parse_timestamp
    ),
)
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay and rescore the comment topic from a timestamp, keeping the existing results."""
    release = ModelRegistry(spark, args.models).latest()
    store = ResultStore(spark, args.output)
    replayed_df = replay_since(
        _open_topic_from_args(spark, args).read(args.since),
        F.lit(args.since),
        release,
        store,
    )
    print(f"rebuilt {replayed_df.count()} rows")


@_register_command("recover", _STORE, _MODELS)
def _recover(spark: SparkSession, args: Namespace) -> None:
    """Repair the store's rejected records where the fix is unambiguous, and store their comments."""
    outcomes = recover_rejects(
        ResultStore(spark, args.store), ModelRegistry(spark, args.models).latest()
    )
    outcomes.groupBy("old_status", "status").count().show()


@_register_command(
    "search",
    _STORE,
    _option("text", "words of which a comment must hold one", nargs="?"),
    _option("--phrase", "the words must follow each other", action="store_true"),
    _option(
        "--since",
        "earliest time, ISO 8601 and UTC unless it has an offset",
        type=_parse_timestamp,
    ),
    _option("--until", "latest time", type=_parse_timestamp),
    _option("--searches", "folder of saved searches to answer instead of the text"),
    _FORMAT,
    _option(
        "--output", "new folder for all hits as Parquet (default: show the first ones)"
    ),
)
def _search(spark: SparkSession, args: Namespace) -> None:
    """Search the comments that the score command has stored so far."""
    if (args.text is None) == (args.searches is None):
        raise SystemExit("give either a text or --searches")
    if args.searches:
        searches = landing.read_folder(
            spark, args.searches, schemas.SEARCH_REQUESTS, args.format
        )
    else:
        search = F.struct(
            *map(F.lit, (0, args.text, args.phrase, args.since, args.until))
        )
        searches = (
            spark.range(1)
            .select(search.cast(f"struct<{schemas.SEARCH_REQUESTS}>").alias("it"))
            .select("it.*")
        )
    time_range = (
        TimeRange.between(args.since, args.until).widened(1)
        if args.since or args.until
        else None
    )
    _write_or_show(
        ResultStore(spark, args.store).search(searches, time_range), args.output
    )


@_register_command(
    "consume",
    _TOPIC,
    _required_option("--group", "name of the consumer group"),
    _OUTPUT,
)
def _consume(spark: SparkSession, args: Namespace) -> None:
    """Copy a consumer group's unread records and commit its offsets."""
    group = ConsumerGroup(spark, args.output, args.group)
    group.consume(_open_topic_from_args(spark, args).read())
    group.positions().show()


@_register_command(
    "enrich",
    _required_option("--messages", "folder of inbound messages"),
    _FORMAT,
    _required_option("--lexicon", "Parquet word list"),
    _required_option("--ranges", "Parquet table of address ranges"),
    _OUTPUT,
    *_STREAM_OPTIONS,
)
def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Add sentiment and location to messages, and append them to JSON-lines files."""
    lexicon = SentimentLexicon(
        landing.read_folder(spark, args.lexicon, schemas.LEXICON)
    )
    locator = IpLocator(landing.read_folder(spark, args.ranges, schemas.IP_RANGES))
    messages = landing.read_messages(
        spark, args.messages, args.format, **_get_read_options(args)
    )
    _run_stream(
        args,
        partial(
            start_enrichment,
            messages,
            lexicon,
            locator,
            SegmentStore(spark, args.output, "json"),
        ),
    )


@_register_command(
    "ship-logs",
    _required_option("--logs", "folder of rotated log files"),
    _TOPIC,
    _option("--type", "tag of the events", default=LOG_TYPE),
    *_STREAM_OPTIONS,
)
def _ship_logs(spark: SparkSession, args: Namespace) -> None:
    """Publish each raw log line, tagged with its log type."""
    lines = landing.read_lines(spark, args.logs, **_get_read_options(args))
    _run_stream(
        args,
        partial(
            connectors.start_log_shipper,
            lines,
            _open_topic_from_args(spark, args),
            log_type=args.type,
        ),
    )


@_register_command(
    "load-log",
    _required_option("--lines", "folder of numbered log lines"),
    _FORMAT,
    _OUTPUT,
)
def _load_log(spark: SparkSession, args: Namespace) -> None:
    """Parse access log lines into a request table, replacing earlier loads of the same files."""
    RequestLog(spark, args.output).load(
        landing.read_folder(spark, args.lines, schemas.ACCESS_LOG_LINES, args.format)
    )


@_register_command(
    "lines-to-topic",
    _required_option("--files", "folder of text files"),
    _TOPIC,
    *_STREAM_OPTIONS,
)
def _lines_to_topic(spark: SparkSession, args: Namespace) -> None:
    """Publish text lines in schema-and-payload envelopes."""
    lines = landing.read_lines(spark, args.files, **_get_read_options(args))
    _run_stream(
        args,
        partial(
            connectors.start_lines_to_topic, lines, _open_topic_from_args(spark, args)
        ),
    )


@_register_command(
    "topic-to-lines",
    _TOPIC,
    _OUTPUT,
    _required_option("--receipts", "folder for each record's outcome"),
    *_STREAM_OPTIONS,
)
def _topic_to_lines(spark: SparkSession, args: Namespace) -> None:
    """Append the payloads of a topic's envelopes to text files."""
    output = SegmentStore(spark, args.output, "text")
    receipts = SegmentStore(spark, args.receipts)
    _run_stream(
        args,
        partial(
            connectors.start_topic_to_lines,
            _open_topic_from_args(spark, args),
            output,
            receipts,
        ),
    )


@_register_command("running-shares", _TOPIC, _MODELS, _OUTPUT, *_STREAM_OPTIONS)
def _running_shares(spark: SparkSession, args: Namespace) -> None:
    """Maintain each video's cumulative sentiment shares over the comment topic."""
    model = ModelRegistry(spark, args.models).latest().model
    _run_stream(
        args,
        partial(
            RunningShares(spark, args.output).start,
            _open_topic_from_args(spark, args),
            model,
        ),
    )


_WINDOW_JOBS = {
    "sliding": SlidingWindowShares,
    "hourly": HourlyShares,
    "bursts": CommentBursts,
}


@_register_command(
    "window-shares",
    _option("kind", "kind of window", choices=_WINDOW_JOBS),
    _SCORED,
    _FORMAT,
    _OUTPUT,
    *_STREAM_OPTIONS,
)
def _window_shares(spark: SparkSession, args: Namespace) -> None:
    """Maintain each video's sentiment shares per sliding window, hour or burst."""
    _run_stream(
        args,
        partial(
            _WINDOW_JOBS[args.kind](spark, args.output).start,
            _read_scored_comments(spark, args, stream=True),
        ),
    )


@_register_command("match", _CHARTS, _THREADS, _FORMAT, _OUTPUT, *_STREAM_OPTIONS)
def _match(spark: SparkSession, args: Namespace) -> None:
    """Join the stream of chart entries with the stream of comment responses."""
    charts = landing.read_charts(
        spark, args.charts, args.format, stream=True, **_get_read_options(args)
    )
    threads = landing.read_threads(
        spark, args.threads, args.format, stream=True, **_get_read_options(args)
    )
    _run_stream(args, partial(ChartMatches(spark, args.output).start, charts, threads))


@_register_command(
    "dashboard",
    _STORE,
    _OUTPUT,
    _option(
        "--minutes", "length of the range", type=int, default=DASHBOARD_WINDOW_MINUTES
    ),
    *_STREAM_OPTIONS,
)
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard's panels from the recent batches of the result store."""
    read_recent_comments = partial(
        ResultStore(spark, args.store).recent_comments, args.minutes
    )
    _run_stream(
        args,
        partial(
            Dashboard(spark, args.output, args.minutes).start, read_recent_comments
        ),
    )


_MERGE_TARGETS = {
    "videos": (catalogs.VideoCatalog, schemas.CHART_RESPONSES_SCHEMA),
    "comments": (catalogs.CommentCatalog, schemas.THREAD_RESPONSES_SCHEMA),
    "latest-shares": (catalogs.LatestShares, schemas.SCORED_COMMENTS),
}


@_register_command(
    "merge",
    _option("table", "the table to update", choices=_MERGE_TARGETS),
    _required_option(
        "--load", "folder of chart responses, thread responses or scored comments"
    ),
    _FORMAT,
    _OUTPUT,
)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge one load into the table of videos, of comments or of latest shares."""
    table_cls, schema = _MERGE_TARGETS[args.table]
    table_cls(spark, args.output).merge(
        landing.read_folder(spark, args.load, schema, args.format)
    )


@_register_command("store", _SCORED, _FORMAT, _OUTPUT)
def _store(spark: SparkSession, args: Namespace) -> None:
    """Store archived batches with their sentiment shares, overwriting only those batches."""
    ResultArchive(spark, args.output).store(_read_scored_comments(spark, args))


@_register_command("rescore", _MODELS, _OUTPUT)
def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore the batches written by the store command, using the latest model."""
    ResultArchive(spark, args.output).rescore(
        ModelRegistry(spark, args.models).latest().model
    )


@_register_command("export", _SCORED, _FORMAT, _OUTPUT)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write result documents for archived batches that have not been exported yet."""
    print(
        f"exported {export.export_documents(_read_scored_comments(spark, args), args.output).count()} documents"
    )


@_register_command("deliver", _SCORED, *_DELIVERY_OPTIONS)
def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Send the result documents of archived batches to a search index."""
    index = open_index(spark, args.index)
    rejects_store = SegmentStore(spark, args.refusals)
    report = export.index_batches(
        _read_scored_comments(spark, args), index, rejects_store, args.label
    )
    report.groupBy().sum("delivered", "refused").show()


@_register_command(
    "deliver-queued",
    _required_option("--queued", "folder of documents that another writer left"),
    *_DELIVERY_OPTIONS,
)
def _deliver_queued(spark: SparkSession, args: Namespace) -> None:
    """Validate queued documents against the index mapping, and send the valid ones to a search index."""
    queued_docs = landing.read_folder(
        spark, args.queued, schemas.QUEUED_DOCUMENTS, args.format
    )
    index = open_index(spark, args.index)
    rejects_store = SegmentStore(spark, args.refusals)
    export.deliver_queued(queued_docs, index, rejects_store, args.label).groupBy(
        "reason"
    ).count().show(truncate=False)


@_register_command("summarise", _SCORED, _FORMAT, _OUTPUT)
def _summarise(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the summary table of sentiment shares by day and video."""
    export.write_daily_summary(_read_scored_comments(spark, args), args.output).where(
        F.col("grain") == "all"
    ).show()


@_register_command(
    "plan",
    _option("name", "one of the plans below", choices=PLANS, metavar="NAME"),
    _ARCHIVE,
    _option(
        "--output",
        "new folder for the whole result as Parquet (default: show the first rows)",
    ),
)
def _plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined report or backfill over an archive."""
    _write_or_show(PLANS[args.name](spark, args.archive), args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="plaudit", description="Sentiment analytics for video comments."
    )
    parser.add_argument(
        "--master", help="Spark master URL, when not run through spark-submit"
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, options) in _COMMAND_REGISTRY.items():
        subcommand = subcommands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subcommand.set_defaults(action=action)
        for flag, kwargs in options:
            subcommand.add_argument(flag, **kwargs)
    plan_parser = subcommands.choices["plan"]
    plan_parser.epilog, plan_parser.formatter_class = (
        describe_plans(),
        argparse.RawDescriptionHelpFormatter,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session, creating one if needed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("plaudit").setLevel(logging.INFO)
    args.action(
        SparkSession.getActiveSession() or build_session(master=args.master), args
    )
