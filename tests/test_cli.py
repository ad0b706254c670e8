"""End-to-end tests of every subcommand, chained as an operator would run them. All inputs are synthetic."""

import json
import shlex

import pytest

from plaudit.cli import main
from plaudit.jobs.catalogs import LatestShares
from plaudit.jobs.scoring import ResultStore
from plaudit.plans.catalogue import PLANS
from plaudit.streaming.bursts import CommentBursts
from plaudit.streaming.dashboard import Dashboard
from plaudit.streaming.matching import ChartMatches
from plaudit.streaming.totals import RunningShares
from tests import awkward
from tests.comparing import assert_rows
from tests.rows import chart, write_parquet_file, make_thread_response, scored


@pytest.fixture
def run(spark, tmp_path, awkward_archive, capsys):
    """Return a function that runs a CLI command, with ``~`` expanded to ``tmp_path``, and returns its stdout."""

    def run_command(command):
        main(
            shlex.split(
                command.replace("~", str(tmp_path)).replace("ARCHIVE", awkward_archive)
            )
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def responses(spark, tmp_path):
    write_parquet_file(
        tmp_path / "charts", "a", [chart(1, ["a", "b"])], "chart_responses"
    )
    thread_responses = [
        make_thread_response(1, 1, "a", ["Molto bello", "bello", "brutto", "escluso"]),
        make_thread_response(2, 1, "b", None, error=awkward.ERROR_BODIES[2]),
    ]
    write_parquet_file(tmp_path / "threads", "a", thread_responses, "thread_responses")
    return "--charts ~/charts --threads ~/threads"


def test_pipeline_from_responses_to_dashboard(spark, run, responses, tmp_path):
    (tmp_path / "labels.csv").write_text(
        "header\n" + "1,,1,,,,,,il bello\n2,,0,,,,,,il brutto\n" * 6
    )
    assert "comments_disabled" in run(
        f"collect {responses} --comments 3 --requests ~/requests --failures ~/failed"
    )
    run(
        "ingest --requests ~/requests --topic ~/comments --quarantine ~/quarantine --checkpoint ~/c1"
    )
    scoring_args = "--topic ~/comments --models ~/models"
    training_args = "--csv ~/labels.csv --penalty 0.1"
    stdout = run(
        f"score {scoring_args} {training_args} --output ~/store --index ~/index --checkpoint ~/c2"
    )
    assert "model version 1, training accuracy 1.0000" in stdout
    assert_rows(
        ResultStore(spark, f"{tmp_path}/store").comments().select("positive_comments"),
        [(2,)] * 3,
    )
    assert (
        sum(
            len(file.read_text().splitlines())
            for file in tmp_path.glob("index/bulk/*/*.txt")
        )
        == 6
    )

    assert "Molto bello" in run(
        "search 'molto BELLO' --phrase --store ~/store --since 2024-03-25 --until 2024-03-26"
    )
    assert "bello" not in run(
        "search bello --store ~/store --since 2024-03-25T00:00:01"
    )
    run(
        "search --searches ARCHIVE/search_requests.parquet --store ~/store --output ~/hits"
    )
    assert spark.read.parquet(f"{tmp_path}/hits").where("search_id = 0").count() == 3
    assert "old_status" in run("recover --store ~/store --models ~/models")
    run("dashboard --minutes 60 --store ~/store --output ~/panels --checkpoint ~/c3")
    videos = (
        Dashboard(spark, f"{tmp_path}/panels").table.read().where("panel = 'video'")
    )
    assert_rows(
        videos.select("caption", "positive_comments", "negative_comments"),
        [("Titolo a", 2, 1)],
    )
    run(f"running-shares {scoring_args} --output ~/running --checkpoint ~/c4")
    assert_rows(
        RunningShares(spark, f"{tmp_path}/running")
        .table.read()
        .select("positive_comments"),
        [(2,)],
    )
    assert "rebuilt 3 rows" in run(
        f"replay {scoring_args} --output ~/store --since 2000-01-01"
    )
    assert "|comments|" in run(
        "consume --topic ~/comments --group audit --output ~/groups"
    )
    run("ingest-once --requests ~/requests --output ~/once --checkpoint ~/c5")
    assert spark.read.parquet(f"{tmp_path}/once/0*").count() == 3


def test_full_pipeline_with_imported_model(spark, run, responses, tmp_path):
    run("import-model --archive ARCHIVE --models ~/models")
    assert "50.0" in run(
        f"run-all {responses} --regions --models ~/models --output ~/chain"
    )
    run(f"match {responses} --output ~/matches --checkpoint ~/c")
    matches = ChartMatches(spark, f"{tmp_path}/matches").table.read()
    assert_rows(matches.select("video_id", "thread_count"), [("a", 4), ("b", None)])


def test_enriches_json_messages(run, tmp_path):
    message = {
        "message_id": 1,
        "received_at": "2024-03-25T00:00:00.000001Z",
        "message": "Bello!",
        "ip": "10.0.0.5",
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in/messages.json").write_text(json.dumps(message))
    lookup_args = "--lexicon ARCHIVE/lexicon.parquet --ranges ARCHIVE/ip_ranges.parquet"
    run(
        f"enrich --messages ~/in --format json {lookup_args} --output ~/out --checkpoint ~/c"
    )
    (output_file,) = tmp_path.glob("out/*/*.json")
    added_fields = dict(
        sentiment_score=2,
        polarity="positive",
        country_code="XB",
        city="Stretto",
        latitude=3.0,
        longitude=4.0,
    )
    assert json.loads(output_file.read_text()) == message | added_fields


def test_line_connectors(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/access.log").write_text("una riga\n")
    run("lines-to-topic --files ~/in --topic ~/lines --checkpoint ~/c1")
    run(
        "topic-to-lines --topic ~/lines --output ~/out --receipts ~/receipts --checkpoint ~/c2"
    )
    assert [file.read_text() for file in tmp_path.glob("out/*/*.txt")] == ["una riga\n"]
    run("ship-logs --logs ~/in --topic ~/log --type apache --checkpoint ~/c3")
    assert (
        json.loads(spark.read.parquet(f"{tmp_path}/log/0*").first().record_value)[
            "type"
        ]
        == "apache"
    )


def test_jobs_on_archived_comments(spark, run, tmp_path):
    write_parquet_file(
        tmp_path / "scored",
        "a",
        [scored(1, prediction=0), scored(2)],
        "scored_comments",
    )
    run("store --scored ~/scored --output ~/store")
    run("import-model --archive ARCHIVE --models ~/models")
    run("rescore --models ~/models --output ~/store")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/store/results").select("percentuale_positivi"),
        [(100.0,)] * 2,
    )
    assert "exported 2 documents" in run(
        "export --scored ~/scored --output ~/documents"
    )
    assert "delivered" in run(
        "deliver --scored ~/scored --index ~/index --refusals ~/refused"
    )
    assert "50.0" in run("summarise --scored ~/scored --output ~/summary")
    run("merge latest-shares --load ~/scored --output ~/latest")
    run("window-shares bursts --scored ~/scored --output ~/bursts --checkpoint ~/c")
    for table in (
        LatestShares(spark, f"{tmp_path}/latest"),
        CommentBursts(spark, f"{tmp_path}/bursts").table,
    ):
        assert_rows(
            table.read().select("video_id", "percentuale_positivi"), [("v1", 50.0)]
        )


def test_loader_commands(spark, run, tmp_path):
    stdout = run(
        "collect-raw --responses ARCHIVE/raw_responses.parquet --requests ~/requests --failures ~/failed"
    )
    assert "comments_disabled" in stdout
    run("load-log --lines ARCHIVE/access_log_lines.parquet --output ~/log")
    assert spark.read.parquet(f"{tmp_path}/log/requests").count() == 3
    write_parquet_file(
        tmp_path / "queued", "a", [(1, 0, '{"likes": 1}')], "queued_documents"
    )
    assert "likes is not" in run(
        "deliver-queued --queued ~/queued --index ~/index --refusals ~/refused"
    )


def test_help_describes_each_plan(capsys):
    with pytest.raises(SystemExit):
        main(["plan", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and plan.__doc__ in stdout for name, plan in PLANS.items()
    )


def test_runs_plan_by_name(spark, run, tmp_path):
    run("plan video_overall_shares --archive ARCHIVE --output ~/report")
    assert spark.read.parquet(f"{tmp_path}/report").count() == 3
    with pytest.raises(SystemExit):
        run("plan no_such_plan --archive ARCHIVE")
