import random

import pytest

from plaudit.llm.corpus import read_corpus_table
from plaudit.llm.line_dedup import RunThreshold, delete_repeated_runs
from plaudit.llm.queries import deduplicated_lines
from tests.comparing import assert_rows
from tests.llm.corpora import collect_by_id, documents, prose, with_conflicting_columns


def brute_force_dedup(texts, threshold):
    """Check every run of lines and delete those that meet the threshold and have been seen before."""
    seen, results = set(), []
    for text in texts:
        lines, deleted = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.split()
        ]
        for start in range(len(non_blank)):
            for stop in range(start + 1, len(non_blank) + 1):
                line_run = tuple(line for _, line in non_blank[start:stop])
                if (
                    len(line_run) >= threshold.lines
                    or len(" ".join(line_run).split()) >= threshold.words
                ):
                    if line_run in seen:
                        deleted.update(
                            range(non_blank[start][0], non_blank[stop - 1][0] + 1)
                        )
                    seen.add(line_run)
        results.append(
            "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in deleted
            )
        )
    return results


@pytest.mark.parametrize(
    "run", [RunThreshold(3, 5), RunThreshold(1, 50), RunThreshold(5, 9)]
)
def test_random_texts_match_brute_force(spark, run):
    rng = random.Random(run.lines)
    lines = ["a", "b", "c", "d e", "f g h", " a ", "", "i j k l m", "n", "o", "p"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(300)]
    result = delete_repeated_runs(documents(spark, texts), run)
    assert_rows(
        result.select("doc_id", "text"), list(enumerate(brute_force_dedup(texts, run)))
    )


def test_corpus_matches_brute_force(spark, archive):
    ids, texts = zip(
        *sorted(
            read_corpus_table(spark, archive, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    result = deduplicated_lines(spark, archive).select("doc_id", "text")
    assert_rows(result, list(zip(ids, brute_force_dedup(texts, RunThreshold()))))


def test_detects_repeated_run_whose_lines_first_appeared_separately(spark):
    passage = prose(1, 51)
    texts = ["a\n1\nb\n2\nc", "a\nb\nc", f"x\na\nb\nc\n{passage}", f"y\n{passage}\nz"]
    result = collect_by_id(delete_repeated_runs(documents(spark, texts)))
    assert [result[i].text for i in range(4)] == [*texts[:2], f"x\n{passage}", "y\nz"]
    assert result[2].removed_lines == [1, 2, 3]


def test_removes_one_or_two_line_boilerplate_and_keeps_short_heading(spark):
    # The notices are synthetic test data.
    notice = "Subscribe to our weekly letter"
    licence = "Copyright Example Press\nAll rights reserved."
    texts = [
        f"Summary\n{prose(i)}\n{notice}\n{prose(i + 10)}\n{licence}" for i in range(3)
    ]
    expected = [texts[0], *(f"Summary\n{prose(i)}\n{prose(i + 10)}" for i in (1, 2))]
    assert_rows(
        delete_repeated_runs(documents(spark, texts)).select("doc_id", "text"),
        list(enumerate(expected)),
    )


def test_edge_case_rows_and_high_frequency_run(spark, broadcast_up_to):
    broadcast_up_to(1)
    run = "a\nb\nc"
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (0, None),
        (1, ""),
        (None, run),
        (2, run),
        (2, run),
        (3, f"{long_text}\n{long_text}\nend"),
    ]
    skewed_rows = [(i, f"{i}\n{run}") for i in range(10, 500)] + [(500, run)] * 2
    docs = with_conflicting_columns(documents(spark, rows + skewed_rows))
    result = delete_repeated_runs(docs)
    expected = (
        rows[:-1]
        + [(3, f"{long_text}\nend")]
        + [(i, str(i)) for i in range(10, 500)]
        + [(500, "")] * 2
    )
    assert result.columns == [*docs.columns, "removed_lines"]
    assert_rows(result.select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert delete_repeated_runs(documents(spark, [])).count() == 0
