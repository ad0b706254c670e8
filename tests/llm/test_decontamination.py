"""Tests for benchmark decontamination. All questions and names are synthetic."""

import re

from plaudit.llm import decontamination
from plaudit.llm.corpus import read_corpus_table
from plaudit.llm.decontamination import find_contamination
from plaudit.llm.queries import benchmark_leaks
from plaudit.operators import scaling
from tests.llm.corpora import collect_by_id, documents, prose, with_conflicting_columns
from tests.rows import make_df

ITEMS_SCHEMA = "item_id long, text string"

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the old market and {3} walks {4} {5} to the harbour. "
    "How much further does {6} walk than {7} does?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 12, "miles", "Ada", 5, "miles", "Tom", "Ada"
)


def test_detects_reparameterised_items_when_slots_are_consistent(spark):
    cases = {
        ORIGINAL_QUESTION: (True, False),
        ORIGINAL_QUESTION.upper(): (True, False),
        ORIGINAL_QUESTION.lower().replace(" ", " \n").replace(".", ""): (True, False),
        f"Exercise {ORIGINAL_QUESTION}": (True, False),
        ORIGINAL_QUESTION.partition(". ")[0]: (True, False),
        ORIGINAL_QUESTION.replace("harbour", "big blue harbour"): (True, False),
        QUESTION_TEMPLATE.format(
            "Jo Park", "3.5", "km", "Émile", "two", "km", "Park", "Émile"
        ): (True, True),
        QUESTION_TEMPLATE.format("Kim", 30, "km", "Lee", 20, "km", "Sam", "Lee"): (
            False,
            False,
        ),
        QUESTION_TEMPLATE.format("Kim", 30, "km", "Kim", 20, "km", "Kim", "Kim"): (
            False,
            False,
        ),
        QUESTION_TEMPLATE.format("Kim", 30, "km", "Lee", 20, "hours", "Kim", "Lee"): (
            False,
            False,
        ),
        "Tom walks 12 miles to the old market": (False, False),
        " ".join(reversed(ORIGINAL_QUESTION.split())): (False, False),
    }
    docs_df = documents(
        spark, [f"{prose(i, i)} {text} {prose(i)}" for i, text in enumerate(cases)]
    )
    results = collect_by_id(
        find_contamination(
            docs_df, make_df(spark, [(7, ORIGINAL_QUESTION)], ITEMS_SCHEMA)
        )
    )
    assert {
        text: (results[i].contaminated, results[i].reparameterised)
        for i, text in enumerate(cases)
    } == cases
    assert results[0].item_ids == [7]


def test_matches_mostly_numeric_items_by_wording(spark):
    items = [
        (0, "What is the mean of 12, 15, 18, 21, 24, 27 and 30?"),
        (1, "Add 11, 13, 17, 19 and 23."),
        (2, "101 102 103 104 105 106 107 108 109 110"),
    ]
    cases = {
        "What is the mean of 2, 4, 6, 8, 10, 14 and 16?": ([0], True),
        "Add 41, 43, 47, 53 and 59.": ([1], True),
        "101 102 103 104 105 106 107 108 109 999": ([2], True),
        "the winters of 1961, 1964, 1970, 1972, 1979, 1985 and 1991": ([], False),
        "Rooms 41, 43, 47, 53 and 59.": ([], False),
    }
    docs_df = documents(
        spark, [f"{prose(i)} {text} {prose(i)}" for i, text in enumerate(cases)]
    )
    results = collect_by_id(
        find_contamination(docs_df, make_df(spark, items, ITEMS_SCHEMA))
    )
    assert {text: results[i][2:4] for i, text in enumerate(cases)} == cases


def test_numeric_document_generates_few_candidate_alignments(spark, monkeypatch):
    def format_number_list(start, count):
        return ", ".join(map(str, range(start, start + count)))

    question = "Sort the values {} and then say which of them lies closest to the mean of all the other ones."
    items = [
        (0, question.format(format_number_list(1, 10))),
        (1, format_number_list(100, 15)),
    ]
    texts = [
        format_number_list(1000, 50_000),
        question.format(format_number_list(41, 10)),
        f"{prose(1)} {format_number_list(90, 40)}",
    ]
    original_compare = decontamination._compare
    alignment_counts = []

    def compare_spy(texts, forms, alignments):
        alignment_counts.append(alignments.count())
        return original_compare(texts, forms, alignments)

    monkeypatch.setattr(decontamination, "_compare", compare_spy)
    results = collect_by_id(
        find_contamination(documents(spark, texts), make_df(spark, items, ITEMS_SCHEMA))
    )
    assert [results[i][2:4] for i in range(3)] == [
        ([], False),
        ([0], True),
        ([1], False),
    ]
    assert sum(alignment_counts) < 10


def test_detects_skewed_item_without_broadcast_joins(
    spark, broadcast_up_to, monkeypatch
):
    broadcast_up_to(1)
    monkeypatch.setattr(scaling, "ROWS_PER_SALT", 10)
    docs_df = documents(
        spark,
        [prose(i) if i % 3 else f"{prose(i)} {ORIGINAL_QUESTION}" for i in range(300)],
    )
    results = find_contamination(
        docs_df, make_df(spark, [(7, ORIGINAL_QUESTION)], ITEMS_SCHEMA)
    ).collect()
    assert sorted((row.doc_id, row.item_ids) for row in results) == [
        (i, [] if i % 3 else [7]) for i in range(300)
    ]


def test_sample_corpus_results_match_naive_substring_search(spark, archive):
    def load_normalised_texts(table_name):
        rows = read_corpus_table(spark, archive, table_name).collect()
        return {
            row[0]: " ".join(re.findall(r"\w+", row.text.casefold())) for row in rows
        }

    items = load_normalised_texts("benchmark")
    texts = load_normalised_texts("documents")
    expected = {
        doc_id: sorted(item_id for item_id in items if items[item_id] in text)
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.item_ids for row in benchmark_leaks(spark, archive).collect()
    } == expected


def test_handles_edge_case_rows(spark, broadcast_up_to):
    broadcast_up_to(1)
    short_question = "why is the sky blue"
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, ORIGINAL_QUESTION),
        (None, short_question),
        (3, None),
        (4, ""),
        (5, "the sky"),
    ]
    cases = [
        (0, None, []),
        (1, "", []),
        (None, f"so {short_question}?", [None]),
        (None, "the sky", []),
        (2, f"{prose(1, 100_000)} {ORIGINAL_QUESTION}", [1, 2]),
        (3, ORIGINAL_QUESTION.partition("to the old")[2], [1, 2]),
        (4, f"{ORIGINAL_QUESTION} " * 300, [1, 2]),
        (4, f"{ORIGINAL_QUESTION} " * 300, [1, 2]),
    ]
    docs_df = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    results = find_contamination(
        docs_df, with_conflicting_columns(make_df(spark, items, ITEMS_SCHEMA))
    ).collect()
    expected = [(doc_id, bool(item_ids), item_ids) for doc_id, _, item_ids in cases]
    assert sorted((row[:3] for row in results), key=repr) == sorted(expected, key=repr)


def test_handles_empty_inputs(spark):
    assert (
        not find_contamination(
            documents(spark, [ORIGINAL_QUESTION]), make_df(spark, [], ITEMS_SCHEMA)
        )
        .first()
        .contaminated
    )
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, [(1, ORIGINAL_QUESTION)], ITEMS_SCHEMA)
        ).count()
        == 0
    )
