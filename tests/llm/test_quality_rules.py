import math
from fractions import Fraction
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from plaudit.llm.quality_rules import apply_quality_rules, binomial_tail
from plaudit.llm.queries import rule_verdicts
from plaudit.llm.queries_sql import BASE_RULE_COUNTS_SQL
from tests.comparing import assert_rows, assert_tables_equal
from tests.llm.corpora import (
    LABELS_SCHEMA,
    collect_by_id,
    run_corpus_sql,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.rows import make_df


def test_counts_match_sql(spark, archive):
    verdicts = rule_verdicts(spark, archive)
    assert_tables_equal(
        verdicts.drop("kept", "failed_rules"),
        run_corpus_sql(archive, BASE_RULE_COUNTS_SQL),
    )
    assert verdicts.where("base_failed AND kept").count() == 0


def test_binomial_tail_matches_exact_cdf(spark):
    cases = [
        (0, 1),
        (1, 1),
        (0, 59),
        (3, 200),
        (40, 1000),
        (900, 1000),
        (0, 5000),
        (950, 20_000),
        (1900, 40_000),
    ]
    tails = make_df(spark, cases, "k long, n long").select(
        "*", binomial_tail(F.col("k"), F.col("n"), 0.05)
    )
    for max_successes, trials, tail in tails.collect():
        exact = Fraction(
            sum(
                math.comb(trials, k) * 19 ** (trials - k)
                for k in range(max_successes + 1)
            ),
            20**trials,
        )
        assert tail == pytest.approx(float(exact), rel=1e-9, abs=0)


def test_binomial_tail_matches_normal_approximation_for_large_n(spark):
    trials, mean = 10**11, 5 * 10**9
    normal = NormalDist(mean, math.sqrt(mean * 0.95))
    cases = make_df(
        spark,
        [(k, trials) for k in (mean // 2, mean - 150_000, mean)],
        "k long, n long",
    )
    for k, tail in cases.select(
        "k", binomial_tail(F.col("k"), F.col("n"), 0.05)
    ).collect():
        assert tail == pytest.approx(normal.cdf(k + 0.5), rel=1e-4)


def test_stratum_cutoffs_require_holdout_support(spark):
    """Symbols indicate low quality in prose but are normal in code, and one stratum has very few labels."""
    groups = [
        ("prose", prose, 1, 3000),
        ("prose", junk, 0, 3000),
        ("code", lambda i: junk(2 * i + 1), 1, 200),
    ]
    groups += [("rare", prose, 1, 10), ("rare", junk, 0, 10)]
    rows, labels = [], []
    for stratum, make_text, label, size in groups:
        labels += [(i, label) for i in range(len(rows), len(rows) + size)]
        rows += [(i, make_text(i), stratum) for i in range(len(rows), len(rows) + size)]
    result = apply_quality_rules(
        documents(spark, rows), make_df(spark, labels, LABELS_SCHEMA), "lang"
    )
    verdicts = collect_by_id(result.documents)
    strata = collect_by_id(result.strata, "stratum")

    def rejection_rate(stratum, quality):
        ids = [
            doc_id
            for doc_id, label in labels
            if label == quality and rows[doc_id][2] == stratum
        ]
        return sum(not verdicts[doc_id].kept for doc_id in ids) / len(ids)

    assert (rejection_rate("prose", 1), rejection_rate("prose", 0)) == (0, 1)
    assert rejection_rate("code", 1) <= 0.05
    assert strata["code"].cutoffs.symbols > strata["prose"].cutoffs.symbols
    assert strata["code"].p_value <= 0.05 / 3
    assert strata["rare"].cutoffs is None and rejection_rate("rare", 0) == 0


def test_edge_case_rows(spark, broadcast_up_to):
    broadcast_up_to(1)
    boundary_text = f"a b c d e {prose(1, 40)} a b c d e"
    rows = [
        (0, None),
        (1, ""),
        (2, " \n\x0b\n"),
        (None, "a# é|\n \n \na# é|"),
        (3, "x " * 200_000),
        (4, boundary_text),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, rows[-1]]))
    verdicts = apply_quality_rules(
        docs, make_df(spark, [(4, None), (None, 1)], LABELS_SCHEMA), "lang"
    ).documents
    expected = [(i, 0, 0, 0, 0, 0, True, False) for i in range(3)]
    expected += [
        (None, 4, 8, 4, 1, 0, True, False),
        (3, 200_000, 200_000, 0, 0, 200_000, True, False),
    ]
    expected += [(4, 50, len(boundary_text) - 49, 0, 0, 10, False, True)] * 2
    assert_rows(verdicts.drop("failed_rules", "text_hash"), expected)


def test_empty_tables(spark):
    assert (
        apply_quality_rules(
            documents(spark, []), make_df(spark, [], LABELS_SCHEMA), "lang"
        ).documents.count()
        == 0
    )
