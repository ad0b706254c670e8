import numpy as np
import pytest
from pyspark.sql import functions as F

from plaudit.llm.corpus import read_corpus_table
from plaudit.llm.quality_classifier import TextClassifier, classify_quality
from tests.llm.corpora import (
    LABELS_SCHEMA,
    collect_by_id,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.rows import make_df


@pytest.mark.parametrize("bound", [50_000, 120])
def test_held_out_accuracy(spark, archive, bound):
    docs, labels = (
        read_corpus_table(spark, archive, name) for name in ("documents", "labels")
    )
    predictions = collect_by_id(
        classify_quality(
            docs,
            labels.where("doc_id % 2 = 0"),
            "source",
            "lang",
            max_training_rows=bound,
        )
    )
    held_out = labels.where("doc_id % 2 = 1").collect()
    assert len(predictions) == docs.count()
    assert (
        np.mean([predictions[row.doc_id].kept == row.quality for row in held_out])
        > 0.97
    )


def test_site_priors_decide_ambiguous_texts_and_shrink_for_sparse_sites(spark):
    """All texts are identical, so only the per-site labels can distinguish the unlabelled documents."""
    label_counts = {
        ("good", "/"): (57, 3),
        ("bad", "/"): (3, 57),
        ("mixed", "/news"): (38, 2),
        ("mixed", "/forum"): (2, 38),
        ("sparse", "/"): (0, 1),
        ("good", "/new"): (0, 0),
        ("unseen", "/"): (0, 0),
    }
    rows, labels, unlabelled_ids = [], [], {}
    for (host, path), (n_good, n_bad) in label_counts.items():
        for label in [1] * n_good + [0] * n_bad + [None]:
            unlabelled_ids[host, path] = len(rows)
            labels.append((len(rows), label))
            rows.append((len(rows), prose(0), path, host))
    predictions = collect_by_id(
        classify_quality(
            documents(spark, rows),
            make_df(spark, labels, LABELS_SCHEMA),
            "source",
            "lang",
        )
    )
    quality = {
        site: predictions[doc_id].quality for site, doc_id in unlabelled_ids.items()
    }
    assert quality["good", "/"] > 0.85 and quality["bad", "/"] < 0.15
    assert quality["mixed", "/news"] > 0.85 and quality["mixed", "/forum"] < 0.15
    assert quality["good", "/new"] > 0.8
    assert quality["bad", "/"] + 0.1 < quality["sparse", "/"] < quality["unseen", "/"]
    assert quality["unseen", "/"] == pytest.approx(0.5, abs=0.01)


def test_edge_case_rows(spark, broadcast_up_to):
    broadcast_up_to(1)
    rows = [(i, junk(i) if i % 3 == 0 else prose(i), "en", "hot") for i in range(60)]
    labels = [(i, int(i % 3 > 0)) for i in range(60)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (5, 1),
    ]
    rows += [
        (100, None),
        (101, ""),
        (None, prose(1)),
        (102, prose(2, 100_000)),
        (103, junk(3)),
        (103, junk(3)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = classify_quality(
        docs, make_df(spark, labels, LABELS_SCHEMA), "source", "lang"
    ).collect()
    assert len(result) == len(rows)
    assert all(0 <= row.quality <= 1 and row.kept is not None for row in result)
    assert [row.kept for row in result if row.doc_id in (None, 102)] == [True, True]
    first, second = (row for row in result if row.doc_id == 103)
    assert first == second and not first.kept


def test_empty_tables(spark):
    empty_labels = make_df(spark, [], LABELS_SCHEMA)
    assert (
        classify_quality(documents(spark, []), empty_labels, "source", "lang").count()
        == 0
    )
    unlabelled = classify_quality(
        documents(spark, [prose(1), junk(1)]), empty_labels, "source", F.lit(None)
    ).collect()
    assert [(row.quality, row.kept) for row in unlabelled] == [(0.5, True)] * 2


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    model = TextClassifier.fit(
        features, rng.random(20_000) < 1 / (1 + np.exp(-1 - features @ [2, -1]))
    )
    assert (model.intercept, *model.weights) == pytest.approx((1, 2, -1), abs=0.1)
