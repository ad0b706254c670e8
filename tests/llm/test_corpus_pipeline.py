import pytest

import corpus_pipeline
from plaudit.llm.queries import load_production_codec
from tests.comparing import assert_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.rows import write_parquet_file

BENCHMARK_ITEM = prose("item", 20)
CLEAN_DOCS = [(i, prose(i)) for i in range(40)]
JUNK_DOCS = [(i, junk(i)) for i in range(40, 60)]


def write_corpus(corpus_dir, rows):
    write_parquet_file(corpus_dir / "documents.parquet", "part", rows, DOCUMENTS_SCHEMA)
    write_parquet_file(
        corpus_dir / "labels.parquet",
        "part",
        [(i, int(i < 40)) for i in range(60) if i % 3],
        LABELS_SCHEMA,
    )
    write_parquet_file(
        corpus_dir / "benchmark.parquet",
        "part",
        [(0, BENCHMARK_ITEM)],
        "item_id long, text string",
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = prose("passage", 55)
    retained_docs = [(100, f"{prose(100)}\n{passage}")]
    dropped_docs = [
        (102, retained_docs[0][1]),
        (103, f"{prose(0)} more"),
        (104, f"{prose(104)} {BENCHMARK_ITEM}"),
        CLEAN_DOCS[1],
    ]
    corpus_dir = write_corpus(
        tmp_path,
        [
            *CLEAN_DOCS,
            *JUNK_DOCS,
            *retained_docs,
            (101, f"{passage}\n{prose(101)}"),
            *dropped_docs,
        ],
    )
    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    decoded_df = encoded_df.select(
        "doc_id", load_production_codec(spark).decode("token_ids").alias("text")
    )
    assert_rows(decoded_df, [*CLEAN_DOCS, *retained_docs, (101, prose(101))])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_preserves_clean_edge_case_rows_and_columns(
    spark, tmp_path, name, stage
):
    edge_case_docs = [(None, prose("a")), (None, prose("b")), (70, prose(70, 50_000))]
    empty_docs = [(71, None), (72, "")]
    docs_df = with_conflicting_columns(
        documents(spark, [*CLEAN_DOCS, *JUNK_DOCS, *edge_case_docs, *empty_docs])
    )
    result_df = stage(spark, docs_df, write_corpus(tmp_path, []))
    assert result_df.columns == (
        ["doc_id", "token_ids", "n_tokens"]
        if name == "sentence_pieces"
        else docs_df.columns
    )
    expected = (
        [*CLEAN_DOCS, *edge_case_docs]
        if name == "quality_classifier"
        else [*CLEAN_DOCS, *JUNK_DOCS, *edge_case_docs, *empty_docs]
    )
    assert_rows(result_df.select("doc_id"), [row[:1] for row in expected])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
