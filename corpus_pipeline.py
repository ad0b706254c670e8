"""Preprocess a directory of raw documents into token ids for training.

The directory contains ``documents``, the ``labels`` used to train the quality classifier, and the
``benchmark`` used for decontamination. Each stage processes the full output of the previous stage.
All stages except the last preserve their input columns, whatever their names. Every stage handles
texts of any length without truncation and returns an empty DataFrame for empty input.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm.arrays import WORD_PATTERN
from plaudit.llm.corpus import (
    read_corpus_table,
    repartition_if_skewed,
    unique_column_name,
    exclude_documents,
)
from plaudit.llm.decontamination import find_contamination
from plaudit.llm.jaccard_join import JaccardJoin
from plaudit.llm.line_dedup import delete_repeated_runs
from plaudit.llm.quality_classifier import classify_quality
from plaudit.llm.queries import load_production_codec
from plaudit.operators.scaling import broadcast_if_small
from plaudit.session import build_session, materialize, new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, using ``source`` as the host and ``lang`` as the path.

    Documents with null text or no words are dropped. Ties are kept, nulls in other columns are
    tolerated, and duplicate rows are kept or dropped together.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    predictions = classify_quality(
        repartition_if_skewed(docs), labels, host="source", path="lang"
    )
    return exclude_documents(docs, predictions.where(~F.col("kept")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, update ``n_chars`` for modified texts, and drop those left with no words.

    Rows with null or empty text or a null id are unchanged. Duplicate rows are treated as one
    document and all get the same result.
    """
    removed_col = unique_column_name(docs, "removed_lines")
    is_modified = F.size(removed_col) > 0
    deduped_df = delete_repeated_runs(
        repartition_if_skewed(docs), removed=removed_col
    ).where(~is_modified | F.col("text").rlike(WORD_PATTERN))
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).drop(removed_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate its rows.

    The similarity threshold is inclusive. Rows with null text, no words or a null id are always kept.
    """
    components = (
        JaccardJoin(repartition_if_skewed(docs)).components().dropna(subset="doc_id")
    )
    is_canonical = (F.col("doc_id") == F.col("component_id")).alias("stays")
    duplicates_df = materialize(
        components.groupBy("doc_id", is_canonical)
        .count()
        .where(~F.col("stays") | (F.col("count") > 1))
    )
    join_key = unique_column_name(docs, "listed_id")
    join_condition = F.col("doc_id") == F.col(join_key)
    unique_df = docs.join(
        broadcast_if_small(duplicates_df.select(F.col("doc_id").alias(join_key))),
        join_condition,
        "left_anti",
    )
    repeated_canonical_ids = duplicates_df.where("stays").select(
        F.col("doc_id").alias(join_key)
    )
    if not repeated_canonical_ids.count():
        return unique_df
    return unique_df.union(
        docs.join(
            broadcast_if_small(repeated_canonical_ids), join_condition, "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Rows with null or empty text are kept. Rows with a null id are still checked by their text, and
    duplicate rows are kept or dropped together.
    """
    contamination_df = find_contamination(
        repartition_if_skewed(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return exclude_documents(docs, contamination_df.where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece and return ``doc_id``, ``token_ids`` and ``n_tokens``.

    Empty text yields an empty array and null text yields null; ``n_tokens`` is 0 in both cases.
    Null and duplicate document ids are passed through.
    """
    encoded_df = repartition_if_skewed(docs).select(
        "doc_id", load_production_codec(spark).encode("text").alias("token_ids")
    )
    return encoded_df.withColumn(
        "n_tokens", F.zeroifnull(F.array_size("token_ids")).cast("long")
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared scratch storage and reading it back."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline and write the token ids to a new Parquet directory."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
