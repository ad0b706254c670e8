"""Queries that run each operator on a corpus folder with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm.chat_formatting import rotate_perspectives
from plaudit.llm.corpus import read_corpus_table, read_corpus_texts
from plaudit.llm.decontamination import find_contamination
from plaudit.llm.html_extraction import extract_main_text
from plaudit.llm.jaccard_join import JaccardJoin
from plaudit.llm.line_dedup import delete_repeated_runs
from plaudit.llm.quality_classifier import classify_quality
from plaudit.llm.quality_rules import apply_quality_rules
from plaudit.llm.sentence_pieces import SentencePieceCodec
from plaudit.llm.surrogates import replace_personal_data

PIECE_MODEL = "piece_bpe_32k.model"

# Spark config key for the surrogate HMAC secret. The fallback is public, so use it only for testing.
SURROGATE_SECRET_SETTING = "spark.plaudit.surrogateSecret"
_DEMO_SECRET = "for trials only"


def load_production_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> SentencePieceCodec:
    """Load the SentencePiece model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return SentencePieceCodec.from_file(
        spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def site_aware_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Classify document quality. Documents have no URL, so ``source`` is used as the host and ``lang`` as the path."""
    labels = read_corpus_table(spark, folder, "labels")
    return classify_quality(
        read_corpus_texts(spark, folder), labels, host="source", path="lang"
    ).drop("text_hash")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which lines were removed."""
    deduplicated_df = delete_repeated_runs(
        read_corpus_texts(spark, folder).select("doc_id", "text")
    )
    return deduplicated_df.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    codec = load_production_codec(spark)
    encoded_df = read_corpus_texts(spark, folder).select(
        "doc_id", "text", codec.encode("text").alias("token_ids")
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.zeroifnull(F.array_size("token_ids")).cast("long").alias("n_tokens"),
        codec.decode("token_ids").eqNullSafe(F.col("text")).alias("round_trip"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that each document contains, verbatim or with different parameters."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(read_corpus_texts(spark, folder), benchmark).drop(
        "text_hash"
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts and quality verdict, using cutoffs calibrated per language."""
    labels = read_corpus_table(spark, folder, "labels")
    return apply_quality_rules(
        read_corpus_texts(spark, folder), labels, stratum="lang"
    ).documents.drop("text_hash")


def rotated_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation once per participant, with the spans that count towards the training loss."""
    return rotate_perspectives(read_corpus_table(spark, folder, "conversations"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate component."""
    return JaccardJoin(read_corpus_texts(spark, folder)).components()


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts_df = extract_main_text(read_corpus_texts(spark, folder, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the personal data in each document with surrogates and list the replacements."""
    key = spark.conf.get(SURROGATE_SECRET_SETTING, _DEMO_SECRET).encode()
    pseudonymised_df = replace_personal_data(
        read_corpus_texts(spark, folder).select("doc_id", "text"), key
    )
    return pseudonymised_df.withColumn("n_replaced", F.size("replaced").cast("long"))
