"""TF-IDF features over hashed tokens. Feature hashing bounds the model size regardless of vocabulary size."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import is_not_stop_word, tokens, remove_stop_words

BUCKETS = 2**16
MIN_DOC_FREQ = 5


def collect_stop_words(lexicon_df: DataFrame) -> tuple[str, ...]:
    """Collect the lexicon's stop words to the driver. They are part of the model and do not grow with the corpus."""
    return tuple(
        sorted(
            lexicon_df.where("stop_word").select("word").toArrow()["word"].to_pylist()
        )
    )


def feature_tokens(text_col: str, stop_words: Collection[str]) -> Column:
    """Tokenise the text and remove stop words to produce the classifier's input."""
    return remove_stop_words(tokens(F.col(text_col)), stop_words)


def explode_tokens(
    df: DataFrame, stop_words: Collection[str], text_col: str = "comment"
) -> DataFrame:
    """Return one row per ``token`` with its ``token_pos`` and a ``kept`` flag that is false for stop words."""
    exploded_df = df.select(
        "*", F.posexplode(tokens(F.col(text_col))).alias("token_pos", "token")
    )
    return exploded_df.withColumn("kept", is_not_stop_word("token", stop_words))


def _apply_hashing_tf(df: DataFrame, words: Column, output_col: str) -> DataFrame:
    """Apply ``HashingTF``, which uses standard MurmurHash3; SQL's ``hash`` handles trailing bytes differently."""
    hashing_tf = HashingTF(numFeatures=BUCKETS, inputCol="_words", outputCol=output_col)
    return hashing_tf.transform(df.withColumn("_words", words)).drop("_words")


def with_term_counts(
    df: DataFrame, stop_words: Collection[str], text_col: str = "comment"
) -> DataFrame:
    """Add ``term_counts``, a sparse vector of token counts per hash bucket, excluding stop words."""
    return _apply_hashing_tf(df, feature_tokens(text_col, stop_words), "term_counts")


def explode_buckets(
    df: DataFrame, stop_words: Collection[str], text_col: str = "comment"
) -> DataFrame:
    """Return one row per ``bucket`` present in each text, with its ``term_count``."""
    vector = F.unwrap_udt("term_counts")
    entries = F.inline(F.arrays_zip(vector["indices"], vector["values"])).alias(
        "bucket", "term_count"
    )
    exploded_df = with_term_counts(df, stop_words, text_col).select(
        *df.columns, entries
    )
    return exploded_df.withColumn("term_count", F.col("term_count").cast("long"))


def with_bucket(df: DataFrame) -> DataFrame:
    """Add ``bucket``, the hash bucket of the ``token`` column."""
    hashed_df = _apply_hashing_tf(df, F.array("token"), "_one_hot")
    return hashed_df.select(
        *df.columns, F.unwrap_udt("_one_hot")["indices"][0].alias("bucket")
    )


def vector_sum(vector_col: str) -> Column:
    """Sum the values of a sparse vector without converting it to a dense one."""
    return F.aggregate(
        F.unwrap_udt(vector_col)["values"], F.lit(0.0), lambda acc, x: acc + x
    )


def with_weighted_sum(
    df: DataFrame, vector_col: str, weights: Sequence[float], output_col: str
) -> DataFrame:
    """Add the dot product of a sparse vector column with fixed weights, without a shuffle."""
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol=vector_col, outputCol="_scaled"
    )
    return scaler.transform(df).select(
        *df.columns, vector_sum("_scaled").alias(output_col)
    )


def build_idf_table(
    texts_df: DataFrame, stop_words: Collection[str], min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Compute ``doc_freq`` and ``idf`` for each observed bucket. Buckets below ``min_doc_freq`` get an IDF of 0."""
    doc_freq_df = (
        explode_buckets(texts_df, stop_words)
        .groupBy("bucket")
        .agg(F.count("*").alias("doc_freq"))
    )
    idf = F.log((texts_df.count() + 1) / (F.col("doc_freq") + 1))
    return doc_freq_df.withColumn(
        "idf", F.when(F.col("doc_freq") >= min_doc_freq, idf).otherwise(0.0)
    )


def with_tfidf(buckets: DataFrame, idf_df: DataFrame) -> DataFrame:
    """Add ``tfidf`` to :func:`explode_buckets` rows using a :func:`build_idf_table` result, keeping non-zero values.

    The IDF table has at most one row per bucket, so it is always small enough to broadcast.
    """
    joined_df = buckets.join(
        F.broadcast(idf_df.where(F.col("idf") != 0).select("bucket", "idf")), "bucket"
    )
    return joined_df.select(
        *buckets.columns, (F.col("term_count") * F.col("idf")).alias("tfidf")
    )


def build_vocabulary(texts_df: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return each distinct non-stop-word token with its ``occurrences`` and ``bucket``, hashed once after counting."""
    tokens_df = explode_tokens(texts_df, stop_words).where("kept")
    return with_bucket(
        tokens_df.groupBy("token").agg(F.count("*").alias("occurrences"))
    )


def find_hash_collisions(texts_df: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return the buckets shared by multiple tokens, each with its most frequent token."""
    bucket_stats_df = (
        build_vocabulary(texts_df, stop_words)
        .groupBy("bucket")
        .agg(
            F.count("*").alias("tokens"),
            F.sum("occurrences").alias("occurrences"),
            F.min_by("token", F.struct(-F.col("occurrences"), "token")).alias(
                "top_token"
            ),
            F.max("occurrences").alias("top_token_occurrences"),
        )
    )
    return bucket_stats_df.where(F.col("tokens") > 1)
