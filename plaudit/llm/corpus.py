"""Helpers for reading corpus tables, building document keys and filtering out rejected documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.operators.scaling import materialize_lookup


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_skewed(df: DataFrame) -> DataFrame:
    """Repartition a stored table across all cores if its rows are concentrated in a few skewed partitions.

    Large tables are never shuffled. Partition sizes come from a SQL row count, which reads only Parquet footers.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    partition_sizes = df.groupBy(F.spark_partition_id()).count()
    (is_skewed,) = partition_sizes.agg(
        (F.count("*") <= 2 * num_cores)
        & (F.max("count") > 1.5 * F.sum("count") / num_cores)
    ).first()
    return df.repartition(num_cores) if is_skewed else df


def read_corpus_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table for text processing, repartitioning it across all cores if it is skewed."""
    return repartition_if_skewed(read_corpus_table(spark, data_dir, name))


def column(col_or_name: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(col_or_name) if isinstance(col_or_name, str) else col_or_name


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64("text").alias("text_hash")


def document_key() -> Column:
    """Build a non-null join key that sorts documents by id and is equal only for duplicate rows."""
    return F.struct(F.col("doc_id"), text_hash())


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id`` and ``text_hash``."""
    key_col = unique_column_name(docs, "rejected")
    rejected_keys = materialize_lookup(
        rejected.select(F.struct("doc_id", "text_hash").alias(key_col))
    )
    return docs.join(rejected_keys, document_key() == F.col(key_col), "left_anti")


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a boolean ``good`` for each id whose valid (0 or 1) ``quality`` labels all agree."""
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("least"), F.max("quality").alias("most")
    )
    return label_ranges.where(F.col("least") == F.col("most")).select(
        "doc_id", (F.col("least") == 1).alias("good")
    )
