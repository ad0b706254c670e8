"""Tests for operator execution: JVM-only operators need no Python workers, and results survive executor loss."""

import pytest
from pyspark.sql import functions as F

from plaudit.llm import queries
from plaudit.llm.corpus import repartition_if_skewed
from tests.comparing import assert_tables_equal
from tests.llm.corpora import DOCUMENTS_SCHEMA, LABELS_SCHEMA, junk, prose
from tests.rows import write_parquet_file


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a small synthetic corpus with duplicates, low-quality text, a benchmark item and IP addresses."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        f"{prose(i % 20, 60)}\n10.0.0.{i}" if i % 4 else junk(i) for i in range(40)
    ]
    write_parquet_file(
        corpus_dir / "documents.parquet", "part", enumerate(texts), DOCUMENTS_SCHEMA
    )
    write_parquet_file(
        corpus_dir / "labels.parquet",
        "part",
        [(i, int(i % 4 > 0)) for i in range(30)],
        LABELS_SCHEMA,
    )
    write_parquet_file(
        corpus_dir / "benchmark.parquet",
        "part",
        [(0, prose(1, 20))],
        "item_id long, text string",
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.benchmark_leaks,
        queries.rule_verdicts,
        queries.pseudonymised_documents,
    ],
)
def test_runs_without_python_workers(spark, corpus, monkeypatch, query):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    monkeypatch.setattr(
        type(spark.range(0)),
        "rdd",
        property(lambda _: pytest.fail("the query left SQL")),
    )
    assert len(query(spark, corpus).collect()) == 40


def test_repartitions_only_small_skewed_inputs(spark):
    parallelism = spark.sparkContext.defaultParallelism
    single_partition_df, balanced_df, many_partitions_df = (
        spark.range(1000, numPartitions=n) for n in (1, parallelism, 4 * parallelism)
    )
    assert (
        repartition_if_skewed(single_partition_df)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == parallelism
    )
    for df in (
        balanced_df,
        many_partitions_df.union(single_partition_df),
        spark.range(0),
    ):
        assert repartition_if_skewed(df) is df


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.near_duplicate_components]
)
def test_results_survive_loss_of_shuffle_output_and_cached_blocks(
    spark, corpus, monkeypatch, query
):
    expected = query(spark, corpus).toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed_df

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", checkpoint_and_simulate_executor_loss
    )
    assert_tables_equal(query(spark, corpus), expected)
