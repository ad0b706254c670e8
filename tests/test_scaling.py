"""Check that the code paths for large or skewed data return the same results as the simple plans."""

from random import Random

import pytest
from pyspark.sql import functions as F

from plaudit.operators import merging, offsets, scaling, shares, terms
from plaudit.operators.charts import compute_shares_by_position
from plaudit.operators.collect import collect_comments
from plaudit.operators.lexicon import SentimentLexicon
from plaudit.plans.catalogue import PLANS, get_equivalent_sql
from plaudit.sources.archive import read_table
from tests import awkward
from tests.comparing import assert_rows, assert_tables_equal, rows, run_sql
from tests.rows import chart, make_df, make_thread_response, scored


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed physical plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_name == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.fixture
def skewed(spark):
    video_ids = ["hot" if i % 3 == 0 else f"v{i % 100}" for i in range(900)] + [None]
    comments = [scored(i, video_id, i % 7 < 3) for i, video_id in enumerate(video_ids)]
    return make_df(spark, comments, "scored_comments")


def test_with_shares_does_not_shuffle_comments(skewed, broadcast_up_to):
    broadcast_up_to(100_000)
    plan = get_physical_plan(shares.with_shares(skewed))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "Window" not in plan


def test_only_hot_keys_are_broadcast_when_counts_exceed_threshold(
    skewed, broadcast_up_to, monkeypatch
):
    expected = rows(shares.join_sentiment_counts(skewed))
    monkeypatch.setattr(scaling, "HOT_GROUPS", 10)
    broadcast_up_to(1000)
    joined_df = shares.join_sentiment_counts(skewed)
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "SortMergeJoin" in get_physical_plan(joined_df)
    assert rows(joined_df) == expected and len(expected) == 900


@pytest.mark.parametrize(("limit", "expected"), [(20_000, True), (5_000, False)])
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, broadcast_up_to, limit, expected
):
    broadcast_up_to(limit)
    lookup_df = scaling.broadcast_if_small(
        spark.range(10).withColumn("text", F.repeat(F.lit("x"), 1000))
    )
    assert (
        "Broadcast" in get_physical_plan(spark.range(99).join(lookup_df, "id"))
    ) == expected


@pytest.mark.parametrize(
    "name", ["comment_arrival_lag", "region_sentiment_shares", "replay_topic_since"]
)
def test_plans_match_sql_with_broadcast_disabled(spark, archive, broadcast_up_to, name):
    broadcast_up_to(0)
    assert_tables_equal(
        PLANS[name](spark, archive), run_sql(archive, get_equivalent_sql(name))
    )


@pytest.mark.parametrize("fixed_blocks", [True, False])
def test_blockwise_cumulative_aggregates_match_brute_force(
    spark, change_setting, fixed_blocks
):
    change_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(1)
    data = [
        (key, position, rng.randint(-9, 9))
        for key in "ab"
        for position in rng.sample(range(-50, 50), 40)
    ]
    value_col = F.col("value")
    cumulative_df = scaling.with_cumulative_aggregates(
        make_df(spark, data, "key string, position int, value int"),
        ["key"],
        ["position"],
        F.floor(F.col("position") / 7) if fixed_blocks else None,
        sums={"total": value_col},
        maxima={"peak": value_col},
    )
    preceding_values = {
        row: [other[2] for other in data if other[0] == row[0] and other[1] < row[1]]
        for row in data
    }
    assert_rows(
        cumulative_df,
        [
            (*row, sum(values), max(values, default=None))
            for row, values in preceding_values.items()
        ],
    )


def test_aqe_splits_skewed_chart_response_join(
    spark, broadcast_up_to, change_setting, model
):
    change_setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    change_setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    change_setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    charts_df = make_df(
        spark, [chart(i, ["a"]) for i in range(3000)], "chart_responses"
    )
    pages = [
        make_thread_response(i, i * (i % 3 > 0), "a", [f"bello {i**9}"])
        for i in range(3000)
    ]
    comments_df = collect_comments(charts_df, make_df(spark, pages, "thread_responses"))
    report_df = compute_shares_by_position(model.score(comments_df))
    assert [
        row.positive_comments + row.negative_comments for row in report_df.collect()
    ] == [3000]
    assert "skew=true" in get_physical_plan(report_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_and_null_keys(
    spark, broadcast_up_to, change_setting, monkeypatch, how
):
    broadcast_up_to(0)
    change_setting("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(scaling, "ROWS_PER_SALT", 20)
    fact_df = make_df(
        spark,
        [([7, None, i][i % 3], "same") for i in range(3000)],
        "key bigint, note string",
    )
    lookup_df = make_df(
        spark,
        [(key, copy) for key in range(500) for copy in range(2)],
        "key int, copy int",
    )
    joined_df = scaling.salted_join(fact_df, lookup_df, ["key"], how)
    assert rows(joined_df) == rows(fact_df.join(lookup_df, "key", how))
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("limit", [0, 10**6])
def test_lexicon_too_large_to_broadcast_gives_same_scores(
    spark, broadcast_up_to, limit
):
    broadcast_up_to(limit)
    lexicon_df = make_df(spark, awkward.LEXICON, "lexicon")
    messages_df = make_df(spark, zip(awkward.TEXTS * 2), "message string")
    scored_df = SentimentLexicon(lexicon_df, broadcast_words=1).score(
        messages_df, "message"
    )
    assert rows(scored_df) == rows(
        SentimentLexicon(lexicon_df).score(messages_df, "message")
    )
    assert ("BELLO bello brutto", 1, "positive") in rows(scored_df)


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    partitioned_df = spark.range(
        10_000, numPartitions=4 * spark.sparkContext.defaultParallelism
    )
    assert "Exchange" not in get_physical_plan(
        scaling.repartition_if_small(partitioned_df)
    )


def test_repartition_if_small_ignores_empty_partitions(spark):
    num_cores = spark.sparkContext.defaultParallelism
    one_nonempty_partition_df = spark.range(
        1000 * num_cores, numPartitions=num_cores
    ).where("id < 1000")
    partition_sizes_df = (
        scaling.repartition_if_small(one_nonempty_partition_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in rows(partition_sizes_df)) <= 2000 / num_cores


def test_scoring_needs_no_shuffle_or_join(skewed, model):
    plan = get_physical_plan(model.score(skewed.repartition(2)))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_dashboard_uses_predicate_pushdown_and_column_pruning(spark, archive, capsys):
    PLANS["dashboard_recent_shares"](spark, archive).explain("formatted")
    plan_details = dict(
        line.split(": ", 1)
        for line in capsys.readouterr().out.splitlines()
        if ": " in line
    )
    assert "GreaterThanOrEqual(created_at" in plan_details["PushedFilters"]
    assert "comment" not in plan_details["ReadSchema"]


@pytest.mark.parametrize(("limit", "scans"), [(10**6, 1), (1000, 2)])
def test_counts_are_not_recomputed_for_join(
    spark, archive, broadcast_up_to, limit, scans
):
    broadcast_up_to(limit)
    plan = get_physical_plan(PLANS["comments_with_overall_shares"](spark, archive))
    assert "HashAggregate" not in plan and plan.count("FileScan") == scans


def test_merge_shuffles_only_existing_rows_with_matching_keys(spark, broadcast_up_to):
    broadcast_up_to(10_000)
    existing_df, updates_df = (
        spark.range(size).withColumn("n", F.col("id")) for size in (100_000, 3)
    )
    matched_df = merging.prefilter_by_keys(existing_df, updates_df, ["id"])
    assert (
        matched_df.count() == 3
        and "Exchange hashpartitioning" not in get_physical_plan(matched_df)
    )
    merged_df = merging.merge_rows(existing_df, updates_df, ["id"], {"n": merging.add})
    assert "LeftSemi" in get_physical_plan(merged_df)
    assert_rows(merged_df, [(0, 0), (1, 2), (2, 4)])


@pytest.mark.parametrize("keep_others", [True, False])
def test_offset_filters_are_pushed_down(
    spark, archive, capsys, monkeypatch, keep_others
):
    topic_df = read_table(spark, archive, "topic_records").select(
        "topic", "partition_no", "record_offset"
    )
    topic, partition_no, offset = rows(topic_df)[100]
    offsets_df = make_df(
        spark,
        [(topic, partition_no, offset)],
        "topic string, partition_no bigint, next_offset bigint",
    )
    filtered_df = offsets.seek_to_offsets(topic_df, offsets_df, keep_others)
    filtered_df.explain("formatted")
    (pushed_filters,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert f"GreaterThanOrEqual(record_offset,{offset})" in pushed_filters
    expected = [
        row
        for row in rows(topic_df)
        if (row[2] >= offset if row[:2] == (topic, partition_no) else keep_others)
    ]
    monkeypatch.setattr(offsets, "LITERAL_POSITIONS", 0)
    assert (
        rows(filtered_df)
        == rows(offsets.seek_to_offsets(topic_df, offsets_df, keep_others))
        == expected
    )


def test_top_terms_shuffles_comments_instead_of_terms_for_small_groups(spark):
    texts = [
        " ".join(f"parola{i}n{position}" for position in range(12)) for i in range(200)
    ]
    comments = [scored(i, f"v{i % 50}", comment=text) for i, text in enumerate(texts)]
    top_terms_df = terms.get_top_terms_per_video(
        make_df(spark, comments, "scored_comments"), make_df(spark, [], "lexicon")
    )
    assert len(top_terms_df.collect()) == 500
    assert count_shuffled_rows(
        top_terms_df._jdf.queryExecution().executedPlan()
    ) == len(comments)


@pytest.mark.parametrize(("small", "hot_groups", "splits"), [(50, 1000, 2), (0, 10, 5)])
def test_only_small_groups_are_colocated_and_tasks_scale_with_input_partitions(
    spark, monkeypatch, small, hot_groups, splits
):
    monkeypatch.setattr(scaling, "HOT_GROUPS", hot_groups)
    key_col = F.expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id % 100 END")
    keyed_df = spark.range(900, numPartitions=splits).select(key_col.alias("key"))
    small_groups_df, large_groups_df = scaling.split_by_group_size(
        keyed_df, ["key"], small, tasks_per_split=3
    )
    assert_rows(large_groups_df.groupBy("key").count(), [(-1, 300), (None, 300)])
    key_partitions = small_groups_df.select("key", F.spark_partition_id()).collect()
    assert (
        len(key_partitions),
        len(set(key_partitions)),
        small_groups_df.rdd.getNumPartitions(),
    ) == (300, 100, 3 * splits)


@pytest.mark.parametrize("copies", [1, 200, 1001])
def test_top_terms_of_edge_case_comments_are_independent_of_group_size(spark, copies):
    edge_case_comments = [
        scored(1, comment="Bello, il BELLO è z"),
        scored(1, comment="bello a"),
        scored(2, prediction=-0.0, comment="il brutto"),
        scored(3, None, comment="ciao"),
        scored(4, "", comment="ciao"),
        scored(5, "mute", comment=None),
        scored(6, "mute", comment=""),
        (7, 0, None, "V1", None, "ciao", None),
    ]
    words = [
        ("il", True),
        ("il", True),
        (None, True),
        ("l'", True),
        ("ciao", None),
        ("bello", False),
    ]
    lexicon_df = make_df(spark, words, "word string, stop_word boolean")
    top_terms_df = terms.get_top_terms_per_video(
        make_df(spark, edge_case_comments * copies, "scored_comments"),
        lexicon_df,
        count=3,
    )
    single_occurrence_terms = [
        ("v1", 1.0, 2, "a"),
        ("v1", 1.0, 3, "z"),
        ("v1", 0.0, 1, "brutto"),
    ]
    single_occurrence_terms += [
        (None, 1.0, 1, "ciao"),
        ("", 1.0, 1, "ciao"),
        ("V1", None, 1, "ciao"),
    ]
    assert_rows(
        top_terms_df,
        [
            ("v1", 1.0, 1, "bello", 2 * copies),
            *((*row, copies) for row in single_occurrence_terms),
        ],
    )
    assert {str(row["prediction"]) for row in top_terms_df.collect()} == {
        "0.0",
        "1.0",
        "None",
    }
