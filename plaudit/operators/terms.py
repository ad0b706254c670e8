"""Full-text search and term statistics over scored comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions import ratios
from plaudit.functions.ratios import NEGATIVE, POSITIVE
from plaudit.functions.text import is_not_stop_word, terms
from plaudit.model.features import collect_stop_words
from plaudit.operators.scaling import (
    materialize_lookup,
    split_by_group_size,
    top_n_overall,
    top_n_per_group,
    with_column_computed_once,
)

# Terms rarely repeat within a few hundred comments, so a small video's term counts are larger than its raw text.
SMALL_VIDEO_MAX_COMMENTS = 500

# Counting and ranking sorts the terms twice, so each task gets only a fraction of an input split.
_TASKS_PER_SPLIT = 4


def _tokenize_query(comments: DataFrame, text: str) -> list[str]:
    """Tokenize a search query in Spark, so it follows the same Unicode rules as the comments."""
    (query_terms,) = (
        comments.sparkSession.sql("VALUES (1)").select(terms(F.lit(text))).first()
    )
    if not query_terms:
        raise ValueError(f"the search text has no letters or numbers: {text!r}")
    return query_terms


def _prefilter_comments(comments: DataFrame, pattern: str) -> DataFrame:
    """Prefilter comments with a cheap regex match on ``pattern``, then tokenize them into ``_terms``."""
    return with_column_computed_once(
        comments.where(F.lower("comment").rlike(pattern)),
        "_terms",
        terms(F.col("comment")),
    )


def match_any(comments: DataFrame, text: str) -> DataFrame:
    """Return the comments that contain any term of ``text``, with ``matched_terms`` and ``occurrences``."""
    query_terms = _tokenize_query(comments, text)
    matches = F.filter("_terms", lambda term: term.isin(query_terms))
    match_stats = {
        "matched_terms": F.size(F.array_distinct(matches)),
        "occurrences": F.size(matches),
    }
    return (
        _prefilter_comments(comments, "|".join(query_terms))
        .withColumns(match_stats)
        .where(F.col("occurrences") > 0)
        .drop("_terms")
    )


def match_phrase(comments: DataFrame, phrase: str) -> DataFrame:
    """Return the comments that contain the terms of ``phrase`` consecutively, with ``occurrences`` and ``first_pos``."""
    query_terms = _tokenize_query(comments, phrase)
    match_positions = F.array_compact(
        F.transform(
            "_terms",
            lambda _, pos: F.when(
                F.slice("_terms", pos + 1, len(query_terms)) == F.lit(query_terms), pos
            ),
        )
    )
    match_stats = {
        "occurrences": F.size(match_positions),
        "first_pos": F.get(match_positions, 0),
    }
    longest_term = max(query_terms, key=len)
    return (
        _prefilter_comments(comments, longest_term)
        .withColumns(match_stats)
        .where(F.col("occurrences") > 0)
        .drop("_terms")
    )


def run_searches(comments: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per ``search_id`` and matching comment, with the number of ``occurrences``.

    ``search_text`` is matched as a phrase if ``phrase`` is true, and on any of its terms otherwise.
    ``from_time`` and ``to_time`` limit the time range; null means unbounded. All searches run in one pass:
    comments are joined to searches on shared terms, and a phrase uses only its longest term as the join key.
    """
    query_terms = F.col("_wanted")
    comment_terms = F.col("_terms")
    is_phrase = F.col("_phrase")
    queries = searches.withColumns(
        {
            "_phrase": F.col("phrase").eqNullSafe(True),
            "_wanted": terms(F.col("search_text")),
        }
    )
    longest_term = F.array_max(
        F.transform(
            query_terms, lambda term: F.struct(F.length(term), term.alias("term"))
        )
    )["term"]
    join_term = F.explode(
        F.when(is_phrase, F.array(longest_term)).otherwise(
            F.array_distinct(query_terms)
        )
    ).alias("_term")
    queries_by_term = queries.select(
        "search_id", "from_time", "to_time", is_phrase, query_terms, join_term
    )

    created_second = F.timestamp_seconds(F.unix_seconds("created_at"))
    since = F.col("from_time")
    until = F.col("to_time")
    in_range = (since.isNull() | (created_second >= since)) & (
        until.isNull() | (created_second <= until)
    )
    tokenized = with_column_computed_once(comments, "_terms", terms(F.col("comment")))
    candidates = (
        tokenized.withColumn("_term", F.explode(F.array_distinct(comment_terms)))
        .join(materialize_lookup(queries_by_term), "_term")
        .where(in_range)
    )

    # A comment joins to a search once per shared term, so deduplicate by keeping the row for its first match.
    term_matches = F.filter(
        comment_terms, lambda term: F.array_contains(query_terms, term)
    )
    phrase_matches = F.filter(
        comment_terms,
        lambda term, pos: (term == query_terms[0])
        & (F.slice(comment_terms, pos + 1, F.size(query_terms)) == query_terms),
    )
    occurrences = F.when(is_phrase, F.size(phrase_matches)).when(
        F.get(term_matches, 0) == F.col("_term"), F.size(term_matches)
    )
    matched = with_column_computed_once(candidates, "occurrences", occurrences).where(
        F.col("occurrences") > 0
    )
    return matched.select("search_id", *comments.columns, "occurrences")


def explode_distinct_terms(comments: DataFrame) -> DataFrame:
    """Explode each comment into one row per distinct ``term``."""
    return comments.withColumn(
        "term", F.explode(F.array_distinct(terms(F.col("comment"))))
    )


def count_term_sentiment(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count the positive and negative comments that contain each term. A comment counts once per term."""
    counts = (
        explode_distinct_terms(scored)
        .groupBy(*group_by, "term")
        .agg(*ratios.count_predictions())
    )
    return counts.withColumn("comments", ratios.total_comment_count())


def get_top_terms(scored: DataFrame, count: int = 100) -> DataFrame:
    """Return the terms that appear in the most comments, with their sentiment counts and positive share."""
    top_terms = top_n_overall(
        count_term_sentiment(scored), [F.desc("comments"), "term"], count, "term_rank"
    )
    return top_terms.select(
        "term_rank", "term", "comments", POSITIVE, NEGATIVE, ratios.positive_share()
    )


def _count_colocated_rows(term_rows: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's count as ``comments``. Expects duplicates to be in the same partition.

    Uses a sort-based window, because a ``groupBy`` would hold nearly all rows in two hash tables at once.
    """
    duplicate_window = Window.partitionBy(*term_rows.columns).orderBy("term")
    comment_count = F.count("*").over(
        duplicate_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    numbered = term_rows.withColumns(
        {"comments": comment_count, "_copy": F.row_number().over(duplicate_window)}
    )
    return numbered.where(F.col("_copy") == 1).drop("_copy")


def get_top_terms_per_video(
    scored: DataFrame, lexicon: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top terms per video and prediction, excluding stop words.

    A small video's comments are shuffled once, and one task counts and ranks their terms. A large
    video's terms are pre-aggregated map-side, so only the counts are shuffled. ``scored`` is read
    three times: materialize it first if it is expensive to compute.
    """
    group_keys = ["video_id", "prediction"]
    order_by = [F.desc("comments"), "term"]
    is_content_word = is_not_stop_word(
        "term", collect_stop_words(lexicon.dropna(subset="word"))
    )
    # Adding 0 normalizes -0.0 to 0.0, which grouping does but sorting does not.
    prediction = (F.col("prediction") + 0).alias("prediction")
    subsets = split_by_group_size(
        scored, ["video_id"], SMALL_VIDEO_MAX_COMMENTS, _TASKS_PER_SPLIT
    )
    small_video_terms, large_video_terms = (
        explode_distinct_terms(subset)
        .where(is_content_word)
        .select("video_id", prediction, "term")
        for subset in subsets
    )
    large_video_counts = large_video_terms.groupBy(*group_keys, "term").agg(
        F.count("*").alias("comments")
    )
    small_top_terms = top_n_per_group(
        _count_colocated_rows(small_video_terms),
        group_keys,
        order_by,
        count,
        "term_rank",
    )
    large_top_terms = top_n_per_group(
        large_video_counts, group_keys, order_by, count, "term_rank"
    )
    return small_top_terms.unionByName(large_top_terms).select(
        *group_keys, "term_rank", "term", "comments"
    )


def get_top_polarising_terms(
    scored: DataFrame, count: int = 25, min_comments: int = 5
) -> DataFrame:
    """Return the terms with the highest and lowest Laplace-smoothed odds of appearing in a positive comment."""
    smoothed_pos = F.col(POSITIVE) + 1
    smoothed_neg = F.col(NEGATIVE) + 1
    strength_by_direction = F.create_map(
        F.lit("positive"),
        ratios.fraction_sort_key(smoothed_pos, smoothed_neg),
        F.lit("negative"),
        ratios.fraction_sort_key(smoothed_neg, smoothed_pos),
    )
    eligible_terms = count_term_sentiment(scored).where(
        F.col("comments") >= min_comments
    )
    candidates = eligible_terms.select(
        "*", F.explode(strength_by_direction).alias("direction", "strength")
    )
    order_by = [F.desc("strength"), F.desc("comments"), "term"]
    top_terms = top_n_per_group(candidates, ["direction"], order_by, count, "term_rank")
    return top_terms.select(
        "direction",
        "term_rank",
        "term",
        POSITIVE,
        NEGATIVE,
        (smoothed_pos / smoothed_neg).alias("odds"),
    )


def get_top_terms_by_lift(
    comments: DataFrame, is_recent: Column, count: int = 25, min_recent: int = 3
) -> DataFrame:
    """Return the terms that are most over-represented in the comments that match ``is_recent``."""
    valid_comments = comments.where(
        F.col("created_at").isNotNull() & F.col("comment").isNotNull()
    )
    total_rows, recent_rows = valid_comments.agg(
        F.count("*"), F.count_if(is_recent)
    ).first()
    counts = (
        explode_distinct_terms(valid_comments.withColumn("recent", is_recent))
        .groupBy("term")
        .agg(
            F.count_if("recent").alias("recent_comments"),
            F.count("*").alias("all_comments"),
        )
    )
    recent_count = F.col("recent_comments")
    overall_count = F.col("all_comments")
    order_by = [
        ratios.fraction_sort_key(recent_count, overall_count).desc(),
        recent_count.desc(),
        "term",
    ]
    lift = F.try_divide(
        F.try_divide(recent_count, F.lit(recent_rows)),
        F.try_divide(overall_count, F.lit(total_rows)),
    )
    top_terms = top_n_overall(
        counts.where(recent_count >= min_recent), order_by, count, "term_rank"
    )
    return top_terms.select(
        "term_rank", "term", recent_count, overall_count, lift.alias("lift")
    )
