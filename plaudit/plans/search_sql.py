"""DuckDB reference queries for :mod:`plaudit.plans.search`."""

from plaudit.plans import common_sql as sql

_TERMS = sql.terms("comment")
_COMMENT_TERMS = (
    f"(SELECT *, unnest(list_distinct({_TERMS})) AS term FROM scored_comments)"
)

SEARCH_COMMENTS = f"""
    SELECT result_id, video_id, {sql.to_utc("created_at")} AS created_at, comment, prediction,
        CAST(len(list_distinct(hits)) AS INTEGER) AS matched_terms, CAST(len(hits) AS INTEGER) AS occurrences
    FROM (SELECT *, list_filter({_TERMS}, lambda term: term IN ('capolavoro', 'città', 'noioso')) AS hits
        FROM scored_comments)
    WHERE len(hits) > 0"""

SEARCH_PHRASE = f"""
    SELECT result_id, video_id, comment, prediction,
        CAST(len(starts) AS INTEGER) AS occurrences, CAST(starts[1] AS INTEGER) AS first_pos
    FROM (SELECT *, list_filter(range(len(words)), lambda p: words[p + 1:p + 3] = ['non', 'mi', 'piace']) AS starts
        FROM (SELECT *, {_TERMS} AS words FROM scored_comments))
    WHERE len(starts) > 0"""

SEARCH_LIVE_RESULTS = f"""
    WITH stored AS MATERIALIZED (
        SELECT *, {_TERMS} AS words, {sql.epoch_seconds("created_at")} * 1000000 AS micros
        FROM {sql.with_predictions(sql.ACCEPTED_RECORDS)}),
    asked AS MATERIALIZED (SELECT *, {sql.terms("search_text")} AS wanted FROM search_requests)
    SELECT search_id, partition_no, record_offset, video_id, {sql.format_iso("created_at")} AS created_at, comment, prediction,
        CAST(CASE WHEN phrase THEN len(list_filter(range(len(words)), lambda p: words[p + 1:p + len(wanted)] = wanted))
            ELSE len(list_filter(words, lambda term: list_contains(wanted, term))) END AS INTEGER) AS occurrences
    FROM stored JOIN asked ON list_has_any(words, wanted)
    WHERE occurrences > 0 AND (from_time IS NULL OR micros >= epoch_us(from_time))
        AND (to_time IS NULL OR micros <= epoch_us(to_time))"""

TOP_TERMS = f"""
    SELECT CAST(row_number() OVER (ORDER BY comments DESC, term) AS INTEGER) AS term_rank, term, comments,
        positive_comments, negative_comments, positive_comments / comments * 100 AS percentuale_positivi
    FROM {sql.TERM_COUNTS} QUALIFY term_rank <= 100"""

TOP_TERMS_PER_VIDEO = f"""
    SELECT video_id, prediction,
        CAST(row_number() OVER (PARTITION BY video_id, prediction ORDER BY count(*) DESC, term) AS INTEGER)
            AS term_rank,
        term, count(*) AS comments
    FROM {_COMMENT_TERMS} WHERE video_id IS NOT NULL AND term NOT IN {sql.STOP_WORDS}
    GROUP BY video_id, prediction, term QUALIFY term_rank <= 10"""

POLARISING_TERMS = f"""
    SELECT direction,
        CAST(row_number() OVER (PARTITION BY direction
            ORDER BY CASE direction WHEN 'positive' THEN -odds ELSE odds END, comments DESC, term) AS INTEGER)
                AS term_rank,
        term, positive_comments, negative_comments, odds
    FROM (SELECT *, (positive_comments + 1) / (negative_comments + 1) AS odds,
        unnest(['positive', 'negative']) AS direction
        FROM {sql.TERM_COUNTS} WHERE comments >= 5)
    QUALIFY term_rank <= 25"""

TRENDING_TERMS = f"""
    WITH counts AS (
        SELECT term, count(*) FILTER ({sql.IS_RECENT}) AS recent_comments, count(created_at) AS all_comments
        FROM {_COMMENT_TERMS} GROUP BY term)
    SELECT CAST(row_number() OVER (ORDER BY recent_comments / all_comments DESC, recent_comments DESC, term) AS INTEGER)
            AS term_rank,
        term, recent_comments, all_comments,
        recent_comments / all_comments * (SELECT count(created_at) / count(*) FILTER ({sql.IS_RECENT})
            FROM scored_comments WHERE comment IS NOT NULL) AS lift
    FROM counts WHERE recent_comments >= 3 QUALIFY term_rank <= 25"""

# Exact counts that ``approx_distinct_daily`` estimates.
DISTINCT_DAILY = f"""
    SELECT period, count(DISTINCT result_id) AS comments, count(DISTINCT video_id) AS distinct_videos,
        count(DISTINCT comment) AS distinct_texts, count(DISTINCT term) AS distinct_terms
    FROM (SELECT *, unnest([CAST({sql.day("created_at")} AS VARCHAR), 'all']) AS period
        FROM (SELECT *, unnest(list_append({_TERMS}, NULL)) AS term FROM scored_comments WHERE created_at IS NOT NULL))
    GROUP BY period"""

# Exact counts that ``approx_frequent_terms`` estimates, with the total per prediction.
TERMS_PER_PREDICTION = f"""
    SELECT prediction, term, count(*) AS comments, CAST(sum(count(*)) OVER (PARTITION BY prediction) AS BIGINT) AS total
    FROM {_COMMENT_TERMS} GROUP BY prediction, term"""
