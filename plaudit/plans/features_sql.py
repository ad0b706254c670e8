"""DuckDB SQL equivalents of the plans in :mod:`plaudit.plans.features`."""

from plaudit.plans import common_sql as sql

TOKENIZE_COMMENTS = f"""
    SELECT result_id, token_pos, token, token NOT IN {sql.STOP_WORDS} AS kept
    FROM (SELECT result_id, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS token_pos, unnest(tokens) AS token
        FROM (SELECT result_id, {sql.TOKENS} AS tokens FROM scored_comments))"""

HASHED_TERM_COUNTS = f"""
    SELECT result_id, bucket, count(*) AS term_count FROM {sql.explode_hashed_tokens("scored_comments")} GROUP BY ALL"""

FIT_IDF_WEIGHTS = f"""
    SELECT bucket, doc_freq,
        CASE WHEN doc_freq >= 5 THEN ln(((SELECT count(*) FROM {sql.TRAINING_ROWS}) + 1) / (doc_freq + 1))
            ELSE 0 END AS idf
    FROM (SELECT bucket, count(DISTINCT row_no) AS doc_freq
        FROM {sql.explode_hashed_tokens(f"(SELECT comment, row_number() OVER () AS row_no FROM {sql.TRAINING_ROWS})")}
        GROUP BY bucket)"""

TFIDF_FEATURES = f"""
    SELECT result_id, bucket, term_count * idf AS tfidf
    FROM ({HASHED_TERM_COUNTS}) JOIN ({FIT_IDF_WEIGHTS}) USING (bucket) WHERE idf <> 0"""

HASH_BUCKET_COLLISIONS = f"""
    SELECT bucket, count(*) AS tokens, CAST(sum(uses) AS BIGINT) AS occurrences,
        first(token ORDER BY uses DESC, token) AS top_token, max(uses) AS top_token_occurrences
    FROM (SELECT bucket, token, count(*) AS uses FROM {sql.explode_hashed_tokens(sql.TRAINING_ROWS)} GROUP BY ALL)
    GROUP BY bucket HAVING count(*) > 1"""
