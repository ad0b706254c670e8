"""DuckDB reference queries for the plans in :mod:`plaudit.plans.training` that do not fit a model."""

from plaudit.plans import common_sql as sql
from plaudit.schemas import ANNOTATIONS

_SCORED_LABELS = sql.with_predictions(sql.TRAINING_ROWS)

VALIDATE_TRAINING_LABELS = " UNION ALL ".join(f"""
    SELECT '{name}' AS annotation, count(*) FILTER ({name} = 1) AS ones, count(*) FILTER ({name} = 0) AS zeros,
        count(*) FILTER ({name} IS NULL) AS missing, count(*) FILTER ({name} NOT IN (0, 1)) AS illegal,
        count(comment) FILTER ({name} IN (0, 1)) AS usable_rows,
        count(DISTINCT {name}) FILTER ({name} IN (0, 1) AND comment IS NOT NULL) = 2 AS trainable,
        (SELECT count(id) FROM (SELECT id FROM labelled_comments WHERE {name} = 0
            INTERSECT SELECT id FROM labelled_comments WHERE {name} = 1)) AS conflicting_ids
    FROM labelled_comments""" for name in ANNOTATIONS)

SAVED_MODEL_ACCURACY_BY_SLICE = f"""
    SELECT slice,
        count(*) FILTER (prediction = 1 AND positive = 1) AS true_positives,
        count(*) FILTER (prediction = 1 AND positive = 0) AS false_positives,
        count(*) FILTER (prediction = 0 AND positive = 0) AS true_negatives,
        count(*) FILTER (prediction = 0 AND positive = 1) AS false_negatives,
        avg(CAST(prediction = positive AS DOUBLE)) AS accuracy,
        avg(positive) FILTER (prediction = 1) AS positive_precision,
        avg(prediction) FILTER (positive = 1) AS positive_recall
    FROM (SELECT *, unnest(['all', 'subjective=' || subjective, 'negative=' || negative, 'ironic=' || ironic]) AS slice
        FROM {_SCORED_LABELS})
    WHERE regexp_full_match(slice, 'all|.*=[01]') GROUP BY slice"""

SAVED_MODEL_ROC_CURVE = f"""
    WITH scored AS {_SCORED_LABELS},
    points AS (
        SELECT row_number() OVER downwards AS point_no, margin,
            CAST(sum(sum(positive)) OVER downwards AS BIGINT) AS true_positives,
            CAST(sum(sum(1 - positive)) OVER downwards AS BIGINT) AS false_positives
        FROM scored GROUP BY margin WINDOW downwards AS (ORDER BY margin DESC)),
    mean_ranks AS (
        SELECT positive, rank() OVER (ORDER BY margin) + (count(*) OVER (PARTITION BY margin) - 1) / 2 AS place
        FROM scored)
    SELECT *,
        true_positives / nullif(max(true_positives) OVER (), 0) AS true_positive_rate,
        false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate,
        (SELECT (sum(place * positive) - sum(positive) * (sum(positive) + 1) / 2)
            / nullif(sum(positive) * sum(1 - positive), 0) FROM mean_ranks) AS auc
    FROM points"""

SAVED_MODEL_CALIBRATION = f"""
    SELECT CAST(least(floor(probability * 10), 9) AS INTEGER) AS probability_bin, count(*) AS comments,
        count(*) FILTER (positive = 1) AS labelled_positive, avg(positive) AS observed_rate,
        avg(probability) AS mean_probability, avg((probability - positive) ** 2) AS brier_score
    FROM {_SCORED_LABELS} GROUP BY ALL"""
