"""DuckDB reference SQL for the evaluation queries."""

from staycast.queries.common_sql import (
    LABEL,
    IS_SCORED,
    SEGMENTS,
    all_metrics_sql,
    categories,
    cumulative_score_counts,
    decision_metrics_sql,
    format_per_column,
    names,
    ranking_metrics_sql,
    ratio,
)
from staycast.queries.exploration_sql import CHURN_BY_TENURE_GROUP, SEGMENT_RATES

DECISION_METRICS = f"SELECT * FROM {decision_metrics_sql('saved_scores', 'split')}"

CONFUSION_MATRIX = f"""
SELECT split, unnest(['Yes', 'No', 'Yes', 'No']) AS y_true_label,
    unnest(['Yes', 'Yes', 'No', 'No']) AS churn_prediction_label, unnest([tp, fp, fn, tn]) AS n
FROM ({DECISION_METRICS}) counts WHERE counts.n > 0
"""

_INVERTED_LABEL_SCORES = (
    "(SELECT * REPLACE ((y_true <> 1)::INT AS y_true) FROM saved_scores)"
)
_PER_CLASS_METRICS = '"precision", recall, f1'

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT split, entry, {_PER_CLASS_METRICS}, tp + fn AS support, accuracy FROM (
        SELECT *, 'Churn' AS entry FROM ({DECISION_METRICS})
        UNION ALL SELECT *, 'No Churn'
        FROM {decision_metrics_sql(_INVERTED_LABEL_SCORES, "split", "churn_probability < decision_threshold")})
    WHERE n > 0)
SELECT * EXCLUDE (accuracy) FROM classes
UNION ALL SELECT split, 'accuracy', NULL, NULL, max(accuracy), sum(support)::BIGINT
FROM classes GROUP BY split
UNION ALL SELECT split, 'macro avg', {format_per_column(_PER_CLASS_METRICS, "avg({name})")}, sum(support)::BIGINT
FROM classes GROUP BY split
UNION ALL SELECT split, 'weighted avg', {format_per_column(_PER_CLASS_METRICS, "sum({name} * support) / sum(support)")},
    sum(support)::BIGINT
FROM classes GROUP BY split
"""

RANKING_METRICS = f"SELECT * FROM {ranking_metrics_sql('saved_scores', 'split')}"

PRECISION_RECALL_CURVE = f"""
SELECT split, score, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp) AS "precision",
    {ratio("tp", "all_pos")} AS recall, {ratio("fp", "all_neg")} AS false_positive_rate
FROM {cumulative_score_counts("saved_scores", "split")}
"""

_SCORES_BY_THRESHOLD = f"""(
SELECT *, unnest(range(10, 91))::INT AS threshold_pct FROM saved_scores WHERE {IS_SCORED})"""
_SWEEP = decision_metrics_sql(
    _SCORES_BY_THRESHOLD,
    "split, threshold_pct",
    "churn_probability >= threshold_pct / 100",
)
_SWEEP_METRICS = 'f2, f1, recall, "precision", predicted_positive_rate'

THRESHOLD_SWEEP = f"""
SELECT split, threshold_pct, threshold_pct / 100 AS threshold, tp, fp, fn, {_SWEEP_METRICS}
FROM {_SWEEP}
"""

BEST_THRESHOLDS = f"""
SELECT row_number() OVER (ORDER BY f2 DESC, "precision" DESC, threshold)::INT AS place, threshold,
    {_SWEEP_METRICS}
FROM ({THRESHOLD_SWEEP}) WHERE split = 'validation' QUALIFY place <= 10
"""

SELECT_THRESHOLD = f"""
WITH sweep AS MATERIALIZED {_SWEEP}
SELECT split, threshold_pct / 100 AS selected_threshold, n, {_SWEEP_METRICS} FROM sweep
WHERE threshold_pct = coalesce((SELECT threshold_pct FROM sweep WHERE split = 'validation'
    ORDER BY f2 DESC, "precision" DESC, threshold_pct LIMIT 1), 10)
"""

_TRAIN_TEST_METRICS = all_metrics_sql(
    "(SELECT *, split = 'test' AS is_test FROM saved_scores)", "is_test"
)
_GAP_METRICS = "accuracy, precision, recall, f1, f2, predicted_positive_rate, roc_auc"

OVERFIT_GAP = f"""
SELECT *, train_value - test_value AS train_minus_test FROM (
    SELECT unnest({names(_GAP_METRICS)}) AS metric,
        unnest([{format_per_column(_GAP_METRICS, 'max("{name}") FILTER (NOT is_test)')}]) AS train_value,
        unnest([{format_per_column(_GAP_METRICS, 'max("{name}") FILTER (is_test)')}]) AS test_value
    FROM {_TRAIN_TEST_METRICS})
"""

_TEST_METRICS = "accuracy, precision, recall, f1, f2, pr_auc, roc_auc"

EVALUATION_SUMMARY = f"""
SELECT (SELECT max(decision_threshold) FROM saved_scores WHERE split = 'test' AND {IS_SCORED})
        AS decision_threshold,
    {format_per_column(_TEST_METRICS, 'max("{name}") FILTER (is_test) AS test_{name}')},
    coalesce(max(n) FILTER (NOT is_test), 0) AS train_rows,
    coalesce(max(n) FILTER (is_test), 0) AS test_rows,
    max(positives / n) FILTER (NOT is_test) AS positive_rate_train,
    max(positives / n) FILTER (is_test) AS positive_rate_test,
    max(predicted_positive_rate) FILTER (is_test) AS positive_rate_predicted_test
FROM {_TRAIN_TEST_METRICS}
"""

EVALUATION_FIGURES = f"""
SELECT * FROM (SELECT COLUMNS(*)::DOUBLE FROM ({EVALUATION_SUMMARY}))
UNPIVOT INCLUDE NULLS (figure FOR name IN (COLUMNS(*)))
"""

_SEGMENT_SCORES = categories(
    "saved_scores JOIN subscribers USING (customerid)",
    SEGMENTS,
    "split, y_true, churn_probability, decision_threshold",
)

SEGMENT_METRICS = f"""
SELECT split, variable, category, n, positives, "precision", recall, f2, pr_auc, roc_auc
FROM {all_metrics_sql(_SEGMENT_SCORES, "split, variable, category")}
"""

FOLD_METRICS = f"""
SELECT candidate_id, fold, split, n, positives, pr_auc, roc_auc, accuracy, "precision", recall,
    f1, f2
FROM {all_metrics_sql("fold_scores", "candidate_id, fold, split", "churn_probability > 0.5")}
"""

_VALIDATION_MEAN = """avg("{name}") FILTER (split = 'validation') AS {name}_mean"""
_LEADERBOARD_ORDER = "ORDER BY round(pr_auc_mean, 10) DESC, candidate_id"

MODEL_LEADERBOARD = f"""
WITH means AS (
    SELECT candidate_id, {format_per_column("pr_auc", _VALIDATION_MEAN)},
        stddev_pop(pr_auc) FILTER (split = 'validation') AS pr_auc_std,
        avg(pr_auc) FILTER (split = 'train') AS pr_auc_train_mean,
        pr_auc_train_mean - pr_auc_mean AS pr_auc_gap,
        {format_per_column("f2, recall, precision, f1, roc_auc, accuracy", _VALIDATION_MEAN)}
    FROM ({FOLD_METRICS}) GROUP BY candidate_id HAVING bool_or(split = 'validation'))
SELECT model_name, row_number() OVER ({_LEADERBOARD_ORDER})::INT AS place, * EXCLUDE (model_name) FROM (
    SELECT model_name, candidate_id, params AS best_params,
        count(*) OVER (PARTITION BY model_name) AS n_candidates, means.* EXCLUDE (candidate_id)
    FROM means JOIN search_candidates USING (candidate_id)
    QUALIFY row_number() OVER (PARTITION BY model_name {_LEADERBOARD_ORDER}) = 1)
"""

GAIN_OVER_BASELINE = f"""
SELECT model_name, pr_auc_mean,
    max(pr_auc_mean) FILTER (model_name = 'majority_baseline') OVER () AS baseline_pr_auc,
    pr_auc_mean - baseline_pr_auc AS gain
FROM ({MODEL_LEADERBOARD})
"""

_BRIEFING_METRICS = (
    "tp, fp, fn, tn, precision, recall, f2, predicted_positive_rate, pr_auc"
)

BRIEFING_FIGURES = f"""
SELECT *, CASE WHEN section = 'model' OR item IN ('pr_auc', 'f2') THEN printf('%.3f', figure)
    WHEN item IN ('customers', 'churners', 'stayers', 'tp', 'fp', 'fn', 'tn')
        THEN replace(printf('%,d', figure::BIGINT), ',', '.')
    ELSE printf('%.1f%%', 100 * figure) END AS display
FROM (
    SELECT 'base' AS section, unnest(['customers', 'churners', 'stayers', 'churn_rate']) AS item,
        unnest([count(*), count(*) FILTER ({LABEL} = 1), count(*) FILTER ({LABEL} = 0),
            avg({LABEL})]) AS figure
    FROM subscribers
    UNION ALL SELECT 'segment', label, churn_rate FROM ({SEGMENT_RATES})
    UNION ALL SELECT 'tenure', tenure_group, churn_rate FROM ({CHURN_BY_TENURE_GROUP})
    UNION ALL SELECT 'model', model_name, pr_auc_mean FROM ({MODEL_LEADERBOARD})
    UNION ALL SELECT 'test', unnest({names(_BRIEFING_METRICS)}),
        unnest([{format_per_column(_BRIEFING_METRICS, 'max("{name}") FILTER (is_test)')}])
    FROM {_TRAIN_TEST_METRICS})
"""
