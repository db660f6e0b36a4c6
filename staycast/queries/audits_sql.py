"""DuckDB reference SQL for the audit queries."""

from staycast.queries.common_sql import (
    LABEL,
    NUMERIC_INPUTS,
    IS_SCORED,
    TEXT_INPUTS,
    all_metrics_sql,
    boosted_scores,
    features,
)

_TRAIN_AND_TEST = """(
SELECT *, 'train' AS split FROM subscribers UNION ALL SELECT *, 'test' FROM holdout_subscribers)"""
_PROFILE_COLUMNS = f"{NUMERIC_INPUTS}, {TEXT_INPUTS}"

PROFILE_GROUPS = f"""
SELECT min(customerid) AS first_customerid,
    first(split ORDER BY customerid, split DESC) AS first_split, count(*) AS total_rows,
    count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
    list_sort(list(DISTINCT y_true)) AS labels
FROM {features(_TRAIN_AND_TEST)} GROUP BY {_PROFILE_COLUMNS}
"""

CROSS_SPLIT_ROWS = f"""
SELECT split, customerid, y_true,
    count(*) OVER twins - count(*) OVER (PARTITION BY {_PROFILE_COLUMNS}, split) AS other_side_rows,
    min(y_true) OVER twins < max(y_true) OVER twins AS mixed_labels
FROM {features(_TRAIN_AND_TEST)}
WINDOW twins AS (PARTITION BY {_PROFILE_COLUMNS})
QUALIFY other_side_rows > 0
"""

_SHARED_PROFILE_AGGREGATES = """count(*) AS shared_groups, coalesce(sum(total_rows), 0)::BIGINT AS shared_rows,
    count(*) FILTER (len(labels) = 1) AS same_label_groups,
    count(*) FILTER (len(labels) = 2) AS mixed_label_groups"""

SHARED_PROFILE_SUMMARY = f"""
SELECT {_SHARED_PROFILE_AGGREGATES} FROM ({PROFILE_GROUPS}) WHERE train_rows > 0 AND test_rows > 0
"""

SHARED_CUSTOMER_IDS = """
SELECT customerid FROM subscribers JOIN holdout_subscribers USING (customerid)
"""

LABELS_SIDE_BY_SIDE = f"""
SELECT customerid, max({LABEL}) FILTER (split = 'train') AS train_label,
    max({LABEL}) FILTER (split = 'test') AS test_label
FROM {_TRAIN_AND_TEST} GROUP BY customerid
"""

_SCORED_TRAIN_AND_TEST = f"""(
SELECT s.*, {LABEL} AS y_true
FROM {boosted_scores(_TRAIN_AND_TEST, "split, customerid")} s
JOIN {_TRAIN_AND_TEST} USING (split, customerid))"""

LEAKAGE_REPORT = f"""
WITH sides AS MATERIALIZED {all_metrics_sql(_SCORED_TRAIN_AND_TEST, "split")},
names AS (SELECT DISTINCT input_name, lower(input_name) AS name FROM model_features)
SELECT *, train_f2 - test_f2 AS train_minus_test_f2,
    train_roc_auc - test_roc_auc AS train_minus_test_roc_auc
FROM (SELECT
    (SELECT count(*) FROM subscribers JOIN holdout_subscribers USING (customerid)) AS id_overlap,
    (SELECT bool_or(name = 'customerid') FROM names) AS id_used_as_feature,
    (SELECT coalesce(list(input_name ORDER BY input_name), []) FROM names
        WHERE name LIKE '%churn%' OR name IN ('target', 'label', 'y')) AS target_like_inputs,
    {_SHARED_PROFILE_AGGREGATES},
    (SELECT (metadata_json ->> 'decision_threshold')::DOUBLE FROM model_metadata
        WHERE model_name = 'boosted') AS decision_threshold,
    (SELECT f2 FROM sides WHERE split = 'train') AS train_f2,
    (SELECT f2 FROM sides WHERE split = 'test') AS test_f2,
    (SELECT roc_auc FROM sides WHERE split = 'train') AS train_roc_auc,
    (SELECT roc_auc FROM sides WHERE split = 'test') AS test_roc_auc
FROM ({PROFILE_GROUPS}) WHERE train_rows > 0 AND test_rows > 0)
"""

_SCORING_RUN_SELECT = f"""SELECT customerid, true AS present, CASE WHEN {IS_SCORED} THEN churn_probability END AS p,
    p >= decision_threshold AS decision"""

_JOINED_RUNS = f"""(
SELECT customerid, s.present AS saved, r.present AS replayed, abs(s.p - r.p) AS difference,
    s.present AND r.present AND s.decision IS DISTINCT FROM r.decision AS disagree
FROM ({_SCORING_RUN_SELECT} FROM saved_scores) s FULL JOIN ({_SCORING_RUN_SELECT} FROM replayed_scores) r USING (customerid))"""

COMPARE_PREDICTIONS = f"""
SELECT *, only_saved + only_replayed + repeated_ids + different_decisions = 0 AS same_predictions
FROM (SELECT count(*) FILTER (saved AND replayed) AS pairs,
        count(*) FILTER (replayed IS NULL) AS only_saved,
        count(*) FILTER (saved IS NULL) AS only_replayed,
        (SELECT count(*) FROM (SELECT 1 FROM replayed_scores GROUP BY customerid
            HAVING count(*) > 1)) AS repeated_ids,
        count(*) FILTER (disagree) AS different_decisions,
        max(difference) AS max_probability_difference
    FROM {_JOINED_RUNS})
"""

PREDICTION_MISMATCHES = f"""
SELECT customerid,
    CASE WHEN count(replayed) = 0 THEN 'only_saved' WHEN count(saved) = 0 THEN 'only_replayed'
        WHEN bool_or(disagree) THEN 'decision' WHEN max(difference) > 0 THEN 'probability'
        WHEN count(replayed) > 1 THEN 'repeated' END AS problem,
    count(replayed) AS replay_rows, max(difference) AS max_difference
FROM {_JOINED_RUNS} GROUP BY customerid HAVING problem IS NOT NULL
"""
