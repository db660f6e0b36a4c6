"""DuckDB reference SQL for the scoring queries."""

from staycast.queries.common_sql import (
    LABEL,
    IS_SCORED,
    all_metrics_sql,
    boosted_scores,
    with_prediction,
    encoded,
)

_LINEAR_LOG_ODDS = f"""
SELECT customerid, sum(coefficient * x ORDER BY slot) AS log_odds
FROM {encoded("holdout_subscribers")} JOIN model_features USING (feature) GROUP BY ALL"""

_COMBINED_MODEL_SCORES = f"""(
SELECT * FROM {boosted_scores("holdout_subscribers")}
UNION ALL SELECT * FROM {with_prediction(_LINEAR_LOG_ODDS, "linear")})"""

SCORE_CUSTOMERS = f"""
SELECT customerid, model_name, log_odds, churn_probability, churn_prediction FROM {_COMBINED_MODEL_SCORES}
"""

COMPARE_SAVED_MODELS = f"""
WITH scores AS MATERIALIZED (
    SELECT s.*, {LABEL} AS y_true, sum(churn_prediction) OVER (PARTITION BY customerid) AS flags
    FROM {_COMBINED_MODEL_SCORES} s JOIN holdout_subscribers USING (customerid))
SELECT model_name, decision_threshold, n, pr_auc, roc_auc, accuracy, "precision", recall, f1, f2,
    predicted_positive_rate, flagged_alone
FROM {all_metrics_sql("scores", "model_name, decision_threshold")}
JOIN (SELECT model_name, count(*) FILTER (churn_prediction = 1 AND flags = 1) AS flagged_alone
    FROM scores GROUP BY ALL) USING (model_name)
"""

RETENTION_RANKING = f"""
SELECT customerid, row_number() OVER (ORDER BY churn_probability DESC, customerid) AS priority,
    churn_probability, churn_prediction
FROM {boosted_scores(f"(SELECT * FROM subscribers WHERE {LABEL} = 0)")}
"""

TOP_RISK_CUSTOMERS = f"""
SELECT contract, internetservice, row_number() OVER (PARTITION BY contract, internetservice
        ORDER BY churn_probability DESC, customerid)::INT AS place,
    customerid, churn_probability
FROM subscribers JOIN saved_scores USING (customerid)
WHERE {LABEL} = 0 AND contract IS NOT NULL AND internetservice IS NOT NULL AND {IS_SCORED}
QUALIFY place <= 20
"""
