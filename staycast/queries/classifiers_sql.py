"""DuckDB reference SQL for the classifiers with a closed-form solution."""

from staycast.queries.common_sql import LABEL
from staycast.queries.preparation_sql import SCALED_FEATURE_VALUES

MAJORITY_BASELINE = f"""
SELECT customerid, {LABEL} AS y_true,
    (SELECT (2 * count(*) FILTER (churn = 'Yes') > count(*))::DOUBLE FROM subscribers)
        AS churn_probability
FROM holdout_subscribers
"""

GAUSSIAN_NB = f"""
WITH slot_values AS MATERIALIZED ({SCALED_FEATURE_VALUES}),
seen AS (SELECT * FROM slot_values WHERE split = 'train'),
normals AS (
    SELECT slot, 2 * y_true - 1 AS side, avg(x) AS mean,
        var_pop(x) + 1e-8 * (SELECT max(v) FROM (SELECT var_pop(x) AS v FROM seen GROUP BY slot))
            AS variance
    FROM seen GROUP BY slot, y_true)
SELECT *, if(1 / (1 + exp(-log_odds)) < 1e-300, 0, 1 / (1 + exp(-log_odds))) AS churn_probability
FROM (SELECT customerid, y_true,
        (SELECT ln(avg({LABEL}) / avg(1 - {LABEL})) FROM subscribers)
            - sum(side * (ln(variance) + (x - mean) ** 2 / variance)) / 2 AS log_odds
    FROM slot_values JOIN normals USING (slot) WHERE split = 'test' GROUP BY customerid, y_true)
"""
