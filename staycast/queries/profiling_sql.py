"""DuckDB reference SQL for the profiling queries."""

from staycast.queries.common_sql import (
    CUSTOMER_COLUMNS,
    LABEL,
    MEASURES,
    NUMERIC_INPUTS,
    TEXT_INPUTS,
    TEXT_PREDICTORS,
    categories,
    format_per_column,
    features,
    numbers,
    with_null_row,
    with_total,
)

CUSTOMER_PREVIEW = "SELECT * FROM subscribers ORDER BY customerid LIMIT 5"

_COLUMN_PROFILE = """
SELECT '{name}' AS column_name, {position} AS ordinal,
    CASE typeof(any_value({name})) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE 'double' END AS data_type,
    count(*) AS row_count, count({name}) AS present, count(*) - count({name}) AS missing
FROM cleaned"""

TABLE_PROFILE = f"""
WITH cleaned AS (
    SELECT * REPLACE (if(isnan(monthlycharges), NULL, monthlycharges) AS monthlycharges)
    FROM subscribers)
{format_per_column(CUSTOMER_COLUMNS, _COLUMN_PROFILE, " UNION ALL ")}
"""

_INPUT_ROLE = """
SELECT '{name}' AS input_name,
    if(typeof(any_value({name})) = 'VARCHAR', 'categorical', 'numeric') AS feature_role,
    count(*) - count({name}) AS missing
FROM inputs"""

FEATURE_ROLES = f"""
WITH inputs AS MATERIALIZED {features("subscribers")}
{format_per_column(f"{NUMERIC_INPUTS}, {TEXT_INPUTS}", _INPUT_ROLE, " UNION ALL ")}
"""

QUALITY_SUMMARY = f"""
UNPIVOT (
    SELECT count(*) AS "rows", (SELECT count(*) FROM (DESCRIBE subscribers)) AS "columns",
        count(*) FILTER (totalcharges IS NULL) AS totalcharges_missing,
        count(*) FILTER (tenure = 0) AS tenure_zero,
        count(*) FILTER (totalcharges IS NULL AND tenure = 0) AS missing_at_tenure_zero,
        count(*) FILTER (churn = 'Yes') AS churn_positive
    FROM {with_total("subscribers")})
ON COLUMNS(*) INTO NAME indicator VALUE n
"""

DESCRIBE_NUMERIC = f"""
SELECT variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS maximum
FROM {numbers(with_total(with_null_row("subscribers")), f"seniorcitizen, {MEASURES}")}
GROUP BY variable
"""

_VALUE_COUNT_COLUMNS = f"{TEXT_PREDICTORS}, seniorcitizen, tenure, totalcharges, churn"

VALUE_COUNTS = f"""
SELECT *, n / (SELECT count(*) FROM subscribers) AS share_of_rows,
    n / sum(n) OVER (PARTITION BY variable) AS share_of_present
FROM (SELECT variable, category, count(*) AS n
    FROM {categories("subscribers", _VALUE_COUNT_COLUMNS)}
    GROUP BY ALL)
"""

_DUPLICATE_COUNTS = """count(*) AS distinct_count, coalesce(sum(n), 0)::BIGINT AS row_count,
    row_count - distinct_count AS duplicate_count, coalesce(max(n), 0) AS largest_group"""

DUPLICATE_ROWS = f"""
WITH feed AS (
    SELECT * REPLACE (if(isnan(monthlycharges), NULL, monthlycharges) AS monthlycharges)
    FROM subscriber_feed)
SELECT compared_on, row_count, distinct_count, duplicate_count, largest_group FROM (
    SELECT 'all_columns' AS compared_on, {_DUPLICATE_COUNTS}
    FROM (SELECT *, count(*) AS n FROM feed GROUP BY ALL)
    UNION ALL SELECT 'customer_columns', {_DUPLICATE_COUNTS}
    FROM (SELECT count(*) AS n FROM feed GROUP BY {CUSTOMER_COLUMNS})
    UNION ALL SELECT 'customerid', {_DUPLICATE_COUNTS}
    FROM (SELECT count(*) AS n FROM feed GROUP BY customerid))
"""

CLASS_BALANCE = f"""
WITH sides AS (
    SELECT 'train' AS split, count(*) AS total, count(*) FILTER ({LABEL} = 1) AS positives
    FROM subscribers
    UNION ALL SELECT 'test', count(*), count(*) FILTER ({LABEL} = 1) FROM holdout_subscribers)
SELECT split, y_true, n, n / nullif(total, 0) AS share, total / nullif(2 * n, 0) AS balanced_weight,
    (total - positives) / nullif(positives, 0) AS negatives_per_positive
FROM (SELECT *, unnest([0, 1]) AS y_true, unnest([total - positives, positives]) AS n FROM sides)
"""
