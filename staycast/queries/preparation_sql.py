"""DuckDB reference SQL for the preparation queries."""

from staycast.queries.common_sql import (
    LABEL,
    NUMERIC_INPUTS,
    TEXT_INPUTS,
    categories,
    format_per_column,
    features,
    names,
    numbers,
)

BUILD_FEATURES = f"SELECT * FROM {features('subscribers')}"

BALANCED_ROW_WEIGHTS = f"""
SELECT *, count(*) OVER () / (2 * count(*) OVER (PARTITION BY y_true)) AS balanced_weight
FROM (SELECT customerid, {LABEL} AS y_true FROM subscribers)
"""

FIT_PREPROCESSOR = f"""
WITH training AS MATERIALIZED {features("subscribers")},
learned AS (
    SELECT variable, any_value(fill) AS fill_number, avg(coalesce(x, fill)) AS center,
        if(min(x) = max(x), 1, stddev_pop(coalesce(x, fill))) AS spread
    FROM (SELECT *, median(x) OVER (PARTITION BY variable) AS fill
        FROM {numbers("training", NUMERIC_INPUTS)})
    GROUP BY variable HAVING count(x) > 0
    UNION ALL BY NAME
    SELECT variable, category,
        row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, category) = 1 AS is_mode
    FROM {categories("training", TEXT_INPUTS)} GROUP BY variable, category)
SELECT row_number() OVER (ORDER BY
        list_position({names(NUMERIC_INPUTS) + names(TEXT_INPUTS)}, variable), category)::INT - 1
        AS slot,
    concat_ws('_', variable, category) AS feature,
    if(category IS NULL, 'numeric__', 'categorical__') || feature AS raw_feature,
    variable AS input_name, category, fill_number, center, spread, is_mode
FROM learned
"""

_IMPUTED_NUMBER = """if(isfinite({name}::DOUBLE), {name}::DOUBLE,
    (SELECT fill_number FROM fitted WHERE input_name = '{name}')) AS {name}"""
_IMPUTED_TEXT = """coalesce({name},
    (SELECT category FROM fitted WHERE input_name = '{name}' AND is_mode)) AS {name}"""

_IMPUTED = f"""
fitted AS MATERIALIZED ({FIT_PREPROCESSOR}),
imputed AS MATERIALIZED (
    SELECT * REPLACE ({format_per_column(NUMERIC_INPUTS, _IMPUTED_NUMBER)}, {format_per_column(TEXT_INPUTS, _IMPUTED_TEXT)})
    FROM (SELECT *, 'train' AS split FROM {features("subscribers")}
        UNION ALL SELECT *, 'test' FROM {features("holdout_subscribers")}))"""

IMPUTE_MISSING = f"""
WITH {_IMPUTED} SELECT * EXCLUDE (y_true, split) FROM imputed WHERE split = 'test'
"""

_ROW_COLUMNS = "split, customerid, y_true"

# Preprocessed train and holdout features, with one row per customer and feature vector slot.
SCALED_FEATURE_VALUES = f"""
WITH {_IMPUTED}
SELECT {_ROW_COLUMNS}, slot, (x - center) / spread AS x
FROM {numbers("imputed", NUMERIC_INPUTS, _ROW_COLUMNS)} JOIN fitted ON variable = input_name
UNION ALL
SELECT {_ROW_COLUMNS}, slot, (own.category = fitted.category)::DOUBLE
FROM {categories("imputed", TEXT_INPUTS, _ROW_COLUMNS)} own JOIN fitted ON variable = input_name
"""

DESIGN_MATRIX = f"""
SELECT customerid, y_true, list(x ORDER BY slot) AS features
FROM ({SCALED_FEATURE_VALUES}) WHERE split = 'test' GROUP BY ALL
"""
