"""DuckDB reference SQL for the exploration queries."""

from staycast.queries.common_sql import (
    LABEL,
    MEASURES,
    NUMERIC_INPUTS,
    SEGMENTS,
    TEXT_PREDICTORS,
    categories,
    format_per_column,
    features,
    names,
    numbers,
    with_null_row,
    with_total,
)

_PREDICTORS = f"{TEXT_PREDICTORS}, seniorcitizen"
_PLAN_VARIABLES = "contract, internetservice, paymentmethod, paperlessbilling, seniorcitizen, techsupport"
_YES_NO_COLUMNS = "partner, dependents, phoneservice, paperlessbilling, churn"
_ONE_HOT_COLUMNS = ", ".join(
    name for name in names(TEXT_PREDICTORS) if name not in names(_YES_NO_COLUMNS)
)
_BINARY = format_per_column(
    _YES_NO_COLUMNS, "CASE {name} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS {name}"
)
_MEASURE_VALUES = f"""(
SELECT * FROM {numbers(with_total("subscribers"), MEASURES, "churn")} WHERE x IS NOT NULL)"""

SEGMENT_RATES = f"""
SELECT *, churn_rate >= overall_rate AS at_or_above_overall FROM (
    SELECT variable, category, variable || ': ' || category AS label, count(*) AS customers,
        sum({LABEL})::BIGINT AS churners, churners / customers AS churn_rate,
        (SELECT sum({LABEL}) / count(*) FROM subscribers) AS overall_rate
    FROM {categories("subscribers", SEGMENTS, "churn")} GROUP BY variable, category)
"""

CHURN_BY_TENURE_GROUP = f"""
SELECT tenure_group, ordinal, count(y_true) AS customers,
    count(*) FILTER (y_true = 1) AS churners, avg(y_true) AS churn_rate
FROM (VALUES ('0-6', 1), ('7-12', 2), ('13-24', 3), ('25-48', 4), ('49+', 5))
    bands(tenure_group, ordinal)
LEFT JOIN {features("subscribers")} USING (tenure_group) GROUP BY ALL
"""

TENURE_TREND = f"""
SELECT tenure, customers, churn_rate, intercept + slope * tenure AS fitted_rate,
    slope, intercept, r, r * r AS r2
FROM (
    SELECT *, nullif(regr_slope(churn_rate, tenure) OVER (), 'NaN'::DOUBLE) AS slope,
        nullif(regr_intercept(churn_rate, tenure) OVER (), 'NaN'::DOUBLE) AS intercept,
        nullif(corr(churn_rate, tenure) OVER (), 'NaN'::DOUBLE) AS r
    FROM (SELECT tenure, count(*) AS customers, avg({LABEL}) AS churn_rate
        FROM subscribers WHERE tenure IS NOT NULL GROUP BY tenure))
"""

CHURN_CROSSTAB = f"""
WITH cells AS (
    SELECT variable, category, churn, count(*) AS n
    FROM {categories("subscribers", _PREDICTORS, "churn")} WHERE churn IS NOT NULL GROUP BY ALL)
SELECT variable, category, churn, coalesce(n, 0) AS n, coalesce(n, 0) / across AS share,
    across * down / total AS expected
FROM (SELECT variable, category, sum(n) AS across FROM cells GROUP BY ALL)
JOIN (SELECT variable, churn, sum(n) AS down FROM cells GROUP BY ALL) USING (variable)
JOIN (SELECT variable, sum(n) AS total FROM cells GROUP BY ALL) USING (variable)
LEFT JOIN cells USING (variable, category, churn)
"""

CHURN_CROSSTAB_WIDE = f"""
SELECT variable, category, count(*) FILTER (churn = 'No') AS stayers,
    count(*) FILTER (churn = 'Yes') AS churners
FROM {categories("subscribers", _PREDICTORS, "churn")} WHERE churn IN ('No', 'Yes') GROUP BY ALL
"""

MOSAIC_SHARES = f"""
WITH short(variable, category, name) AS (VALUES
    ('paymentmethod', 'Electronic check', 'E-check'),
    ('paymentmethod', 'Mailed check', 'Mail check'),
    ('paymentmethod', 'Bank transfer (automatic)', 'Bank transfer'),
    ('paymentmethod', 'Credit card (automatic)', 'Credit card'),
    ('internetservice', 'Fiber optic', 'Fiber'),
    ('internetservice', 'No', 'No internet'),
    ('techsupport', 'No internet service', 'No internet'))
SELECT *, width * height AS area FROM (
    SELECT *, sum(n) OVER tile / sum(n) OVER (PARTITION BY variable) AS width,
        n / sum(n) OVER tile AS height
    FROM (SELECT variable, coalesce(name, category) AS category, churn, count(*) AS n
        FROM {categories("subscribers", _PLAN_VARIABLES, "churn")} LEFT JOIN short USING (variable, category)
        WHERE churn IS NOT NULL GROUP BY ALL)
    WINDOW tile AS (PARTITION BY variable, category))
"""


def _chi_square_tail(statistic: str, dof: str) -> str:
    """Build SQL for the chi-square p-value, using Simpson's rule on the square-root scale."""
    root = f"(sqrt({statistic}) + i / 1000)"
    density = (
        f"exp(({dof} - 1) * ln({root}) - {root} ** 2 / 2 - ({dof} / 2 - 1) * ln(2)"
    )
    num_steps = f"2000 * (6 + ceil(sqrt({dof}))::INT)"
    integral = f"""list_sum([CASE WHEN i = 0 THEN 1 ELSE 2 + 2 * (i % 2) END
        * {density} - lgamma({dof} / 2)) FOR i IN range({num_steps})]) / 3000"""
    return f"""CASE WHEN {statistic} = 0 THEN 1 WHEN {integral} < 1e-300 THEN 0
        ELSE least({integral}, 1) END"""


CHI_SQUARE_TESTS = f"""
SELECT *, p_value < 0.05 AS significant FROM (
    SELECT *, {_chi_square_tail("statistic", "dof")} AS p_value FROM (
        SELECT variable, total::BIGINT AS n, if(dof = 1, corrected, plain) AS statistic, dof
        FROM (SELECT variable, sum(n) AS total, sum((n - expected) ** 2 / expected) AS plain,
                sum(greatest(abs(n - expected) - 0.5, 0) ** 2 / expected) AS corrected,
                (count(DISTINCT category) - 1) * (count(DISTINCT churn) - 1) AS dof
            FROM ({CHURN_CROSSTAB}) GROUP BY variable)
        WHERE dof > 0))
"""

SIGNIFICANT_VARIABLES = f"""
SELECT * EXCLUDE (significant) FROM ({CHI_SQUARE_TESTS}) WHERE significant
"""

PAIRWISE_CATEGORY_TESTS = f"""
WITH rates AS (
    SELECT variable, category, avg({LABEL}) AS rate
    FROM {categories("subscribers", _PREDICTORS, "churn")}
    WHERE variable IN (SELECT variable FROM ({CHI_SQUARE_TESTS}) WHERE significant) GROUP BY ALL),
pair_cells AS (
    SELECT a.variable, a.category AS category_a, b.category AS category_b, a.rate AS rate_a,
        b.rate AS rate_b, n,
        sum(n) OVER (PARTITION BY a.variable, a.category, b.category, c.category)
            * sum(n) OVER (PARTITION BY a.variable, a.category, b.category, churn)
            / sum(n) OVER (PARTITION BY a.variable, a.category, b.category) AS mean
    FROM rates a JOIN rates b ON a.variable = b.variable AND a.category < b.category
    JOIN ({CHURN_CROSSTAB}) c ON c.variable = a.variable AND c.category IN (a.category, b.category))
SELECT variable, category_a, category_b, {_chi_square_tail("statistic", "1")} AS p_value,
    rate_a, rate_b, rate_a - rate_b AS difference
FROM (SELECT * EXCLUDE (n, mean), sum(greatest(abs(n - mean) - 0.5, 0) ** 2 / mean) AS statistic
    FROM pair_cells WHERE mean > 0 GROUP BY ALL HAVING count(*) = 4)
"""


def _histograms(group_keys: str, condition: str) -> str:
    return f"""
    WITH measured AS (SELECT * FROM {_MEASURE_VALUES} WHERE {condition}),
    bins AS (
        SELECT {group_keys}, bin::INT AS bin, low + bin * ((high - low) / 30) AS lower_edge,
            if(bin = 29, high, low + (bin + 1) * ((high - low) / 30)) AS upper_edge
        FROM (SELECT {group_keys}, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
                max(x) + if(min(x) = max(x), 0.5, 0) AS high, unnest(range(30)) AS bin
            FROM measured GROUP BY {group_keys}))
    SELECT bins.*, count(*) FILTER (x >= lower_edge AND (x < upper_edge OR bin = 29)) AS n
    FROM bins JOIN measured USING ({group_keys}) GROUP BY ALL
    """


NUMERIC_HISTOGRAMS = _histograms("variable", "true")

HISTOGRAMS_BY_CHURN = _histograms("variable, churn", "churn IN ('Yes', 'No')")

CHARGE_DENSITY_BY_CHURN = """
WITH charges AS (
    SELECT churn, monthlycharges AS x FROM subscribers WHERE isfinite(monthlycharges)),
grid AS (
    SELECT churn, point::INT AS point, h AS bandwidth,
        low - 2 * h + point * (high - low + 4 * h) / 99 AS charge
    FROM (SELECT churn, stddev_samp(x) * count(*) ** -0.2 AS h, min(x) AS low, max(x) AS high,
            unnest(range(100)) AS point
        FROM charges GROUP BY churn HAVING count(DISTINCT x) > 1))
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM (
    SELECT grid.*,
        avg(exp(-(((charge - x) / bandwidth) ** 2) / 2) / bandwidth) / sqrt(2 * pi()) AS density
    FROM grid JOIN charges USING (churn) GROUP BY ALL)
"""

BOX_STATS_BY_CHURN = f"""
WITH boxes AS (
    SELECT variable, churn, count(*) AS n, quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM {_MEASURE_VALUES} GROUP BY ALL)
SELECT boxes.*, min(least(x, q1)) FILTER (x >= q1 - 1.5 * (q3 - q1) - 1e-9) AS lower_whisker,
    max(greatest(x, q3)) FILTER (x <= q3 + 1.5 * (q3 - q1) + 1e-9) AS upper_whisker
FROM boxes JOIN {_MEASURE_VALUES} USING (variable, churn) GROUP BY ALL
"""

# With two or three variables, the inverse of the correlation matrix has a closed form. Excluding
# totalcharges is equivalent to setting its correlations and its standardised mean to 0.
VARIANCE_INFLATION = f"""
WITH finite AS (
    SELECT tenure AS a, monthlycharges AS b, totalcharges AS c FROM {with_total("subscribers")}
    WHERE tenure IS NOT NULL AND isfinite(monthlycharges)),
moments AS (
    SELECT 'with_total' AS variable_set, count(*) AS n, corr(a, b) AS ab, corr(a, c) AS ac,
        corr(b, c) AS bc, {format_per_column("a, b, c", "avg({name}) / stddev_pop({name}) AS m{name}")}
    FROM finite WHERE isfinite(c)
    UNION ALL
    SELECT 'without_total', count(*), corr(a, b), 0, 0,
        {format_per_column("a, b", "avg({name}) / stddev_pop({name})")}, 0
    FROM finite)
SELECT variable_set, variable, n, vif FROM (
    SELECT *, 1 + 2 * ab * ac * bc - ab * ab - ac * ac - bc * bc AS determinant,
        (1 - bc * bc) / determinant AS tenure, (1 - ac * ac) / determinant AS monthlycharges,
        (1 - ab * ab) / determinant AS totalcharges,
        1 + ma * ma * tenure + mb * mb * monthlycharges + mc * mc * totalcharges
            + 2 * (ma * mb * (ac * bc - ab) + ma * mc * (ab * bc - ac) + mb * mc * (ab * ac - bc))
            / determinant AS intercept
    FROM moments)
UNPIVOT INCLUDE NULLS (vif FOR variable IN (tenure, monthlycharges, totalcharges, intercept))
WHERE (variable_set, variable) <> ('without_total', 'totalcharges')
"""


def _correlations(table: str, columns: str) -> str:
    return f"""
    WITH wide AS MATERIALIZED {with_null_row(table)},
        long AS {numbers("wide", columns, "customerid")}
    SELECT a.variable AS column_a, b.variable AS column_b, count(a.x + b.x) AS n,
        nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS r
    FROM long a JOIN long b USING (customerid) GROUP BY ALL
    """


BINARY_CORRELATIONS = _correlations(
    f"(SELECT customerid, {_BINARY} FROM subscribers)", _YES_NO_COLUMNS
)

FEATURE_CORRELATIONS = f"""
SELECT * FROM ({_correlations(features("subscribers"), f"{NUMERIC_INPUTS}, y_true")})
WHERE column_a < column_b
"""

_INDICATOR = """CASE WHEN {name} IS DISTINCT FROM min({name}) OVER ()
    THEN '{name}_' || coalesce({name}, 'nan') END"""

EXPLORE_AND_ENCODE = f"""
SELECT customerid, seniorcitizen, partner, dependents, tenure, phoneservice, paperlessbilling,
    if(isnan(monthlycharges), NULL, monthlycharges) AS monthlycharges, churn,
    list_sort([name FOR name IN candidates IF name IS NOT NULL]) AS indicators
FROM (SELECT * REPLACE ({_BINARY}), [{format_per_column(_ONE_HOT_COLUMNS, _INDICATOR)}] AS candidates
    FROM subscribers WHERE tenure IS DISTINCT FROM 0)
"""

EXPLORATION_REPORT = f"""
SELECT 'share' AS section, 'churn' AS variable, churn AS item,
    count(*) / sum(count(*)) OVER () AS figure
FROM subscribers WHERE churn IS NOT NULL GROUP BY churn
UNION ALL SELECT 'count', variable, category, count(*)
FROM {categories("subscribers", "gender, seniorcitizen, partner, dependents")} GROUP BY ALL
UNION ALL SELECT 'churn_share', variable, category, avg({LABEL})
FROM {categories("subscribers", _PLAN_VARIABLES, "churn")} WHERE churn IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'trend', 'tenure', unnest(['slope', 'intercept', 'r2']),
    unnest([max(slope), max(intercept), max(r2)])
FROM ({TENURE_TREND})
UNION ALL SELECT 'correlation', column_a, column_b, r
FROM ({BINARY_CORRELATIONS}) WHERE column_a <> 'churn' AND column_b = 'churn'
"""
