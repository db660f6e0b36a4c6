"""Helpers for building the DuckDB reference SQL. They share no code with the Spark queries."""

CUSTOMER_COLUMNS = """customerid, gender, seniorcitizen, partner, dependents, tenure, phoneservice,
    multiplelines, internetservice, onlinesecurity, onlinebackup, deviceprotection, techsupport,
    streamingtv, streamingmovies, contract, paperlessbilling, paymentmethod, monthlycharges,
    totalcharges, churn"""
TEXT_PREDICTORS = """gender, partner, dependents, phoneservice, multiplelines, internetservice,
    onlinesecurity, onlinebackup, deviceprotection, techsupport, streamingtv, streamingmovies,
    contract, paperlessbilling, paymentmethod"""
TEXT_INPUTS = f"{TEXT_PREDICTORS}, tenure_group"
NUMERIC_INPUTS = """seniorcitizen, tenure, monthlycharges, totalcharges, totalcharges_was_missing,
    avg_charge_per_tenure, charges_gap, tenure_is_zero, is_month_to_month, has_fiber_optic,
    is_electronic_check, paperless_billing_flag, digital_payment_risk, support_services_count,
    streaming_services_count, phone_or_addon_services_count, has_internet_service,
    total_services_count, has_support_services"""
SEGMENTS = "contract, internetservice, paymentmethod, onlinesecurity, techsupport, paperlessbilling"
MEASURES = "tenure, monthlycharges, totalcharges"

LABEL = "(churn IS NOT DISTINCT FROM 'Yes')::INT"
IS_SCORED = "NOT isnan(churn_probability)"
IS_LATEST_RECORD = """row_number() OVER (
    PARTITION BY customerid ORDER BY extracted_at DESC NULLS LAST, record_id DESC) = 1"""


def names(columns: str) -> list[str]:
    """Split a comma-separated string into column names."""
    return [name.strip() for name in columns.split(",")]


def format_per_column(columns: str, template: str, separator: str = ", ") -> str:
    """Format ``template`` with each column's ``name`` and 1-based ``position``, then join."""
    indexed_columns = enumerate(names(columns), start=1)
    return separator.join(
        template.format(name=name, position=position)
        for position, name in indexed_columns
    )


def number(expr: str) -> str:
    """Build SQL that parses a string expression as a double, or null if it is not numeric."""
    trimmed = f"regexp_replace({expr}, '^[\\s\\v]+|[\\s\\v]+$', '', 'g')"
    pattern = "(?i)[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {trimmed}::DOUBLE END"


def with_total(table: str) -> str:
    """Build SQL that parses a customer table's ``totalcharges`` as a double."""
    return f"(SELECT * REPLACE ({number('totalcharges')} AS totalcharges) FROM {table})"


def with_null_row(table: str) -> str:
    """Build SQL that appends a placeholder row so that groups exist even for an empty table."""
    return f"(FROM {table} UNION ALL BY NAME SELECT '' AS customerid)"


def categories(table: str, columns: str, keep: str = "") -> str:
    """Build SQL that unpivots non-null values to ``variable`` and ``category``, plus ``keep``."""
    select_template = f"""SELECT '{{name}}' AS variable, {{name}}::VARCHAR AS category, {keep}
        FROM {table} WHERE {{name}} IS NOT NULL"""
    return f"({format_per_column(columns, select_template, ' UNION ALL ')})"


def numbers(table: str, columns: str, keep: str = "") -> str:
    """Build SQL that unpivots to ``variable`` and ``x`` (null unless finite), plus ``keep``."""
    select_template = f"""SELECT '{{name}}' AS variable,
        CASE WHEN isfinite({{name}}::DOUBLE) THEN {{name}}::DOUBLE END AS x, {keep} FROM {table}"""
    return f"({format_per_column(columns, select_template, ' UNION ALL ')})"


def features(table: str) -> str:
    """Build SQL that derives the model inputs and replaces ``churn`` with ``y_true``."""
    is_yes_template = "({name} IS NOT DISTINCT FROM 'Yes')::INT"
    return f"""(
    SELECT * EXCLUDE (churn, parsed) REPLACE (coalesce(parsed, 0) AS totalcharges),
        (parsed IS NULL)::INT AS totalcharges_was_missing,
        CASE WHEN isfinite(parsed / tenure) THEN parsed / tenure ELSE 0 END
            AS avg_charge_per_tenure,
        monthlycharges - avg_charge_per_tenure AS charges_gap,
        (tenure IS NOT DISTINCT FROM 0)::INT AS tenure_is_zero,
        CASE WHEN tenure > 48 THEN '49+' WHEN tenure > 24 THEN '25-48' WHEN tenure > 12
            THEN '13-24' WHEN tenure > 6 THEN '7-12' WHEN tenure >= 0 THEN '0-6' END
            AS tenure_group,
        (contract IS NOT DISTINCT FROM 'Month-to-month')::INT AS is_month_to_month,
        (internetservice IS NOT DISTINCT FROM 'Fiber optic')::INT AS has_fiber_optic,
        (paymentmethod IS NOT DISTINCT FROM 'Electronic check')::INT AS is_electronic_check,
        (paperlessbilling IS NOT DISTINCT FROM 'Yes')::INT AS paperless_billing_flag,
        is_electronic_check * paperless_billing_flag AS digital_payment_risk,
        {format_per_column("onlinesecurity, onlinebackup, deviceprotection, techsupport", is_yes_template, " + ")}
            AS support_services_count,
        {format_per_column("streamingtv, streamingmovies", is_yes_template, " + ")} AS streaming_services_count,
        support_services_count + streaming_services_count
            + {format_per_column("phoneservice, multiplelines", is_yes_template, " + ")} AS phone_or_addon_services_count,
        (internetservice IS DISTINCT FROM 'No')::INT AS has_internet_service,
        phone_or_addon_services_count + has_internet_service AS total_services_count,
        (support_services_count > 0)::INT AS has_support_services,
        {LABEL} AS y_true
    FROM (SELECT * REPLACE (if(isnan(monthlycharges), NULL, monthlycharges) AS monthlycharges),
            {number("totalcharges")} AS parsed
        FROM {table}))"""


def encoded(table: str, keys: str = "customerid") -> str:
    """Build SQL that applies the saved preprocessing, in long format: ``keys``, ``feature``, ``x``."""
    return f"""(
    WITH inputs AS MATERIALIZED {features(table)}
    SELECT {keys}, feature, coalesce((x - center) / spread, when_missing) AS x
    FROM {numbers("inputs", NUMERIC_INPUTS, keys)} JOIN model_features ON variable = input_name
    UNION ALL
    SELECT {keys}, feature, coalesce((text = category)::DOUBLE, when_missing)
    FROM (SELECT {keys}, {TEXT_INPUTS} FROM inputs)
        UNPIVOT INCLUDE NULLS (text FOR variable IN ({TEXT_INPUTS}))
    JOIN model_features ON variable = input_name)"""


def tree_leaves(table: str, keys: str = "customerid") -> str:
    """Build SQL for the zero-based ``leaf`` index per ``keys`` and saved tree."""
    return f"""(
    SELECT {keys}, tree_id, sum((x > border)::INT << (depth - level))::INT AS leaf
    FROM {encoded(table, keys)}
    JOIN (SELECT tree_id, unnest(level_features) AS feature, unnest(level_borders) AS border,
            generate_subscripts(level_features, 1) AS level, len(level_features) AS depth
        FROM model_trees) USING (feature)
    GROUP BY ALL)"""


def with_prediction(log_odds_sql: str, model_name: str) -> str:
    """Build SQL that adds the intercept to log-odds, then probability, threshold and prediction."""
    return f"""(
    SELECT s.* REPLACE (s.log_odds + intercept AS log_odds), model_name,
        1 / (1 + exp(-(s.log_odds + intercept))) AS churn_probability,
        (metadata_json ->> 'decision_threshold')::DOUBLE AS decision_threshold,
        (churn_probability >= decision_threshold)::INT AS churn_prediction
    FROM ({log_odds_sql}) s JOIN model_metadata ON model_name = '{model_name}')"""


def boosted_scores(table: str, keys: str = "customerid") -> str:
    """Build SQL for the saved boosted model's score and prediction per ``keys``."""
    log_odds_sql = f"""SELECT {keys}, sum(leaf_values[leaf + 1] ORDER BY tree_id) AS log_odds
        FROM {tree_leaves(table, keys)} JOIN model_trees USING (tree_id) GROUP BY ALL"""
    return with_prediction(log_odds_sql, "boosted")


def ratio(numerator: str, denominator: str) -> str:
    """Build SQL for a safe division that returns 0 when the denominator is zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def decision_metrics_sql(
    table: str,
    keys: str,
    prediction_expr: str = "churn_probability >= decision_threshold",
) -> str:
    """Build SQL for confusion matrix counts and decision metrics per ``keys``."""
    return f"""(
    SELECT {keys}, count(*) - count(flag) AS unscored, count(flag) AS n,
        count(*) FILTER (flag AND y_true = 1) AS tp, count(*) FILTER (flag AND y_true <> 1) AS fp,
        count(*) FILTER (NOT flag AND y_true = 1) AS fn,
        count(*) FILTER (NOT flag AND y_true <> 1) AS tn,
        {ratio("tp + tn", "n")} AS accuracy, {ratio("tp", "tp + fp")} AS "precision",
        {ratio("tp", "tp + fn")} AS recall, {ratio("2 * tp", "2 * tp + fn + fp")} AS f1,
        {ratio("5 * tp", "5 * tp + 4 * fn + fp")} AS f2,
        {ratio("tp + fp", "n")} AS predicted_positive_rate
    FROM (SELECT *, CASE WHEN {IS_SCORED} THEN {prediction_expr} END AS flag FROM {table})
    GROUP BY {keys})"""


def cumulative_score_counts(table: str, keys: str) -> str:
    """Build SQL for class counts per ``keys``: at each score, at or above it, and in total."""
    return f"""(
    SELECT *, sum(pos) OVER down AS tp, sum(neg) OVER down AS fp,
        sum(pos) OVER whole AS all_pos, sum(neg) OVER whole AS all_neg
    FROM (SELECT {keys}, churn_probability AS score, count(*) FILTER (y_true = 1) AS pos,
            count(*) FILTER (y_true <> 1) AS neg
        FROM {table} WHERE {IS_SCORED} GROUP BY ALL)
    WINDOW whole AS (PARTITION BY {keys}), down AS (PARTITION BY {keys} ORDER BY score DESC))"""


def ranking_metrics_sql(table: str, keys: str) -> str:
    """Build SQL for average precision and ROC-AUC per ``keys``."""
    return f"""(
    SELECT {keys}, sum(pos + neg)::BIGINT AS n, sum(pos)::BIGINT AS positives,
        {ratio("sum(pos * tp / (tp + fp))", "sum(pos)")} AS pr_auc,
        sum(pos * (all_neg - fp + neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS roc_auc
    FROM {cumulative_score_counts(table, keys)} GROUP BY ALL)"""


def all_metrics_sql(
    table: str,
    keys: str,
    prediction_expr: str = "churn_probability >= decision_threshold",
) -> str:
    """Build SQL that joins :func:`decision_metrics_sql` and :func:`ranking_metrics_sql`."""
    return f"""(
    WITH measured AS MATERIALIZED (SELECT * FROM {table})
    SELECT * FROM {decision_metrics_sql("measured", keys, prediction_expr)}
    JOIN {ranking_metrics_sql("measured", keys)} USING ({keys}, n))"""
