"""DuckDB reference SQL for the intake queries."""

from staycast.queries.common_sql import (
    CUSTOMER_COLUMNS,
    IS_LATEST_RECORD,
    TEXT_INPUTS,
    TEXT_PREDICTORS,
    categories,
    format_per_column,
    features,
    names,
    number,
    with_total,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"][^,]*|),'

_LINE_FIELDS = f"""(
SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN})+') THEN [
        CASE WHEN text NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
            THEN text END
        FOR text IN [CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END
            FOR raw IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)]]
    END AS fields
FROM export_lines)"""

_PARSE_INTEGER = "CASE WHEN regexp_full_match({name}, ' *[+-]?[0-9]+ *') THEN try_cast({name} AS INT) END"

_VALIDATED_LINES = f"""(
SELECT *, {format_per_column("seniorcitizen, tenure", _PARSE_INTEGER + " AS {name}_number")},
    {number("monthlycharges")} AS monthlycharges_number,
    CASE WHEN line_no = 1 THEN NULL
        WHEN line_text = '' THEN 'empty_lines'
        WHEN len(fields) IS DISTINCT FROM 21 THEN 'bad_shape'
        WHEN customerid IS NULL THEN 'missing_id'
        WHEN (seniorcitizen IS NOT NULL AND seniorcitizen_number IS NULL)
            OR (tenure IS NOT NULL AND tenure_number IS NULL)
            OR (monthlycharges IS NOT NULL AND monthlycharges_number IS NULL) THEN 'bad_number'
        ELSE 'accepted' END AS verdict
FROM (SELECT *, {format_per_column(CUSTOMER_COLUMNS, "fields[{position}] AS {name}")} FROM {_LINE_FIELDS}))"""

INGEST_SUBSCRIBER_CSV = f"""
SELECT {CUSTOMER_COLUMNS}
FROM (SELECT * REPLACE ({format_per_column("seniorcitizen, tenure, monthlycharges", "{name}_number AS {name}")})
    FROM {_VALIDATED_LINES} WHERE verdict = 'accepted')
"""

_LINE_STATUSES = "empty_lines, bad_shape, missing_id, bad_number, accepted"

CSV_LOAD_AUDIT = f"""
SELECT file_name, count(verdict) AS data_lines,
    {format_per_column(_LINE_STATUSES, "count(*) FILTER (verdict = '{name}') AS {name}")}
FROM {_VALIDATED_LINES} GROUP BY file_name
"""

INFER_CSV_SCHEMA = f"""
SELECT file_name, column_name, count(text) AS non_null,
    count(text) - count({number("text")}) AS non_numeric,
    CASE WHEN non_numeric > 0 THEN 'string'
        WHEN count(*) = count(*) FILTER (regexp_full_match(text, ' *[+-]?[0-9]+ *')) THEN 'integer'
        ELSE 'double' END AS inferred_type,
    CASE WHEN non_numeric > 0 THEN 'categorical' ELSE 'numeric' END AS feature_role
FROM (SELECT file_name, unnest(fields) AS text, unnest({names(CUSTOMER_COLUMNS)}) AS column_name
    FROM {_LINE_FIELDS} WHERE line_no > 1 AND len(fields) = 21)
GROUP BY file_name, column_name
"""

CLEAN_TOTAL_CHARGES = f"""
SELECT *, (parsed_total IS NULL)::INT AS totalcharges_was_missing,
    coalesce(parsed_total, 0) AS totalcharges
FROM (SELECT customerid, {number("totalcharges")} AS parsed_total FROM subscribers)
"""

BLANK_TOTAL_CUSTOMERS = """
SELECT customerid, tenure, monthlycharges, totalcharges, churn FROM subscribers
WHERE regexp_full_match(totalcharges, '[[:space:]]*') OR tenure = 0
"""

COMPLETE_CASES = f"""
SELECT * FROM {with_total("subscribers")} WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(monthlycharges)
"""

_VALIDATED_COLUMNS = f"{TEXT_PREDICTORS}, seniorcitizen, tenure, churn"

DICTIONARY_VIOLATIONS = f"""
SELECT DISTINCT record_id, variable AS column_name, category AS bad_value
FROM {categories("subscriber_feed", _VALIDATED_COLUMNS, "record_id")}
WHERE NOT CASE
    WHEN variable = 'gender' THEN category IN ('Female', 'Male')
    WHEN variable = 'seniorcitizen' THEN category IN ('0', '1')
    WHEN variable = 'tenure' THEN category NOT LIKE '-%'
    WHEN variable = 'multiplelines' THEN category IN ('Yes', 'No', 'No phone service')
    WHEN variable = 'internetservice' THEN category IN ('DSL', 'Fiber optic', 'No')
    WHEN variable = 'contract' THEN category IN ('Month-to-month', 'One year', 'Two year')
    WHEN variable = 'paymentmethod' THEN category IN ('Electronic check', 'Mailed check',
        'Bank transfer (automatic)', 'Credit card (automatic)')
    WHEN variable IN ('partner', 'dependents', 'phoneservice', 'paperlessbilling', 'churn')
        THEN category IN ('Yes', 'No')
    ELSE category IN ('Yes', 'No', 'No internet service') END
"""

UNSEEN_CATEGORIES = f"""
WITH training AS MATERIALIZED {features("subscribers")},
    incoming AS MATERIALIZED {features("subscriber_feed")}
SELECT variable, category, count(DISTINCT record_id) AS records,
    count(DISTINCT customerid) AS customers,
    count(DISTINCT record_id) / (SELECT count(DISTINCT record_id) FROM incoming) AS share
FROM {categories("incoming", TEXT_INPUTS, "record_id, customerid")}
ANTI JOIN {categories("training", TEXT_INPUTS)} USING (variable, category)
GROUP BY variable, category
"""

MERGE_FEED_INTO_SNAPSHOT = f"""
WITH latest AS (SELECT * FROM subscriber_feed WHERE customerid IS NOT NULL QUALIFY {IS_LATEST_RECORD})
SELECT {CUSTOMER_COLUMNS}, record_id,
    CASE WHEN customerid IN (SELECT customerid FROM subscribers) THEN 'updated' ELSE 'inserted' END
        AS outcome
FROM latest
UNION ALL
SELECT {CUSTOMER_COLUMNS}, NULL, 'kept' FROM subscribers ANTI JOIN latest USING (customerid)
"""
