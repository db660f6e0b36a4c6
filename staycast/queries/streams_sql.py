"""DuckDB reference SQL for the final output tables of the streaming jobs."""

from staycast.queries.common_sql import (
    LABEL,
    IS_LATEST_RECORD,
    SEGMENTS,
    boosted_scores,
    categories,
    with_total,
)

_RECORDS_WITH_CUSTOMER_ID = (
    "SELECT DISTINCT * FROM subscriber_feed WHERE customerid IS NOT NULL"
)

STREAM_SCORES = f"""
SELECT record_id, customerid, churn_probability, decision_threshold, churn_prediction
FROM {boosted_scores(f"({_RECORDS_WITH_CUSTOMER_ID})", "record_id, customerid")}
"""

STREAM_LATEST_RISK = f"""
SELECT customerid, record_id, churn_probability, churn_prediction
FROM {boosted_scores(f"({_RECORDS_WITH_CUSTOMER_ID} QUALIFY {IS_LATEST_RECORD})", "record_id, customerid")}
"""

STREAM_SEGMENT_RATES = f"""
WITH latest AS MATERIALIZED ({_RECORDS_WITH_CUSTOMER_ID} AND churn IS NOT NULL QUALIFY {IS_LATEST_RECORD})
SELECT variable, category, count(*) AS customers, sum({LABEL})::BIGINT AS churners,
    avg({LABEL}) AS churn_rate
FROM {categories("latest", SEGMENTS, "churn")} GROUP BY ALL
"""

STREAM_DAILY_QUALITY = f"""
SELECT coalesce(extracted_at, sent_at)::DATE AS record_date, count(*) AS deliveries,
    count(DISTINCT record_id) AS records,
    count(DISTINCT record_id) FILTER (customerid IS NULL) AS missing_id,
    count(DISTINCT record_id) FILTER (totalcharges IS NULL) AS totalcharges_missing,
    count(DISTINCT record_id) FILTER (tenure = 0) AS tenure_zero,
    count(DISTINCT record_id) FILTER (churn = 'Yes') AS churn_positive
FROM {with_total("subscriber_feed")} GROUP BY ALL
"""
