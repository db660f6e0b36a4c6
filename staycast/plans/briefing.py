"""Headline metrics for a management briefing, formatted for slides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.customers import (
    LABEL,
    SEGMENT_VARIABLES,
    TENURE_EDGES,
    TENURE_GROUPS,
    with_label,
)
from staycast.functions.labels import format_count, format_fixed, format_percent
from staycast.operators.metrics import (
    CONFUSION_COUNTS,
    PREDICTED_POSITIVE_RATE,
    score_metrics,
)
from staycast.operators.rates import rate_by_band, segment_rates
from staycast.operators.reshape import aggregate_to_rows, union_tables
from staycast.sources.files import write_table

TEST_METRICS = (
    *CONFUSION_COUNTS,
    "precision",
    "recall",
    "f2",
    PREDICTED_POSITIVE_RATE,
    "pr_auc",
)


def write_briefing(
    customers: DataFrame, test_scores: DataFrame, leaderboard: DataFrame, path: str
) -> DataFrame:
    """Write a table of ``section``, ``item``, the unrounded ``figure`` and its ``display`` text."""
    labelled = with_label(customers)
    customer_counts = {
        "customers": F.count("*"),
        "churners": F.count_if(F.col(LABEL) == 1),
        "stayers": F.count_if(F.col(LABEL) == 0),
    }
    test_aggs = {metric: F.max(metric) for metric in TEST_METRICS}
    tenure_rates = rate_by_band(labelled, "tenure", TENURE_EDGES, TENURE_GROUPS)
    sections = {
        "base": aggregate_to_rows(
            labelled, customer_counts | {"churn_rate": F.avg(LABEL)}, "item", "figure"
        ),
        "segment": segment_rates(labelled, SEGMENT_VARIABLES).select(
            "label", "churn_rate"
        ),
        "tenure": tenure_rates.select("band", "churn_rate"),
        "model": leaderboard.select("model_name", "pr_auc_mean"),
        "test": aggregate_to_rows(
            score_metrics(test_scores), test_aggs, "item", "figure"
        ),
    }
    item = F.col("item")
    display = (
        F.when(
            (F.col("section") == "model") | item.isin("pr_auc", "f2"),
            format_fixed("figure"),
        )
        .when(item.isin(*customer_counts, *CONFUSION_COUNTS), format_count("figure"))
        .otherwise(format_percent("figure"))
    )
    aligned = {name: df.toDF("item", "figure") for name, df in sections.items()}
    return write_table(
        union_tables(aligned, "section").withColumn("display", display), path
    )
