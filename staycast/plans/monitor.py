"""Monitor a saved model's performance and feature drift by month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.customers import (
    ID,
    LABEL,
    MODEL_INPUTS,
    SCORE,
    TARGET,
    build_features,
    with_label,
)
from staycast.models.scoring import score
from staycast.models.store import SavedModel
from staycast.operators.drift import population_stability
from staycast.operators.metrics import score_metrics
from staycast.operators.reshape import union_tables
from staycast.operators.sizing import spread
from staycast.plans.snapshot import latest_records
from staycast.session import run_concurrently
from staycast.sources.files import stage_table, write_table

MONITORED_METRICS = ("precision", "recall", "f2", "pr_auc", "roc_auc")


def monitor_model(
    saved_model: SavedModel, baseline: DataFrame, feed: DataFrame, report_path: str
) -> DataFrame:
    """Write and return the report: ``month``, ``section``, ``item``, ``n`` and ``figure``.

    Uses the latest record per customer and month. The "performance" section evaluates the model
    on labelled records at its saved threshold. The "drift" section reports the population
    stability index (PSI) of each feature and the score against the ``baseline`` customers.
    """
    month = F.date_format(F.to_date(F.coalesce("extracted_at", "sent_at")), "yyyy-MM")
    records = latest_records(
        feed.filter(F.isnotnull(ID)).withColumn("month", month), ["month"]
    )

    def score_and_stage(customers: DataFrame, *keep: str) -> DataFrame:
        scores = score(
            build_features(customers), saved_model.model, [*keep, *MODEL_INPUTS]
        )
        return stage_table(scores.drop("log_odds"), "monitored")

    baseline_scores, feed_scores = run_concurrently(
        feed.sparkSession,
        [
            lambda: score_and_stage(spread(baseline, ID)),
            lambda: score_and_stage(with_label(records), "month", TARGET, LABEL),
        ],
    )
    drift = population_stability(
        baseline_scores, feed_scores, [*MODEL_INPUTS, SCORE], "month"
    )
    sections = {
        "performance": _monthly_performance(feed_scores, saved_model.threshold),
        "drift": drift.withColumnsRenamed({"variable": "item", "psi": "figure"}),
    }
    report = union_tables(sections, "section").select(
        "month", "section", "item", "n", "figure"
    )
    return write_table(report, report_path)


def _monthly_performance(scores: DataFrame, threshold: float) -> DataFrame:
    labelled = scores.filter(F.isnotnull(TARGET))
    metrics = score_metrics(labelled, ["month"], flagged=F.col(SCORE) >= threshold)
    all_months = (
        scores.select("month")
        .distinct()
        .join(metrics, "month", "left")
        .fillna({"n": 0})
    )
    return all_months.unpivot(["month", "n"], list(MONITORED_METRICS), "item", "figure")
