"""Batch scoring with saved models: predictions, model comparison and retention contact lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.customers import ID, LABEL, PREDICTION, SCORE, THRESHOLD, with_label
from staycast.functions.labels import literal_at
from staycast.models.scoring import score, score_models, with_decision
from staycast.models.store import read_model_tables
from staycast.operators.metrics import (
    DECISION_METRICS,
    PREDICTED_POSITIVE_RATE,
    RANKING_METRICS,
    is_scored,
    score_metrics,
)
from staycast.operators.ordering import number_rows, top_k_per_group
from staycast.plans.calibrate import CALIBRATED, calibrate
from staycast.session import checkpoint, make_scratch_path
from staycast.sources.tables import read_for_scoring, read_table

TOP_CUSTOMERS = 20


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's score and prediction for every holdout customer."""
    scores_df = _score_with_saved_models(spark, data_dir, [ID])
    return scores_df.select(ID, "model_name", "log_odds", SCORE, PREDICTION)


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout metrics for both saved models and count customers flagged by only one."""
    scores_df = checkpoint(
        _score_with_saved_models(spark, data_dir, [ID, LABEL]).drop("log_odds")
    )
    flag_counts_df = scores_df.filter(F.col(PREDICTION) == 1).groupBy(ID).count()
    flagged_by_both = flag_counts_df.agg(F.count_if(F.col("count") > 1)).scalar()
    return score_metrics(scores_df, ["model_name", THRESHOLD]).select(
        "model_name",
        THRESHOLD,
        "n",
        *RANKING_METRICS,
        *DECISION_METRICS,
        PREDICTED_POSITIVE_RATE,
        (F.col("tp") + F.col("fp") - flagged_by_both).alias("flagged_alone"),
    )


def retention_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all active subscribers by descending churn risk to set their contact priority."""
    saved_model = read_model_tables(spark, data_dir)["boosted"]
    active_df = read_for_scoring(spark, data_dir, "subscribers").filter(
        F.col(LABEL) == 0
    )
    scores_df = score(active_df, saved_model.model, [ID]).select(ID, SCORE)
    ranked_df = number_rows(scores_df, [F.desc(SCORE), ID], "priority")
    return with_decision(ranked_df, saved_model.threshold).select(
        ID, "priority", SCORE, PREDICTION
    )


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 active subscribers by saved score per contract and internet service."""
    group_keys = ["contract", "internetservice"]
    active_df = with_label(read_table(spark, data_dir, "subscribers")).filter(
        F.col(LABEL) == 0
    )
    scores_df = (
        read_table(spark, data_dir, "saved_scores")
        .filter(is_scored())
        .select(ID, SCORE)
    )
    active_scores_df = (
        active_df.select(ID, *group_keys).dropna().join(scores_df.hint("merge"), ID)
    )
    top_risk_df = top_k_per_group(
        active_scores_df, group_keys, [F.desc(SCORE), ID], TOP_CUSTOMERS
    )
    return top_risk_df.select(*group_keys, "place", ID, SCORE)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate saved scores against the observed churn rates in the validation split."""
    scores_df = read_table(spark, data_dir, "saved_scores")
    return calibrate(scores_df, make_scratch_path(spark, "calibration")).select(
        ID, "split", CALIBRATED
    )


def _score_with_saved_models(
    spark: SparkSession, data_dir: str, keep_columns: list[str]
) -> DataFrame:
    models = read_model_tables(spark, data_dir)
    holdout_df = read_for_scoring(spark, data_dir, "holdout_subscribers")
    scores_df = score_models(
        holdout_df, [saved_model.model for saved_model in models.values()], keep_columns
    )
    threshold = literal_at(
        [saved_model.threshold for saved_model in models.values()], "model"
    )
    named_scores_df = scores_df.withColumn(
        "model_name", literal_at(list(models), "model")
    )
    return with_decision(named_scores_df, threshold).drop("model")
