"""Evaluation of saved scores: metrics, curves, thresholds, leaderboards and the briefing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.customers import ID, SEGMENT_VARIABLES, THRESHOLD
from staycast.operators import evaluation, metrics, thresholds
from staycast.operators.ordering import top_k_per_group
from staycast.plans.briefing import write_briefing
from staycast.session import checkpoint, make_scratch_path
from staycast.sources.files import publish_csv, write_report
from staycast.sources.tables import read_table

BY_SPLIT = ["split"]
NUM_BEST_THRESHOLDS = 10


def decision_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and decision metrics per split at the saved threshold."""
    return metrics.decision_metrics(_read_saved_scores(spark, data_dir), BY_SPLIT)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full 2x2 confusion matrix per split."""
    return metrics.confusion_matrix(decision_metrics(spark, data_dir), BY_SPLIT)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per split and class, plus accuracy and averages."""
    return metrics.classification_report(decision_metrics(spark, data_dir), BY_SPLIT)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision and ROC-AUC per split."""
    return metrics.ranking_metrics(_read_saved_scores(spark, data_dir), BY_SPLIT)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall and ROC curves per split."""
    return metrics.precision_recall_curve(_read_saved_scores(spark, data_dir), BY_SPLIT)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall trade-off per split at thresholds from 0.10 to 0.90."""
    sweep = thresholds.threshold_sweep(
        _read_saved_scores(spark, data_dir), BY_SPLIT
    ).select(
        "split",
        "threshold_pct",
        "threshold",
        "tp",
        "fp",
        "fn",
        *thresholds.SWEEP_METRICS
    )
    return publish_csv(sweep, make_scratch_path(spark, "threshold-sweep"))


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten thresholds on the validation split to show threshold sensitivity."""
    validation_scores = _read_saved_scores(spark, data_dir).filter(
        F.col("split") == "validation"
    )
    sweep = thresholds.threshold_sweep(validation_scores)
    top_thresholds = top_k_per_group(
        sweep, [], thresholds.cutoff_preference(), NUM_BEST_THRESHOLDS
    )
    return top_thresholds.select("place", "threshold", *thresholds.SWEEP_METRICS)


def select_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold with the best validation F2 and return its metrics on every split."""
    sweep = checkpoint(
        thresholds.threshold_sweep(_read_saved_scores(spark, data_dir), BY_SPLIT)
    )
    best_threshold = thresholds.select_threshold(
        sweep.filter(F.col("split") == "validation")
    )
    return sweep.filter(F.col("threshold") == best_threshold).select(
        "split",
        F.col("threshold").alias("selected_threshold"),
        "n",
        *thresholds.SWEEP_METRICS
    )


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven metrics on the train and test rows, with the train-test gap for each."""
    return evaluation.overfit_gap(
        evaluation.train_and_test_metrics(_read_saved_scores(spark, data_dir))
    )


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run's test metrics, split sizes and base rates to a JSON report and read it back."""
    scores = _read_saved_scores(spark, data_dir)
    test_scores = scores.filter((F.col("split") == "test") & metrics.is_scored())
    summary = evaluation.evaluation_summary(evaluation.train_and_test_metrics(scores))
    report = summary.select(
        test_scores.agg(F.max(THRESHOLD)).scalar().alias(THRESHOLD), "*"
    )
    return write_report(report, make_scratch_path(spark, "evaluation"))


def evaluation_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot :func:`evaluation_summary` into ``name`` and ``figure`` columns."""
    return evaluation_summary(spark, data_dir).unpivot([], None, "name", "figure")


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking and decision metrics for the saved scores per split and customer segment."""
    scores = _read_saved_scores(spark, data_dir)
    subscribers = read_table(spark, data_dir, "subscribers")
    metric_columns = [
        "n",
        "positives",
        "precision",
        "recall",
        "f2",
        *metrics.RANKING_METRICS,
    ]
    metrics_by_segment = evaluation.segment_metrics(
        scores, subscribers, ID, SEGMENT_VARIABLES, BY_SPLIT
    )
    return metrics_by_segment.select("split", "variable", "category", *metric_columns)


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven model selection metrics per candidate, fold and split of the saved search."""
    return evaluation.fold_metrics(read_table(spark, data_dir, "fold_scores"))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's average precision and ROC-AUC to within 0.01, pooled over folds."""
    scores = read_table(spark, data_dir, "fold_scores")
    return metrics.approx_ranking_metrics(scores, ["candidate_id", "split"])


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model family's best candidate from the saved search by average precision."""
    return publish_csv(
        _build_leaderboard(spark, data_dir), make_scratch_path(spark, "leaderboard")
    )


def gain_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model family's gain in average precision over the majority baseline."""
    leaderboard = checkpoint(
        _build_leaderboard(spark, data_dir).select("model_name", "pr_auc_mean")
    )
    baseline_pr_auc = (
        leaderboard.filter(F.col("model_name") == "majority_baseline")
        .select("pr_auc_mean")
        .scalar()
    )
    return leaderboard.withColumn("baseline_pr_auc", baseline_pr_auc).withColumn(
        "gain", F.col("pr_auc_mean") - F.col("baseline_pr_auc")
    )


def briefing_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the briefing and return its formatted customer, model search and test metrics."""
    return write_briefing(
        read_table(spark, data_dir, "subscribers"),
        _read_saved_scores(spark, data_dir).filter(F.col("split") == "test"),
        _build_leaderboard(spark, data_dir),
        make_scratch_path(spark, "briefing"),
    )


def _read_saved_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_scores")


def _build_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates = read_table(spark, data_dir, "search_candidates")
    return evaluation.leaderboard(fold_metrics(spark, data_dir), candidates)
