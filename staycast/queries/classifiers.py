"""Queries that train each classifier family on the subscribers and score the holdout set."""

from pyspark.sql import DataFrame, SparkSession

from staycast.customers import ID, LABEL, MODEL_INPUTS, with_label
from staycast.models import families
from staycast.models.scoring import score
from staycast.models.training import Learner, fit_model
from staycast.sources.tables import (
    read_features,
    read_for_scoring,
    read_train_test_splits,
)


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the majority training class for every customer as a no-skill baseline."""
    train_df, test_df = map(
        with_label, read_train_test_splits(spark, data_dir).values()
    )
    model = fit_model(train_df, [], families.majority_baseline())
    return score(test_df, model, [ID, LABEL]).drop("log_odds")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with class-balanced, L2-regularised logistic regression fitted to convergence."""
    return _fit_and_score_holdout(spark, data_dir, families.logistic_regression()).drop(
        "log_odds"
    )


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with a class-balanced decision tree of depth 8."""
    return _fit_and_score_holdout(spark, data_dir, families.decision_tree()).drop(
        "log_odds"
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with a class-balanced random forest of 150 bootstrapped trees."""
    return _fit_and_score_holdout(spark, data_dir, families.random_forest()).drop(
        "log_odds"
    )


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with 100 gradient-boosted trees of depth 2, without class weights."""
    return _fit_and_score_holdout(spark, data_dir, families.gradient_boosting()).drop(
        "log_odds"
    )


def extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with 150 class-balanced trees using random features and split thresholds."""
    return _fit_and_score_holdout(spark, data_dir, families.extra_trees()).drop(
        "log_odds"
    )


def ada_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with an AdaBoost ensemble of 100 decision stumps."""
    return _fit_and_score_holdout(spark, data_dir, families.ada_boost()).drop(
        "log_odds"
    )


def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with Gaussian naive Bayes, keeping the log-odds because the probabilities saturate."""
    return _fit_and_score_holdout(spark, data_dir, families.gaussian_nb())


def leafwise_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with 100 class-balanced boosted trees of 15 leaves, each using 80% of the features."""
    return _fit_and_score_holdout(spark, data_dir, families.leafwise_boosting()).drop(
        "log_odds"
    )


def balanced_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the production classifier: 100 class-balanced boosted trees of depth 4."""
    return _fit_and_score_holdout(spark, data_dir, families.balanced_boosting()).drop(
        "log_odds"
    )


def _fit_and_score_holdout(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    model = fit_model(
        read_features(spark, data_dir, "subscribers"), MODEL_INPUTS, learner
    )
    return score(
        read_for_scoring(spark, data_dir, "holdout_subscribers"), model, [ID, LABEL]
    )
