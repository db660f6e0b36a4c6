"""Minimum accuracy requirements for models trained on 10,000 subscribers."""

import inspect

import pytest
from pyspark.sql import functions as F

from staycast.customers import MODEL_INPUTS
from staycast.models import families
from staycast.models.scoring import score
from staycast.models.training import fit_models
from staycast.queries import audits
from staycast.sources.tables import read_features
from tests.synthetic import roc_auc

# Minimum holdout ROC-AUC, then the lower and upper bounds on bias (mean score minus churn rate).
ACCURACY_THRESHOLDS = {
    families.logistic_regression: (0.77, 0.1, 1),
    families.decision_tree: (0.74, 0.1, 1),
    families.random_forest: (0.77, 0.1, 1),
    families.extra_trees: (0.76, 0.1, 1),
    families.gradient_boosting: (0.77, -0.03, 0.03),
    families.ada_boost: (0.75, -1, 1),
    families.leafwise_boosting: (0.77, 0.1, 1),
    families.balanced_boosting: (0.77, 0.1, 1),
}


def area_under_curve(scores) -> float:
    return roc_auc(scores["y_true"].to_numpy(), scores["churn_probability"].to_numpy())


@pytest.fixture(scope="module")
def models(spark, medium_dir):
    """Fit each model family with its default hyperparameters."""
    train_df = read_features(spark, medium_dir, "subscribers").withColumn(
        "part", F.lit(0)
    )
    fitted = fit_models(
        train_df, MODEL_INPUTS, [family() for family in ACCURACY_THRESHOLDS], [[0]]
    )
    return {family: model for family, (model,) in zip(ACCURACY_THRESHOLDS, fitted)}


@pytest.mark.parametrize("family", ACCURACY_THRESHOLDS)
def test_holdout_accuracy(spark, medium_dir, models, family):
    min_auc, min_bias, max_bias = ACCURACY_THRESHOLDS[family]
    holdout_df = read_features(spark, medium_dir, "holdout_subscribers")
    scores = score(holdout_df, models[family], ["y_true"]).toPandas()
    churn_rate = (
        read_features(spark, medium_dir, "subscribers").agg(F.avg("y_true")).first()[0]
    )
    assert area_under_curve(scores) >= min_auc
    assert min_bias <= scores["churn_probability"].mean() - churn_rate <= max_bias


@pytest.fixture
def short_ensembles(monkeypatch):
    """Default to ten trees and a higher learning rate so end-to-end jobs run in seconds."""
    for family in families.SEARCH_GRID:
        defaults = {
            name: p.default for name, p in inspect.signature(family).parameters.items()
        }
        overrides = {"trees": 10, "rate": 0.3}
        monkeypatch.setattr(
            family,
            "__defaults__",
            tuple(overrides.get(*item) for item in defaults.items()),
        )


@pytest.mark.usefixtures("short_ensembles")
class TestWholeJobs:

    def test_provenance(self, spark, small_dir):
        rows = audits.audit_model_provenance(spark, small_dir).collect()
        assert {row[0]: row[1:] for row in rows} == {
            "boosted": (True, *[None] * 6),
            "linear": (True, *[None] * 6),
            "trained": (True, 200, 800, 160, "validation", False, False),
        }
