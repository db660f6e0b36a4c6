"""Test each model family, with default hyperparameters, on missing and malformed data."""

import pytest

from staycast.queries import audits, classifiers
from staycast.session import run_concurrently
from tests.synthetic import roc_auc

QUERIES = [
    classifiers.logistic_regression,
    classifiers.decision_tree,
    classifiers.random_forest,
    classifiers.extra_trees,
    classifiers.gradient_boosting,
    classifiers.ada_boost,
    classifiers.leafwise_boosting,
    classifiers.balanced_boosting,
]


@pytest.fixture(scope="module")
def holdout_profiles(spark, awkward_dir):
    return (
        audits.profile_fingerprints(spark, awkward_dir)
        .where("split = 'test'")
        .toPandas()
    )


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    tasks = [
        lambda query=query: query(spark, awkward_dir).toPandas() for query in QUERIES
    ]
    return dict(zip(QUERIES, run_concurrently(spark, tasks)))


@pytest.mark.parametrize("query", QUERIES)
def test_holdout_scores(results, holdout_profiles, query):
    scores = results[query].merge(holdout_profiles, validate="one_to_one")
    probability = scores["churn_probability"]
    assert len(scores) == len(holdout_profiles)
    assert probability.between(0, 1).all()
    assert probability.groupby(scores["fingerprint"]).nunique().max() == 1
    # A third of these customers have identical features regardless of label, which caps ROC-AUC.
    assert roc_auc(scores["y_true"].to_numpy(), probability.to_numpy()) > 0.6
