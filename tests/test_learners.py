"""Test the distributed learners against single-machine reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from staycast.models import families, forest
from staycast.models.store import load_model, save_model
from staycast.models.summary import summarize
from staycast.models.training import fit_model, fit_models
from tests.synthetic import (
    INPUTS,
    to_dataframe,
    predict_probabilities,
    roc_auc,
    synthetic_batch,
    reference_decision_path,
)

TRAIN = synthetic_batch(900, seed=1)
TEST = synthetic_batch(600, seed=2)
LABELS = TRAIN["y_true"].to_numpy()
BALANCED_WEIGHTS = len(LABELS) / (2 * np.bincount(LABELS)[LABELS])
LEARNERS = {
    "majority": families.majority_baseline(),
    "bayes": families.gaussian_nb(),
    "logistic": families.logistic_regression(),
    "tree": families.decision_tree(depth=4, min_leaf=20),
    "full tree": families.decision_tree(depth=18, min_leaf=20),
    "forest": families.random_forest(trees=15, depth=4),
    "extra": families.extra_trees(trees=25, depth=10, min_leaf=5),
    "ada": families.ada_boost(trees=12, rate=0.5),
    "gradient": families.gradient_boosting(trees=12),
    "leafwise": families.leafwise_boosting(trees=12, leaves=6, feature_share=0.6),
    "balanced": families.balanced_boosting(trees=12, rate=0.2, depth=3),
}


@pytest.fixture(scope="module")
def fitted(spark):
    """Fit each learner twice: on all rows and on part 0 only."""
    results = fit_models(
        to_dataframe(spark, TRAIN), INPUTS, list(LEARNERS.values()), [[0, 1], [0]]
    )
    return dict(zip(LEARNERS, results))


@pytest.fixture(scope="module")
def models(fitted):
    return {name: full_model for name, (full_model, _) in fitted.items()}


@pytest.fixture(scope="module")
def matrix(models):
    return models["tree"].encoding.matrix(TRAIN)


@pytest.fixture(scope="module")
def candidate_cuts(spark):
    (summary,) = summarize(to_dataframe(spark, TRAIN), INPUTS, [[0, 1]])
    return [
        (slot, border)
        for slot, borders in enumerate(summary.borders)
        for border in borders
    ]


@pytest.fixture(scope="module")
def candidate_tests(candidate_cuts, matrix):
    """Return a mask of the training rows above each candidate split threshold."""
    return np.array([matrix[slot] > border for slot, border in candidate_cuts])


def gini(weights):
    positive, total = weights @ LABELS, weights.sum()
    return 2 * positive * (total - positive) / total if total else 0.0


def get_node_membership(tree, matrix):
    """Return a mask of the training rows that reach each node."""
    membership = np.zeros((len(tree), matrix.shape[1]), bool)
    for row_index, row in enumerate(matrix.T):
        membership[reference_decision_path(tree, row), row_index] = True
    return membership


@pytest.mark.parametrize("name", sorted(LEARNERS.keys() - {"majority"}))
def test_holdout_accuracy(spark, models, name):
    scores = predict_probabilities(to_dataframe(spark, TEST), models[name])
    assert 0 <= scores.min() and scores.max() <= 1
    assert roc_auc(TEST["y_true"].to_numpy(), scores) > 0.7


@pytest.mark.parametrize("name", LEARNERS)
def test_save_load_round_trip_preserves_scores(spark, models, matrix, name, tmp_path):
    save_model(spark, models[name], str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert loaded.encoding == models[name].encoding
    assert loaded.classifier.gives_log_odds == models[name].classifier.gives_log_odds
    assert (
        loaded.classifier.output(matrix) == models[name].classifier.output(matrix)
    ).all()


def max_abs_gradient(model, batch):
    linear = model.classifier
    matrix = model.encoding.matrix(batch)
    residuals = (
        3 * BALANCED_WEIGHTS * (1 / (1 + np.exp(-linear.output(matrix))) - LABELS)
    )
    return np.abs([residuals.sum(), *(matrix @ residuals + linear.coefficients)]).max()


def test_logistic_regression_converges(models):
    assert max_abs_gradient(models["logistic"], TRAIN) < 1e-7


@pytest.mark.parametrize(("name", "depth"), [("tree", 4), ("full tree", None)])
def test_tree_chooses_best_valid_split_at_every_node(
    models, matrix, candidate_tests, name, depth
):
    (tree,) = models[name].classifier.trees
    membership = get_node_membership(tree, matrix)
    for node, node_mask in zip(tree, membership):
        weights = BALANCED_WEIGHTS * node_mask
        candidate_impurities = [
            gini(weights * split_mask) + gini(weights * ~split_mask)
            for split_mask in candidate_tests
            if min((node_mask & split_mask).sum(), (node_mask & ~split_mask).sum())
            >= 20
        ]
        assert node_mask.sum() >= 20
        assert node["value"] == pytest.approx(weights @ LABELS / weights.sum())
        if node["slot"] >= 0:
            impurity = sum(
                gini(BALANCED_WEIGHTS * membership[node["left"] + side])
                for side in (0, 1)
            )
            assert impurity == pytest.approx(min(candidate_impurities))
        elif (
            len(reference_decision_path(tree, matrix[:, node_mask.argmax()])) - 1
            != depth
        ):
            assert min(candidate_impurities, default=np.inf) >= gini(weights) - 1e-8
    assert depth is None or membership.sum(axis=0).max() == depth + 1


def test_randomized_trees_differ_and_only_random_forest_bootstraps(models, matrix):
    bagged, extra = (models[name].classifier.trees for name in ("forest", "extra"))
    assert len({tree["cover"][0] for tree in bagged}) > 10
    assert np.mean([tree["cover"][0] for tree in bagged]) == pytest.approx(
        len(LABELS), rel=0.05
    )
    assert len({(tree["slot"][0], tree["border"][0]) for tree in extra}) > 10
    for tree in extra[:5]:
        membership = get_node_membership(tree, matrix)
        assert membership.sum(axis=1).min() >= 5
        assert tree["cover"] == pytest.approx(membership @ BALANCED_WEIGHTS)


def test_ada_boost_matches_reference(models, matrix, candidate_tests):
    ensemble = models["ada"].classifier
    weights, votes, alpha_sum = np.ones(len(LABELS)), np.zeros(len(LABELS)), 0
    assert len(ensemble.trees) == 12
    for stump in ensemble.trees:
        above = matrix[stump["slot"][0]] > stump["border"][0]
        min_impurity = min(
            gini(weights * mask) + gini(weights * ~mask) for mask in candidate_tests
        )
        assert gini(weights * above) + gini(weights * ~above) == pytest.approx(
            min_impurity
        )
        leaf_classes = [
            weights[side] @ (2 * LABELS[side] - 1) > 0 for side in (above, ~above)
        ]
        predicted = np.where(above, *leaf_classes)
        error = weights[predicted != LABELS].sum() / weights.sum()
        alpha = 0.5 * np.log((1 - error) / error)
        weights = weights * np.exp(alpha * (predicted != LABELS))
        votes = votes + alpha * (2 * predicted - 1)
        alpha_sum = alpha_sum + alpha
    assert ensemble.output(matrix) == pytest.approx(2 * votes / alpha_sum, abs=1e-5)


@pytest.mark.parametrize(
    ("name", "balanced"), [("gradient", 0), ("leafwise", 1), ("balanced", 1)]
)
def test_boosted_leaf_values_are_newton_steps_on_current_loss(
    models, matrix, name, balanced
):
    learner = LEARNERS[name]
    ensemble = models[name].classifier
    weights = BALANCED_WEIGHTS**balanced
    margin = np.full(len(LABELS), ensemble.intercept)
    assert len(ensemble.trees) == 12
    for tree in ensemble.trees:
        membership = get_node_membership(tree, matrix)
        p = 1 / (1 + np.exp(-margin))
        leaves = membership[tree["slot"] < 0]
        steps = (
            leaves
            @ (weights * (LABELS - p))
            / (leaves @ (weights * p * (1 - p)) + learner.l2)
        )
        assert tree["value"][tree["slot"] < 0] == pytest.approx(
            learner.rate * steps, abs=1e-6
        )
        assert membership.sum(axis=0).max() <= (learner.depth or learner.max_leaves) + 1
        assert leaves.sum(axis=1).min() >= learner.min_leaf
        margin += learner.rate * steps @ leaves


def test_boosted_tree_structure(models, matrix):
    leaf_counts = Counter(
        int((tree["slot"] < 0).sum()) for tree in models["leafwise"].classifier.trees
    )
    assert max(leaf_counts) == leaf_counts.most_common(1)[0][0] == 6
    for tree in models["balanced"].classifier.trees:
        paths = (reference_decision_path(tree, row)[:-1] for row in matrix.T)
        splits = {
            (level, *tree[["slot", "border"]][n].item())
            for p in paths
            for level, n in enumerate(p)
        }
        assert len({split[1:] for split in splits}) <= 3


def test_separable_and_uninformative_features(spark):
    df = spark.range(120).selectExpr(
        "string(id) AS customerid", "int(id % 2) AS y_true", "int(id < 60) AS part"
    )
    df = df.withColumn("x", F.col("y_true") * F.col("part"))
    learners = [
        families.ada_boost(),
        families.decision_tree(min_leaf=1),
        families.logistic_regression(),
    ]
    ada, tree, linear = fit_models(df, ["x"], learners, [[0], [1]])
    assert [len(model.classifier.trees) for model in ada] == [0, 1]
    test_matrix = np.array([[-1.0, 1.0]])
    assert [m.classifier.output(test_matrix).tolist() for m in ada] == [[0, 0], [-2, 2]]
    assert [m.classifier.output(test_matrix).tolist() for m in tree] == [
        [0.5, 0.5],
        [0, 1],
    ]
    assert 2 < linear[1].classifier.coefficients[0] < 10


@pytest.mark.parametrize("name", ["bayes", "logistic"])
def test_training_raises_on_single_class(spark, name):
    with pytest.raises(ValueError, match="both classes"):
        fit_model(
            to_dataframe(spark, TRAIN).filter("y_true = 1"), ["months"], LEARNERS[name]
        )
