"""Tests that table-backed forests behave the same as their in-memory equivalents."""

from dataclasses import replace

import numpy as np
import pytest

from staycast.models import families, forest
from staycast.models.classifiers import TreeEnsemble
from staycast.models.store import load_model, save_model
from staycast.models.stored_forest import StoredForest
from staycast.models.training import fit_models
from tests.synthetic import INPUTS, to_dataframe, predict_probabilities, synthetic_batch

TRAIN = synthetic_batch(400, seed=5)
TEST = synthetic_batch(200, seed=6)
UNLIMITED_DEPTH_FORESTS = [
    families.extra_trees(6, None, 8),
    families.random_forest(6, None, 8),
]


@pytest.fixture(scope="module")
def twins(spark):
    """Return a (stored, in-memory) model pair for each forest.

    The stored forest is completed subtree by subtree. The in-memory forest is grown
    level-wise with a max depth that it never reaches.
    """
    learners = [
        *UNLIMITED_DEPTH_FORESTS,
        *(replace(learner, depth=17) for learner in UNLIMITED_DEPTH_FORESTS),
    ]
    models = [
        model
        for (model,) in fit_models(
            to_dataframe(spark, TRAIN), INPUTS, learners, [[0, 1]]
        )
    ]
    assert [type(model.classifier) for model in models] == [StoredForest] * 2 + [
        TreeEnsemble
    ] * 2
    return list(zip(models[:2], models[2:]))


def assert_same_scores(scores: np.ndarray, in_memory) -> None:
    expected = in_memory.classifier.output(in_memory.encoding.matrix(TEST))
    assert scores == pytest.approx(expected, abs=1e-12)
    assert len(np.unique(scores)) <= len(np.unique(expected))


def test_reloaded_forest_matches_in_memory_scores_and_gains(spark, twins, tmp_path):
    for stored, in_memory in twins:
        save_model(spark, stored, str(tmp_path))
        loaded = load_model(spark, str(tmp_path))
        n_features = len(stored.encoding)
        assert_same_scores(
            predict_probabilities(to_dataframe(spark, TEST), loaded), in_memory
        )
        assert loaded.classifier.gains(n_features) == pytest.approx(
            in_memory.classifier.gains(n_features)
        )
