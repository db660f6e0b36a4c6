"""The ten classifier families, their default hyperparameters, and the model selection grid."""

import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from staycast.models.baselines import GaussianNaiveBayes, MajorityClass
from staycast.models.boosting import Boosting
from staycast.models.forest import Forest
from staycast.models.logistic import LogisticRegression
from staycast.models.training import Learner


def majority_baseline() -> MajorityClass:
    """Create a baseline that always predicts the majority class."""
    return MajorityClass()


def logistic_regression(C: float = 3.0) -> LogisticRegression:
    """Create a class-balanced logistic regression with L2 regularisation."""
    return LogisticRegression(C)


def decision_tree(depth: int | None = 8, min_leaf: int = 50) -> Forest:
    """Create a single class-balanced decision tree."""
    return Forest(1, depth, min_leaf)


def random_forest(
    trees: int = 150, depth: int | None = 8, min_leaf: int = 10
) -> Forest:
    """Create a class-balanced forest with bootstrap sampling and per-node feature subsampling."""
    return Forest(trees, depth, min_leaf, bootstrap=True, sqrt_features=True)


def gradient_boosting(trees: int = 100, rate: float = 0.1, depth: int = 2) -> Boosting:
    """Create a gradient boosting learner with shallow trees and no class weights."""
    return Boosting(trees, rate, depth)


def extra_trees(trees: int = 150, depth: int | None = 8, min_leaf: int = 10) -> Forest:
    """Create a class-balanced forest with random features and thresholds, trained on all rows."""
    return Forest(trees, depth, min_leaf, sqrt_features=True, random_cuts=True)


def ada_boost(trees: int = 100, rate: float = 0.1) -> Boosting:
    """Create an AdaBoost learner that upweights misclassified rows after each decision stump."""
    return Boosting(trees, rate, depth=1, adaptive=True)


def gaussian_nb(smoothing: float = 1e-8) -> GaussianNaiveBayes:
    """Create a Gaussian naive Bayes learner."""
    return GaussianNaiveBayes(smoothing)


def leafwise_boosting(
    trees: int = 100,
    rate: float = 0.05,
    leaves: int = 15,
    min_leaf: int = 20,
    feature_share: float = 0.8,
) -> Boosting:
    """Create a class-balanced booster that grows trees best-first, up to ``leaves`` leaves each."""
    return Boosting(
        trees, rate, None, leaves, min_leaf, feature_share=feature_share, balanced=True
    )


def balanced_boosting(
    trees: int = 100, rate: float = 0.05, depth: int = 4, l2: float = 3.0
) -> Boosting:
    """Create the production booster: class-balanced symmetric trees with L2-regularised leaves."""
    return Boosting(trees, rate, depth, l2=l2, balanced=True, symmetric=True)


# Hyperparameter grid for model selection: 21 candidates in total.
SEARCH_GRID = {
    majority_baseline: {},
    logistic_regression: {"C": [1.0, 3.0]},
    decision_tree: {"depth": [3, 5, 8], "min_leaf": [20, 50]},
    random_forest: {},
    gradient_boosting: {"rate": [0.05, 0.1]},
    extra_trees: {"depth": [8, None], "min_leaf": [5, 10]},
    ada_boost: {},
    gaussian_nb: {"smoothing": [1e-9, 1e-8]},
    leafwise_boosting: {},
    balanced_boosting: {},
}


@dataclass(frozen=True)
class Candidate:
    """A model family and its hyperparameter overrides."""

    family: Callable[..., Learner]
    settings: Mapping = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.family.__name__

    @property
    def learner(self) -> Learner:
        return self.family(**self.settings)

    @property
    def hyperparameters(self) -> dict:
        """All hyperparameters, including defaults."""
        bound_args = inspect.signature(self.family).bind(**self.settings)
        bound_args.apply_defaults()
        return dict(bound_args.arguments)

    @property
    def params(self) -> str:
        return json.dumps(self.hyperparameters, sort_keys=True)


def expand_grid(grid: Mapping[Callable, Mapping[str, Sequence]]) -> list[Candidate]:
    """Return a candidate for every hyperparameter combination of each family, in grid order."""
    return [
        Candidate(family, dict(zip(param_grid, values)))
        for family, param_grid in grid.items()
        for values in product(*param_grid.values())
    ]
