"""Tests for model loading and default classifier hyperparameters."""

import math

import pytest

from takeup import DEFAULTS
from takeup.operators import classifiers
from takeup.operators.response_model import ResponseModel
from takeup.operators.sampling import stratified_split

QUICK_CANDIDATES = [
    classifiers.logistic(),
    classifiers.decision_tree(depth=3),
    classifiers.random_forest(trees=10, depth=4),
    classifiers.boosted_depth(trees=3),
    classifiers.boosted_leaf(trees=3),
]


def test_missing_model_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="saved model not found"):
        ResponseModel.load(spark, str(tmp_path / "model"))


@pytest.mark.parametrize(
    ("candidate", "expected"),
    [
        (
            classifiers.logistic(),
            {
                "regParam": 1 / 500,
                "elasticNetParam": 0,
                "maxIter": 1_000,
                "weighted": True,
            },
        ),
        (
            classifiers.decision_tree(),
            {"maxDepth": 8, "impurity": "gini", "weighted": True},
        ),
        (
            classifiers.random_forest(),
            {
                "numTrees": 100,
                "maxDepth": 12,
                "featureSubsetStrategy": "sqrt",
                "seed": 42,
            },
        ),
        (classifiers.random_forest(), {"weighted": True}),
        (
            classifiers.boosted_depth(),
            {
                "maxIter": 100,
                "maxDepth": 6,
                "stepSize": 0.3,
                "weighted": False,
                "seed": 42,
            },
        ),
        (
            classifiers.boosted_leaf(),
            {
                "maxIter": 100,
                "maxDepth": 5,
                "stepSize": 0.1,
                "weighted": False,
                "seed": 42,
            },
        ),
        (
            classifiers.boosted_leaf(),
            {"minInstancesPerNode": 20, "maxBins": 255, "lossType": "logistic"},
        ),
    ],
)
def test_standard_candidates_use_documented_hyperparameters(spark, candidate, expected):
    estimator = candidate.build(500, DEFAULTS.seed)
    actual = {param.name: value for param, value in estimator.extractParamMap().items()}
    assert (
        expected.items() <= {**actual, "weighted": estimator.isSet("weightCol")}.items()
    )
