"""Candidate classifiers for champion model selection."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.param import Params

from takeup.operators import ensembles

# Training columns, in addition to ``encoding.FEATURES``.
LABEL = "label"
CLASS_WEIGHT = "class_weight"

# Minimum row count for training ensembles on blocks of binned rows. Below it, Python task startup outweighs the gain.
MIN_ROWS_FOR_BLOCKS = 250_000
_BLOCK_ESTIMATORS = {
    RandomForestClassifier: ensembles.BlockForest,
    GBTClassifier: ensembles.BlockBooster,
}


@dataclass(frozen=True)
class Candidate:
    """A named classifier evaluated during champion model selection.

    ``build`` takes the training row count and the seed. It returns any estimator that reads
    ``FEATURES`` and ``LABEL`` and whose model adds a ``probability`` vector; to balance the classes,
    set its weight column to ``CLASS_WEIGHT``. ``linear`` selects standardised, one-hot encoded features.
    """

    name: str
    build: Callable[[int, int], Estimator]
    linear: bool = False

    def recipe(self) -> dict[str, Any]:
        """Return the candidate's configuration as plain values that reflect any parameter change."""
        return {
            "name": self.name,
            "linear": self.linear,
            "estimator": _describe_value(self.build(1, 0)),
        }


def _describe_value(value: Any) -> Any:
    if isinstance(value, Params):
        params = {
            param.name: _describe_value(value.getOrDefault(param))
            for param in value.params
            if value.isSet(param)
        }
        return {type(value).__name__: params}
    return (
        [_describe_value(item) for item in value]
        if isinstance(value, list)
        else str(value)
    )


def logistic(
    c: float = 1.0, max_iterations: int = 1000, tolerance: float = 1e-6
) -> Candidate:
    """Create a class-balanced logistic regression with the L2 objective ``c * sum(loss) + 0.5 * ||w||^2``."""

    def build(n_rows: int, seed: int) -> Estimator:
        return LogisticRegression(
            regParam=1 / (c * n_rows),
            maxIter=max_iterations,
            tol=tolerance,
            standardization=False,
            weightCol=CLASS_WEIGHT,
        )

    return Candidate("logistic", build, linear=True)


def _tree_candidate(name: str, estimator_cls: type[Estimator], **params) -> Candidate:
    def build(n_rows: int, seed: int) -> Estimator:
        estimator = estimator_cls(seed=seed, **params)
        if estimator_cls in _BLOCK_ESTIMATORS and n_rows >= MIN_ROWS_FOR_BLOCKS:
            return _BLOCK_ESTIMATORS[estimator_cls](estimator, n_rows)
        return estimator

    return Candidate(name, build)


def decision_tree(depth: int = 8) -> Candidate:
    """Create a class-balanced decision tree that uses Gini impurity."""
    return _tree_candidate(
        "decision_tree", DecisionTreeClassifier, maxDepth=depth, weightCol=CLASS_WEIGHT
    )


def random_forest(trees: int = 100, depth: int = 12) -> Candidate:
    """Create a class-balanced random forest that samples sqrt(n_features) features at each split."""
    return _tree_candidate(
        "random_forest",
        RandomForestClassifier,
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="sqrt",
        weightCol=CLASS_WEIGHT,
        cacheNodeIds=True,
    )


def boosted_depth(trees: int = 100) -> Candidate:
    """Create an unweighted GBT classifier with max depth 6 and learning rate 0.3."""
    return _tree_candidate(
        "boosted_depth", GBTClassifier, maxIter=trees, maxDepth=6, stepSize=0.3
    )


def boosted_leaf(trees: int = 100) -> Candidate:
    """Create an unweighted GBT classifier with up to 32 leaves of at least 20 rows, 255 bins and learning rate 0.1."""
    return _tree_candidate(
        "boosted_leaf",
        GBTClassifier,
        maxIter=trees,
        maxDepth=5,
        minInstancesPerNode=20,
        stepSize=0.1,
        maxBins=255,
    )


def standard_candidates() -> list[Candidate]:
    """Return the five default candidates for a training run, in tie-break order."""
    return [
        logistic(),
        decision_tree(),
        random_forest(),
        boosted_depth(),
        boosted_leaf(),
    ]
