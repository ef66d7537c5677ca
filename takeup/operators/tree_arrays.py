"""Convert MLlib tree ensembles to node arrays for vectorized batch scoring."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from takeup.operators import routing
from takeup.sources.scratch import temporary_folder

Ensemble = RandomForestClassificationModel | GBTClassificationModel


def read_trees(
    spark: SparkSession, ensemble: Ensemble, model_dir: str | None = None
) -> routing.TreeArrays:
    """Read the trees of a binary classifier from its saved node table. Only continuous splits are supported.

    If ``model_dir`` is not given, the ensemble is first saved to a temporary directory.
    """
    if model_dir is None:
        model_dir = f"{temporary_folder(spark)}/ensemble"
        ensemble.save(model_dir)
    nodes = (
        spark.read.parquet(f"{model_dir}/data")
        .select("treeID", "nodeData.*")
        .selectExpr(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            "BIGINT(greatest(split.featureIndex, 0)) AS feature",
            "IF(leftChild < 0, DOUBLE('NaN'), split.leftCategoriesOrThreshold[0]) AS threshold",
            "prediction",
            "impurityStats[0] AS others",
            "impurityStats[1] AS responders",
        )
    )
    columns = (
        nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")]).columns
    )
    tree, node_id, left, right, feature, threshold, prediction, negatives, positives = (
        c.to_numpy() for c in columns
    )
    if isinstance(ensemble, GBTClassificationModel):
        vote = prediction * np.array(ensemble.treeWeights)[tree]
    else:
        vote = negatives / (negatives + positives) + 1j * (
            positives / (negatives + positives)
        )

    # Place the roots first, followed by the children of each internal node as adjacent pairs.
    roots = np.flatnonzero(node_id == 0)
    internal = np.flatnonzero(left >= 0)
    order = np.append(
        roots,
        roots[tree[internal], None]
        + np.column_stack([left[internal], right[internal]]),
    )
    right_index = order.argsort()[roots[tree] + np.where(left < 0, node_id, right)]

    depths, level = np.zeros(len(roots), int), roots
    while len(level := level[left[level] >= 0]):
        depths[np.unique(tree[level])] += 1
        level = (roots[tree[level]] + [left[level], right[level]]).ravel()
    return routing.TreeArrays(
        depths.tolist(),
        feature[order],
        threshold[order],
        right_index[order],
        vote[order],
    )


def probability(trees: routing.TreeArrays, features: Column) -> Column:
    """Return the response probability for a column of feature arrays."""
    return F.arrow_udf(lambda batch: routing.probabilities(trees, batch), "double")(
        features
    )
