"""Scoring and persistence for a fitted model that maps raw customer rows to response probabilities."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takeup.functions.classification import (
    PREDICTED_CLASS_COL,
    PROBABILITY_COL,
    with_prediction,
)
from takeup.functions.names import quoted
from takeup.operators import routing, tree_arrays
from takeup.operators.encoding import FeatureEncoderModel
from takeup.operators.preparation import PreparationModel
from takeup.operators.stages import JsonModel
from takeup.settings import Settings
from takeup.sources.versions import Version, VersionedFolder

# Forests with at least this many nodes score rows in batches. Smaller ones do not justify the Python task overhead.
MIN_NODES_FOR_BATCHES = 100_000


class ResponseProbability(JsonModel):
    """Final pipeline stage: converts the classifier's probability vector to a probability and a predicted class."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_prediction(
            dataset, vector_to_array(F.col("probability"))[1], self.learned("threshold")
        )


@dataclass(frozen=True)
class ResponseModel:
    """A fitted classifier bundled with its preprocessing stages to prevent training-serving skew."""

    name: str
    preparation: PreparationModel
    encoder: FeatureEncoderModel
    classifier: Model
    classifier_folder: str | None = None

    @property
    def settings(self) -> Settings:
        """The settings used to train the model."""
        return self.preparation.settings

    @functools.cached_property
    def trees(self) -> routing.TreeArrays | None:
        """The classifier as arrays, or None unless it is a tree ensemble with each feature encoded as one number."""
        if not isinstance(
            self.classifier, tree_arrays.Ensemble
        ) or self.encoder.learned("linear"):
            return None
        return tree_arrays.read_trees(
            SparkSession.active(), self.classifier, self.classifier_folder
        )

    def _finish(self) -> ResponseProbability:
        return ResponseProbability(threshold=self.settings.threshold)

    def score_prepared(self, prepared_df: DataFrame) -> DataFrame:
        """Add the probability and predicted class to rows that are already prepared."""
        is_forest = isinstance(self.classifier, RandomForestClassificationModel)
        if (
            is_forest
            and self.classifier.totalNumNodes >= MIN_NODES_FOR_BATCHES
            and self.trees
        ):
            probability = tree_arrays.probability(
                self.trees, F.concat("_numbers", "_ranks")
            )
            scored_df = with_prediction(
                self.encoder.with_parts(prepared_df),
                probability,
                self.settings.threshold,
            )
        else:
            scored_df = self._finish().transform(
                self.classifier.transform(self.encoder.transform(prepared_df))
            )
        return scored_df.selectExpr(
            *map(quoted, prepared_df.columns), PROBABILITY_COL, PREDICTED_CLASS_COL
        )

    def score(self, customers: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
        """Prepare and score raw rows without a shuffle. Also supports streaming DataFrames."""
        return self.score_prepared(self.preparation.prepare(customers, carried))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all stages as one ``PipelineModel``, replacing the previous version only after the write completes."""
        with VersionedFolder(spark, path).publish() as version:
            self.save_as(version)

    def save_as(self, version: Version) -> None:
        """Save into ``version``, which the caller publishes once its other outputs are complete."""
        PipelineModel(
            [self.preparation, self.encoder, self.classifier, self._finish()]
        ).save(version.folder)
        version.facts["model"] = self.name

    @staticmethod
    def is_saved_at(spark: SparkSession, path: str) -> bool:
        """Return whether :meth:`load` would find a model at ``path``."""
        version = VersionedFolder(spark, path).latest()
        return version is not None and "model" in version.facts

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ResponseModel:
        """Load a saved model. The saved files are self-contained."""
        version = VersionedFolder(spark, path).require("saved model")
        preparation, encoder, classifier, _ = PipelineModel.load(version.folder).stages
        classifier_folder = f"{version.folder}/stages/2_{classifier.uid}"
        return cls(
            version.facts["model"], preparation, encoder, classifier, classifier_folder
        )
