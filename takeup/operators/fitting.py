"""Concurrent training of candidate classifiers on the same dataset."""

from __future__ import annotations

import functools
import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takeup.functions.classification import has_label
from takeup.functions.names import quoted
from takeup.operators.classifiers import CLASS_WEIGHT, LABEL, Candidate
from takeup.operators.encoding import FEATURES, FeatureEncoder, FeatureEncoderModel
from takeup.operators.preparation import PreparationModel
from takeup.operators.response_model import ResponseModel
from takeup.operators.sampling import (
    CLASSES,
    RANDOM_KEY,
    balanced_weights,
    class_sizes,
    repartition_deterministically,
    lookup_by_class,
)
from takeup.session import run_concurrently

# A linear model iteration is just a cheap sum, so small datasets are best coalesced into a few partitions.
MIN_ROWS_PER_LINEAR_TASK = 25_000


class SingleClassError(ValueError):
    """Raised when the training data does not contain both responders and non-responders."""


def build_training_examples(
    encoder: FeatureEncoderModel,
    labelled_df: DataFrame,
    label_col: str,
    class_counts: Mapping[int, int],
) -> DataFrame:
    """Encode prepared rows as ``FEATURES``, ``LABEL`` and a ``CLASS_WEIGHT`` derived from ``class_counts``."""
    weight = lookup_by_class(label_col, balanced_weights(class_counts)).alias(
        CLASS_WEIGHT
    )
    return encoder.transform(labelled_df).select(
        FEATURES, F.col(quoted(label_col)).cast("double").alias(LABEL), weight
    )


def _drop_training_summary(model: Model) -> Model:
    """Drop MLlib's training summary, which would otherwise be serialised with every scoring task.

    It references the session, and Spark 4.1 cannot serialise a session that has ever used an ``Observation``.
    """
    for stage in getattr(model, "stages", [model]):
        if getattr(stage, "hasSummary", False):
            stage._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model


def fit_candidates(
    prepared_df: DataFrame,
    preparation: PreparationModel,
    candidates: Sequence[Candidate],
    use_text: bool = True,
) -> list[ResponseModel]:
    """Fit all candidates concurrently on the labelled rows of ``prepared_df``.

    Fill values, scales, categories and class weights are computed from those rows only. To make seeded training
    reproducible, rows from a stratified split keep their partitioning and other input is repartitioned
    deterministically. The encoded examples are checkpointed, so training survives executor loss without
    re-encoding, and the encoding lineage is not serialised with each of the many training tasks.
    """
    spark = prepared_df.sparkSession
    label_col = preparation.settings.label
    if len({candidate.name for candidate in candidates}) < len(candidates):
        raise ValueError("every candidate needs a name of its own")
    if RANDOM_KEY in prepared_df.columns:
        labelled_df, class_counts = prepared_df, class_sizes(prepared_df, label_col)
    else:
        labelled_df, class_counts = repartition_deterministically(
            prepared_df, preparation.settings
        )
    if len(class_counts) < len(CLASSES):
        raise SingleClassError(
            f"training needs both classes, but the rows per class are {class_counts}"
        )

    n_rows = sum(class_counts.values())
    text_features = preparation.text_features() if use_text else ()
    encoder = FeatureEncoder(preparation.numeric_features(), text_features, n_rows)
    tree_encoder = encoder.fit(prepared_df.filter(has_label(label_col)))

    def fit_model_family(is_linear: bool) -> list[ResponseModel]:
        encoder = tree_encoder.for_linear_models() if is_linear else tree_encoder
        train_df = build_training_examples(
            encoder, labelled_df, label_col, class_counts
        ).checkpoint()
        if is_linear:
            train_df = train_df.coalesce(math.ceil(n_rows / MIN_ROWS_PER_LINEAR_TASK))

        def fit_candidate(candidate: Candidate) -> ResponseModel:
            classifier = candidate.build(n_rows, preparation.settings.seed).fit(
                train_df
            )
            return ResponseModel(
                candidate.name, preparation, encoder, _drop_training_summary(classifier)
            )

        return run_concurrently(
            spark,
            [
                functools.partial(fit_candidate, c)
                for c in candidates
                if c.linear == is_linear
            ],
        )

    model_families = run_concurrently(
        spark,
        [
            functools.partial(fit_model_family, is_linear)
            for is_linear in {c.linear for c in candidates}
        ],
    )
    models_by_name = {
        model.name: model for family in model_families for model in family
    }
    return [models_by_name[candidate.name] for candidate in candidates]
