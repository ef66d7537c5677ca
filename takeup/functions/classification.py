"""Expressions for thresholding probabilities and computing metrics from a confusion matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takeup.functions.names import quoted

PROBABILITY_COL = "predicted_proba"
PREDICTED_CLASS_COL = "predicted_class"


def has_label(label_col: str) -> Column:
    """Check whether the row has a valid label: 1 (accepted the offer) or 0 (did not accept)."""
    return F.col(quoted(label_col)).isin(0, 1)


def with_prediction(df: DataFrame, probability: Column, threshold: float) -> DataFrame:
    """Add the response probability and predicted class. A probability at or above the threshold is class 1."""
    scored_df = df.withColumn(PROBABILITY_COL, probability)
    return scored_df.withColumn(
        PREDICTED_CLASS_COL, (F.col(PROBABILITY_COL) >= threshold).cast("int")
    )


def confusion_rates() -> dict[str, Column]:
    """Return metric expressions over ``tp``, ``fp``, ``fn`` and ``tn``. All except accuracy are 0 when undefined."""
    return {
        "accuracy": F.expr("try_divide(tp + tn, tp + fp + fn + tn)"),
        "precision": F.expr("coalesce(try_divide(tp, tp + fp), 0D)"),
        "recall": F.expr("coalesce(try_divide(tp, tp + fn), 0D)"),
        "f1": F.expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)"),
    }
