"""A persisted table of each customer's current score and, once reported, their response.

Both merges keep the maximum per customer, so they are idempotent and independent of input order and batching.
Partial aggregation reduces a skewed customer to one row per task before the shuffle. Each merge writes only
the customers present in its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from takeup.functions.classification import (
    PREDICTED_CLASS_COL,
    PROBABILITY_COL,
    has_label,
)
from takeup.operators import evaluation
from takeup.operators.joins import LookupTable
from takeup.session import run_concurrently
from takeup.settings import DEFAULTS, Settings
from takeup.sources.versions import SnapshotTable


def score_precedence(settings: Settings = DEFAULTS) -> list[str]:
    """Return the sort keys for a customer's current row: latest extraction, latest delivery, then highest score."""
    return [
        settings.extracted_at,
        settings.delivered_on,
        PROBABILITY_COL,
        PREDICTED_CLASS_COL,
    ]


class CurrentScores:
    """Manages the ``scores``, ``unmatched_reports`` and ``metrics`` tables under one directory."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self._spark, self._settings = spark, settings
        self.scores = SnapshotTable(spark, f"{folder}/scores")
        self.unmatched_reports = SnapshotTable(spark, f"{folder}/unmatched_reports")
        self.metrics = SnapshotTable(spark, f"{folder}/metrics")

    def upsert(self, scored: DataFrame) -> DataFrame:
        """Insert new customers, and update existing ones for whom ``scored`` has a more recent row."""
        id_column = self._settings.id_column
        precedence = score_precedence(self._settings)
        return self.scores.merge(
            scored.select(id_column, *precedence), id_column, precedence
        )

    def merge_responses(self, outcomes: DataFrame) -> DataFrame:
        """Merge each customer's latest reported response, preferring label 1 on ties, and refresh the metrics.

        Reports for unknown customers are saved to ``unmatched_reports`` and retried on the next merge.
        """
        settings = self._settings
        id_column = self._settings.id_column
        existing = self.scores.read()
        labelled_outcomes = outcomes.filter(has_label(settings.label))
        reports = labelled_outcomes.select(
            id_column, settings.reported_at, settings.label
        )
        pending = self.unmatched_reports.read_if_any()
        reports = reports if pending is None else reports.unionByName(pending)

        unmatched_ids = (
            reports.select(id_column)
            .distinct()
            .join(existing.select(id_column), id_column, "anti")
        )
        flagged = LookupTable.of(
            unmatched_ids.selectExpr("*", "true AS is_unknown")
        ).attach(reports, [id_column], "left")
        matched, unmatched = (
            flagged.filter(f"is_unknown IS {value}").drop("is_unknown")
            for value in ("NULL", "TRUE")
        )
        merged = self.scores.merge(
            matched, id_column, [settings.reported_at, settings.label]
        )
        labelled = evaluation.labelled_scores(
            merged, score=PROBABILITY_COL, settings=settings
        )
        run_concurrently(
            self._spark,
            [
                lambda: self.unmatched_reports.replace(unmatched.distinct()),
                lambda: self.metrics.replace(
                    evaluation.round_metrics(
                        evaluation.metrics(labelled, [], settings.threshold)
                    )
                ),
            ],
        )
        return merged
