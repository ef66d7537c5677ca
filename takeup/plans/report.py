"""Reporting job that builds metric summaries, gains tables and confusion matrices from labelled scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takeup.functions.classification import PROBABILITY_COL
from takeup.functions.values import pushdown_barrier
from takeup.operators import evaluation
from takeup.operators.deciles import decile_table
from takeup.settings import DEFAULTS, Settings
from takeup.sources import files
from takeup.sources.reports import Report
from takeup.sources.scratch import materialize
from takeup.sources.tables import literal_table

DATASET, MODEL = "dataset", "model_name"
KEYS = [DATASET, MODEL]
VALIDATION, OUT_OF_TIME = "Validation", "OOT"


def tag_labelled_scores(
    scored: DataFrame, dataset: str, model: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the labelled predictions, tagged with the dataset and model name for :class:`ModelEvaluation`."""
    tags = [F.lit(dataset).alias(DATASET), F.lit(model).alias(MODEL)]
    # Block pushdown of the missing-score filter, which would encode each row and run the model two more times.
    with_barrier = scored.withColumn(
        PROBABILITY_COL, pushdown_barrier(F.col(PROBABILITY_COL))
    )
    return evaluation.labelled_scores(with_barrier, tags, PROBABILITY_COL, settings)


@dataclass(frozen=True)
class ModelEvaluation:
    """The score curve and rounded metrics per dataset and model, computed once for all report tables."""

    curve: DataFrame
    measures: DataFrame
    candidate_order: Sequence[str] | None = None

    @classmethod
    def of(
        cls,
        scores: DataFrame,
        threshold: float,
        candidate_order: Sequence[str] | None = None,
    ) -> ModelEvaluation:
        """Evaluate labelled scores. Without ``candidate_order``, ties are broken by ascending model name."""
        curve = materialize(evaluation.score_curve(scores, KEYS))
        metrics = materialize(
            evaluation.round_metrics(evaluation.metrics(scores, KEYS, threshold, curve))
        )
        return cls(curve, metrics, candidate_order)

    def summary(self, dataset: str) -> DataFrame:
        """Return one metrics row per model, in descending order of AUC."""
        metrics = self.measures.filter(F.col(DATASET) == dataset).select(
            *KEYS, "n_rows", *evaluation.METRIC_DECIMAL_PLACES
        )
        return metrics.orderBy(
            *evaluation.leaderboard_sort_order("auc", MODEL, self.candidate_order)
        )

    def champion(self) -> str | None:
        """Return the model with the highest rounded validation AUC, or None if there are no validation scores."""
        best = self.summary(VALIDATION).first()
        return best[MODEL] if best else None

    def tables(self, dataset: str, model: str) -> dict[str, DataFrame]:
        """Return the summary, gains table and confusion matrix for one model and dataset, keyed by table name."""
        predicate = (F.col(DATASET) == dataset) & (F.col(MODEL) == model)
        return {
            f"{dataset.lower()}_summary": self.summary(dataset).filter(predicate),
            f"decile_{dataset.lower()}": decile_table(
                self.curve.filter(predicate), KEYS
            ),
            f"confusion_{dataset.lower()}": evaluation.confusion_cells(
                self.measures.filter(predicate), KEYS
            ),
        }

    def validation_tables(self, champion: str) -> dict[str, DataFrame]:
        """Return the champion's validation tables, with all candidate models included in the summary."""
        return self.tables(VALIDATION, champion) | {
            "validation_summary": self.summary(VALIDATION)
        }


def write_score_log_report(
    score_log: DataFrame, parent_dir: str, settings: Settings = DEFAULTS
) -> Report | None:
    """Select the champion from the score log and write its report. Return None if there are no validation scores."""
    spark = score_log.sparkSession
    scores = score_log.filter(F.col(DATASET).isin(VALIDATION, OUT_OF_TIME))
    model_eval = ModelEvaluation.of(
        evaluation.labelled_scores(scores, KEYS, settings=settings), settings.threshold
    )
    champion = model_eval.champion()
    if champion is None:
        return None

    row_counts = dict(
        model_eval.measures.filter(F.col(MODEL) == champion)
        .select(DATASET, "n_rows")
        .collect()
    )
    metadata = {
        "champion": champion,
        "run_time": files.utc_now(),
        "validation_rows": row_counts[VALIDATION],
        "oot_rows": row_counts.get(OUT_OF_TIME, 0),
    }
    tables = model_eval.validation_tables(champion)
    if metadata["oot_rows"]:
        tables |= model_eval.tables(OUT_OF_TIME, champion)
    tables["run_metadata"] = literal_table(
        spark,
        [metadata.values()],
        "champion string, run_time string, validation_rows bigint, oot_rows bigint",
    )
    return Report.write(spark, parent_dir, tables, metadata)
