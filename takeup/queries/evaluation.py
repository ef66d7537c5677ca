"""Queries that evaluate the logged scores of candidate models against actual customer responses."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takeup.functions.names import numeric_columns
from takeup.operators import comparison, deciles, evaluation, sketches
from takeup.operators.calibration import Recalibration, calibration_table
from takeup.operators.ranking import top_fraction
from takeup.plans.report import (
    DATASET,
    MODEL,
    OUT_OF_TIME,
    VALIDATION,
    write_score_log_report,
)
from takeup.settings import DEFAULTS
from takeup.sources.scratch import scratch_folder
from takeup.sources.tables import literal_table, read_table

KEYS = [MODEL, DATASET]


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log").filter(evaluation.has_score())


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, keys: Sequence[str | Column] = KEYS
) -> DataFrame:
    return evaluation.labelled_scores(read_table(spark, data_dir, "score_log"), keys)


def _build_score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.score_curve(_read_labelled_scores(spark, data_dir), KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class at the 0.5 threshold."""
    return evaluation.confusion_matrix(_read_labelled_scores(spark, data_dir), KEYS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 at thresholds from 5% to 95% to help choose a cutoff."""
    return evaluation.threshold_sweep(_read_labelled_scores(spark, data_dir), KEYS)


def capture_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative share of responders and non-responders by descending score."""
    return evaluation.capture_curves(_build_score_curve(spark, data_dir), KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each model and dataset."""
    metrics = evaluation.compute_separation_metrics(
        _build_score_curve(spark, data_dir), KEYS
    )
    return metrics.selectExpr(
        *KEYS, "responders", "n_rows - responders AS non_responders", "auc"
    )


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Kolmogorov-Smirnov (KS) statistic and the score at which class separation peaks."""
    return evaluation.compute_ks_statistic(_build_score_curve(spark, data_dir), KEYS)


def top_tenth_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of each model's rows, ranked by score. These rows determine the top-decile lift."""
    ranked = top_fraction(
        _read_labelled_scores(spark, data_dir), KEYS, ["score", "id", "label"]
    )
    return ranked.selectExpr(
        *KEYS,
        "rank_no",
        f"id AS {DEFAULTS.id_column}",
        "score",
        f"label AS {DEFAULTS.label}",
    )


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard rounded metrics for each model and dataset."""
    metrics = evaluation.round_metrics(
        evaluation.metrics(_read_labelled_scores(spark, data_dir), KEYS)
    )
    return metrics.select(*KEYS, "n_rows", *evaluation.METRIC_DECIMAL_PLACES)


def metrics_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC, KS and top-decile lift per branch, regardless of branch size."""
    keys = [*KEYS, DEFAULTS.branch]
    metrics = evaluation.metrics(_read_labelled_scores(spark, data_dir, keys), keys)
    return metrics.select(*keys, "n_rows", "responders", "auc", "ks", "lift_top10")


def metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly metrics to monitor performance degradation."""
    scores = _read_labelled_scores(
        spark,
        data_dir,
        [MODEL, F.expr("trunc(DATE(scored_at), 'month') AS month_start")],
    )
    keys = [MODEL, "month_start"]
    metrics = evaluation.compute_separation_metrics(
        evaluation.score_curve(scores, keys), keys
    )
    return metrics.selectExpr(
        *keys,
        "n_rows",
        "responders / n_rows AS response_rate",
        "avg_score",
        "auc",
        "ks",
    )


def decile_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each logged score a decile within its model and dataset. Tied scores share a decile."""
    return deciles.with_deciles(
        _read_valid_scores(spark, data_dir).select(DEFAULTS.id_column, *KEYS, "score"),
        KEYS,
    )


def decile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gains table for each model and dataset."""
    return deciles.decile_table(_build_score_curve(spark, data_dir), KEYS)


def oot_in_validation_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation and out-of-time row counts and response rates within each model's validation deciles."""
    scores = _read_labelled_scores(spark, data_dir)
    validation, oot = (
        scores.filter(F.col(DATASET) == name) for name in (VALIDATION, OUT_OF_TIME)
    )
    return comparison.counts_in_baseline_deciles(
        validation, oot, [MODEL], names=("validation", "oot")
    )


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) between each model's validation and out-of-time scores."""
    scores = _read_valid_scores(spark, data_dir)
    validation, oot = (
        scores.filter(F.col(DATASET) == name) for name in (VALIDATION, OUT_OF_TIME)
    )
    return comparison.population_stability(
        validation, oot, [MODEL], names=("validation", "oot")
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean score with the response rate in ten fixed bins to detect overprediction."""
    return calibration_table(_read_labelled_scores(spark, data_dir), KEYS)


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a calibration mapping per model on validation scores, then apply it to the out-of-time scores."""
    validation = _read_labelled_scores(spark, data_dir).filter(
        F.col(DATASET) == VALIDATION
    )
    mapping = Recalibration.fit(
        validation, [MODEL], scratch_folder(spark, "recalibration")
    )
    oot = _read_valid_scores(spark, data_dir).filter(F.col(DATASET) == OUT_OF_TIME)
    return mapping.transform(
        oot.select(DEFAULTS.id_column, MODEL, "score", DEFAULTS.label)
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate models by validation AUC, flag the champion and include each model's out-of-time AUC."""
    aucs = evaluation.compute_separation_metrics(
        _build_score_curve(spark, data_dir), KEYS
    )
    return evaluation.build_leaderboard(aucs, MODEL, DATASET, VALIDATION, OUT_OF_TIME)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise model agreement and count the customers whose predicted class differs."""
    return comparison.model_agreement(
        _read_valid_scores(spark, data_dir), [DATASET], MODEL
    )


def approx_decile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's decile edges in a single pass, to a rank error of 0.1%."""
    return sketches.approx_decile_edges(_read_valid_scores(spark, data_dir), KEYS)


def approx_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC and KS in a single pass, both to within 0.002."""
    return sketches.approx_separation(
        sketches.class_quantiles(_read_labelled_scores(spark, data_dir), KEYS), KEYS
    )


def write_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a run report for the score log, then read it back and return its numeric values in long format."""
    empty_df = literal_table(
        spark, [], "report_table string, row_label string, measure string, value double"
    )
    report = write_score_log_report(
        read_table(spark, data_dir, "score_log"), scratch_folder(spark, "reports")
    )
    if report is None:
        return empty_df
    row_labels = {
        "decile": ["decile"],
        "confusion": ["actual", "predicted"],
        "run": ["champion"],
    }

    def unpivot_table(name: str) -> DataFrame:
        table = report.table(name)
        labels = row_labels.get(name.partition("_")[0], [MODEL])
        entries = ", ".join(
            f"'{measure}', DOUBLE({measure})"
            for measure in numeric_columns(table, *labels)
        )
        return table.selectExpr(
            f"'{name}'",
            f"concat_ws('', {', '.join(labels)})",
            f"explode(map({entries}))",
        )

    return functools.reduce(
        DataFrame.union, map(unpivot_table, report.table_names()), empty_df
    )
