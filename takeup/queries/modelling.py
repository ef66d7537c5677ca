"""Training, comparing and explaining response models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takeup.functions.classification import PREDICTED_CLASS_COL, PROBABILITY_COL
from takeup.operators import classifiers, evaluation, explanation
from takeup.operators.classifiers import CLASS_WEIGHT, Candidate
from takeup.operators.fitting import SingleClassError, fit_candidates
from takeup.operators.preparation import Preparation, PreparationModel
from takeup.operators.response_model import ResponseModel
from takeup.operators.sampling import SUBSET, stratified_split
from takeup.plans import train as training
from takeup.plans.audit import scores_side_by_side
from takeup.plans.end_to_end import run_all
from takeup.plans.prepare import run_preparation
from takeup.plans.report import DATASET, MODEL, VALIDATION
from takeup.plans.score import read_scores
from takeup.plans.workspace import Workspace
from takeup.settings import DEFAULTS
from takeup.sources.reports import Report
from takeup.sources.scratch import scratch_folder
from takeup.sources.tables import literal_table, read_table, table_path
from takeup.sources.versions import CsvSnapshotTable

ID, LABEL = DEFAULTS.id_column, DEFAULTS.label

# An analyst's shortlist of models that are easy to explain to a credit committee.
ANALYST_CANDIDATES = (
    Candidate(
        "strongly_penalised_logistic", classifiers.logistic(c=0.01).build, linear=True
    ),
    Candidate("shallow_tree", classifiers.decision_tree(depth=4).build),
    Candidate(
        "naive_bayes",
        lambda n, seed: NaiveBayes(modelType="gaussian", weightCol=CLASS_WEIGHT),
    ),
)


def _load_and_prepare(
    spark: SparkSession, data_dir: str, table_name: str = "offers_train"
) -> tuple[PreparationModel, DataFrame]:
    raw_df = read_table(spark, data_dir, table_name)
    preparation = Preparation().fit(raw_df)
    return preparation, preparation.transform(raw_df)


def _fit_on_all_rows(
    spark: SparkSession, data_dir: str, candidate: Candidate
) -> ResponseModel:
    preparation, prepared_df = _load_and_prepare(spark, data_dir)
    return fit_candidates(prepared_df, preparation, [candidate])[0]


def _score_out_of_time(
    spark: SparkSession, data_dir: str, candidate: Candidate
) -> DataFrame:
    model = _fit_on_all_rows(spark, data_dir, candidate)
    return model.score(read_table(spark, data_dir, "offers_oot")).select(
        ID, LABEL, PROBABILITY_COL, PREDICTED_CLASS_COL
    )


def _fit_on_split(
    preparation: PreparationModel, prepared_df: DataFrame, candidate: Candidate
) -> tuple[ResponseModel, DataFrame]:
    split_df = stratified_split(prepared_df)
    return (
        fit_candidates(
            split_df.filter(F.col(SUBSET) == "train"), preparation, [candidate]
        )[0],
        split_df,
    )


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the out-of-time data with a class-balanced logistic regression."""
    return _score_out_of_time(spark, data_dir, classifiers.logistic())


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the out-of-time data with a class-balanced decision tree of depth 8."""
    return _score_out_of_time(spark, data_dir, classifiers.decision_tree())


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the out-of-time data with a class-balanced random forest of 100 trees."""
    return _score_out_of_time(spark, data_dir, classifiers.random_forest())


def boosted_depth_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the out-of-time data with 100 boosted trees of depth 6."""
    return _score_out_of_time(spark, data_dir, classifiers.boosted_depth())


def boosted_leaf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the out-of-time data with 100 boosted trees of at most 32 leaves."""
    return _score_out_of_time(spark, data_dir, classifiers.boosted_leaf())


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response odds ratio for a one standard deviation increase in each numeric feature."""
    preparation, prepared_df = _load_and_prepare(spark, data_dir)
    try:
        (model,) = fit_candidates(
            prepared_df,
            preparation,
            [classifiers.logistic(tolerance=1e-12)],
            use_text=False,
        )
        ratios = explanation.odds_ratios(model, prepared_df)
    except SingleClassError:
        ratios = {}
    return literal_table(
        spark, ratios.items(), "feature_name string, odds_ratio double"
    )


def category_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odds ratio of each branch, occupation, channel and city tier, controlling for other features."""
    preparation, prepared_df = _load_and_prepare(spark, data_dir)
    try:
        (model,) = fit_candidates(prepared_df, preparation, [classifiers.logistic()])
    except SingleClassError:
        schema = "feature_name string, category string, n_rows bigint, responders bigint, odds_ratio double"
        return literal_table(spark, [], schema)
    return explanation.category_effects(model, prepared_df)


def boosting_auc_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact training and validation AUC after each boosting round, to show where performance plateaus."""
    model, split_df = _fit_on_split(
        *_load_and_prepare(spark, data_dir), classifiers.boosted_depth()
    )
    auc_df = explanation.auc_by_round(model, split_df, SUBSET)

    def get_subset_metric(subset: str, metric: str) -> Column:
        return F.max(F.when(F.col(SUBSET) == subset, F.col(metric)))

    return auc_df.groupBy("round_no").agg(
        *[
            get_subset_metric(subset, "n_rows").alias(f"n_{subset}")
            for subset in ("train", "validation")
        ],
        *[
            get_subset_metric(subset, "auc").alias(f"{subset}_auc")
            for subset in ("train", "validation")
        ],
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw feed before and after saving and reloading the model, and return both scores."""
    model = _fit_on_all_rows(spark, data_dir, classifiers.logistic())
    path = scratch_folder(spark, "model")
    model.save(spark, path)
    feed_df = read_table(spark, data_dir, "offers_feed")
    scores_df = scores_side_by_side(
        model, ResponseModel.load(spark, path), feed_df, "proba_before"
    )
    return scores_df.select(
        ID,
        "batch_date",
        "proba_before",
        F.col(PROBABILITY_COL).alias("proba_after"),
        PREDICTED_CLASS_COL,
    )


def wide_select_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune and log-transform the wide table's features, split it, fit the logistic model and score both subsets."""
    model, split_df = _fit_on_split(
        *_load_and_prepare(spark, data_dir, "offers_wide"), classifiers.logistic()
    )
    return model.score_prepared(split_df).select(ID, LABEL, SUBSET, PROBABILITY_COL)


def _run_candidate_comparison(
    spark: SparkSession, data_dir: str, candidates: Sequence[Candidate]
) -> training.Contest:
    """Compare candidates after a CSV round trip, so the data exactly matches the training job's input."""
    preparation, prepared_df = _load_and_prepare(spark, data_dir)
    reloaded_df = CsvSnapshotTable(spark, scratch_folder(spark, "prepared")).replace(
        prepared_df
    )
    return training.compare_candidates(
        stratified_split(reloaded_df), preparation, candidates
    )


def champion_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the champion and rank its features by permutation importance (drop in validation AUC)."""
    comparison = _run_candidate_comparison(
        spark, data_dir, classifiers.standard_candidates()
    )
    importance_df = explanation.permutation_importance(
        comparison.champion, comparison.split.filter(F.col(SUBSET) == "validation")
    )
    return importance_df.select(
        "feature_name",
        F.lit(comparison.champion.name).alias("champion"),
        *importance_df.columns[1:],
    )


def user_candidate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user-defined classifiers on the same split, save the best, and return their validation metrics."""
    comparison = _run_candidate_comparison(spark, data_dir, ANALYST_CANDIDATES)
    comparison.champion.save(spark, scratch_folder(spark, "champion"))
    return comparison.validation.summary(VALIDATION).withColumn(
        "is_champion", F.col(MODEL) == comparison.champion.name
    )


def _run_training_job(spark: SparkSession, data_dir: str) -> Report:
    workspace = Workspace(spark, scratch_folder(spark, "workspace"))
    run_preparation(
        workspace,
        table_path(data_dir, "offers_train"),
        table_path(data_dir, "offers_oot"),
    )
    return training.run_training(workspace)


def _union_validation_and_oot(
    report: Report, validation_table: str, oot_table: str
) -> DataFrame:
    df = report.table(validation_table)
    if oot_table in report.table_names():
        df = df.unionByName(report.table(oot_table))
    return df.withColumn("champion", F.lit(report.metadata()["champion"]))


def train_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training and return validation metrics for all five candidates and out-of-time metrics for the champion."""
    summary_df = _union_validation_and_oot(
        _run_training_job(spark, data_dir), "validation_summary", "oot_summary"
    )
    model_col = (
        F.when(F.col(DATASET) == VALIDATION, F.col(MODEL))
        .otherwise("champion")
        .alias(MODEL)
    )
    return summary_df.select(
        DATASET, model_col, "champion", "n_rows", *evaluation.METRIC_DECIMAL_PLACES
    )


def champion_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the champion's gains and lift by decile."""
    deciles_df = _union_validation_and_oot(
        _run_training_job(spark, data_dir), "decile_validation", "decile_oot"
    )
    dataset_window = Window.partitionBy(DATASET)
    return deciles_df.select(
        DATASET,
        "decile",
        "champion",
        F.sum("cnt").over(dataset_window).alias("total_rows"),
        F.sum("responders").over(dataset_window).alias("total_responders"),
        *deciles_df.drop(DATASET, MODEL, "decile", "champion").columns,
    )


def prepare_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preparation, training and scoring via intermediate files, and return the scored out-of-time rows."""
    workspace = Workspace(spark, scratch_folder(spark, "workspace"))
    scores_dir = run_all(
        workspace,
        table_path(data_dir, "offers_train"),
        table_path(data_dir, "offers_oot"),
    )
    champion_col = F.lit(workspace.last_run(training.STAGE).facts["champion"]).alias(
        "champion"
    )
    return read_scores(spark, scores_dir).select(
        ID, LABEL, champion_col, PROBABILITY_COL, PREDICTED_CLASS_COL
    )
