"""Batch scoring of new customers with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takeup.functions.classification import PREDICTED_CLASS_COL, PROBABILITY_COL
from takeup.functions.names import quoted
from takeup.functions.values import array_literal
from takeup.operators import explanation
from takeup.operators.evaluation import CONFUSION_CELLS, METRIC_DECIMAL_PLACES
from takeup.operators.profiling import COLUMN_NO, column_name, unpivot_columns
from takeup.plans.backlog import BacklogScorer
from takeup.plans.campaign import write_target_list
from takeup.plans.current_scores import CurrentScores
from takeup.plans.score import Scorer, load_scorer, read_scores, run_scoring
from takeup.plans.workspace import Workspace
from takeup.settings import DEFAULTS
from takeup.sources.scratch import scratch_folder
from takeup.sources.tables import read_table, table_path

ID = DEFAULTS.id_column
DAY = DEFAULTS.delivered_on


def _load_feed_and_scorer(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Scorer]:
    return read_table(spark, data_dir, "offers_feed"), load_scorer(
        spark, table_path(data_dir, "saved_model")
    )


def align_to_saved_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the feed to the saved model's feature schema and unpivot to one row per input row and feature."""
    feed_df, scorecard = _load_feed_and_scorer(spark, data_dir)
    terms = scorecard.features()
    return unpivot_columns(
        scorecard.align(feed_df), [quoted(term.feature_name) for term in terms], ID, DAY
    ).select(
        ID,
        DAY,
        F.get(
            array_literal([term.feature_no for term in terms], "bigint"), COLUMN_NO
        ).alias("feature_no"),
        column_name([term.feature_name for term in terms], alias="feature_name"),
        "value",
    )


def score_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the unlabelled feed, and return the persisted scores."""
    workspace = Workspace(spark, scratch_folder(spark, "workspace"))
    run = run_scoring(
        workspace,
        table_path(data_dir, "saved_model"),
        table_path(data_dir, "offers_feed"),
    )
    return read_scores(spark, run.folder).select(
        ID, DAY, PROBABILITY_COL, PREDICTED_CLASS_COL
    )


def score_labelled_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the labelled out-of-time table, and return one row of counts and metrics."""
    workspace = Workspace(spark, scratch_folder(spark, "workspace"))
    run = run_scoring(
        workspace,
        table_path(data_dir, "saved_model"),
        table_path(data_dir, "offers_oot"),
    )
    metrics_df = run.assessment.measures.agg(
        F.lit(run.n_scored).cast("long").alias("n_scored"),
        *[
            F.max(name).alias(name)
            for name in ("n_rows", *CONFUSION_CELLS, *METRIC_DECIMAL_PLACES)
        ],
    )
    return metrics_df.fillna(
        0, ["n_rows", *CONFUSION_CELLS, "precision", "recall", "f1"]
    )


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's top three positive feature contributions as reason codes for agents and auditors."""
    feed_df, scorecard = _load_feed_and_scorer(spark, data_dir)
    return explanation.score_reasons(scorecard, feed_df).drop(DEFAULTS.extracted_at)


def resume_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the older half of the batches, resume with the rest, and aggregate the stored scores by batch date."""
    backlog = BacklogScorer(
        *_load_feed_and_scorer(spark, data_dir), scratch_folder(spark, "backlog")
    )
    pending_dates = backlog.pending()
    backlog.score(pending_dates[: len(pending_dates) // 2])
    backlog.score()
    return (
        backlog.scores()
        .groupBy(DAY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(ID).alias("n_customers"),
            F.sum(PREDICTED_CLASS_COL).alias("n_predicted"),
            F.avg(PROBABILITY_COL).alias("avg_proba"),
        )
    )


def _build_current_scores(spark: SparkSession, data_dir: str) -> CurrentScores:
    """Backfill a new table with scores from all earlier batches, then upsert the latest as a daily run would."""
    feed_df, scorer = _load_feed_and_scorer(spark, data_dir)
    table = CurrentScores(spark, scratch_folder(spark, "current-scores"))
    scored_df, (latest_date,) = scorer.score(feed_df), feed_df.agg(F.max(DAY)).first()
    table.upsert(scored_df.filter(F.col(DAY) < latest_date))
    table.upsert(scored_df.filter(F.col(DAY) == latest_date))
    return table


def upsert_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scored batches into a persisted table and return each customer's latest score."""
    return (
        _build_current_scores(spark, data_dir)
        .scores.read()
        .select(*DEFAULTS.row_keys, PROBABILITY_COL, PREDICTED_CLASS_COL)
    )


def merge_late_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving responses into the current scores table and return the result."""
    merged_df = _build_current_scores(spark, data_dir).merge_responses(
        read_table(spark, data_dir, "offer_outcomes")
    )
    return merged_df.select(
        ID, PROBABILITY_COL, PREDICTED_CLASS_COL, DEFAULTS.label, DEFAULTS.reported_at
    )


def campaign_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the campaign target list: the top 10% of currently eligible customers by score."""
    _, targets_df = write_target_list(
        *_load_feed_and_scorer(spark, data_dir), scratch_folder(spark, "campaign")
    )
    return targets_df
