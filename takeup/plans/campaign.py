"""Build and export the target list for a campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takeup.functions.classification import PROBABILITY_COL
from takeup.functions.lending import is_eligible
from takeup.operators.ranking import top_fraction
from takeup.plans.current_scores import score_precedence
from takeup.plans.score import Scorer
from takeup.sources import files
from takeup.sources.csv import read_written_csv, write_csv
from takeup.sources.scratch import materialize
from takeup.sources.versions import max_per_key


def target_list(feed: DataFrame, scorer: Scorer, denominator: int = 10) -> DataFrame:
    """Return the top ``1 / denominator`` by score of customers whose latest record is eligible, ranked from 1."""
    settings = scorer.settings
    flagged = feed.withColumn(
        "_eligible", F.coalesce(is_eligible(feed, settings), F.lit(False))
    )
    scored = scorer.score(flagged, carried=["_eligible"])
    latest = max_per_key(
        scored, settings.id_column, [*score_precedence(settings), "_eligible"]
    )
    eligible = materialize(
        latest.filter("_eligible").select(settings.id_column, PROBABILITY_COL)
    )
    ranked = top_fraction(
        eligible, [], [PROBABILITY_COL, settings.id_column], denominator
    )
    return ranked.select(settings.id_column, "rank_no", PROBABILITY_COL)


def write_target_list(
    feed: DataFrame, scorer: Scorer, parent_dir: str, denominator: int = 10
) -> tuple[str, DataFrame]:
    """Write :func:`target_list` as CSV to a new directory under ``parent_dir`` and return its path and rows."""
    targets = target_list(feed, scorer, denominator)
    output_dir = files.new_run_folder(parent_dir)
    write_csv(targets, output_dir)
    return output_dir, read_written_csv(feed.sparkSession, output_dir, targets.schema)
