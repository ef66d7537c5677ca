"""Score the streaming feed and count leads per branch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from takeup.functions.classification import PREDICTED_CLASS_COL, PROBABILITY_COL
from takeup.plans.score import Scorer
from takeup.streaming.runner import StreamOutput


def score_feed(feed: DataFrame, scorer: Scorer, output: StreamOutput) -> StreamingQuery:
    """Preprocess and score each feed row as in batch scoring, and append it to the table. The query is stateless."""
    return output.append(scorer.score(feed))


def count_branch_leads(
    feed: DataFrame, scorer: Scorer, output: StreamOutput
) -> StreamingQuery:
    """Track ``n_customers``, ``n_leads`` and ``max_proba`` per branch. A lead is a customer ever predicted to respond.

    Deduplication state is keyed by branch, customer and role, so a very large branch does not cause skew.
    Each micro-batch looks up only its own customers and writes only the branches it has rows for.
    """
    branch = scorer.settings.branch
    id_column = scorer.settings.id_column
    scored_df = scorer.score(
        feed.withColumn("_branch", F.col(branch)), carried=["_branch"]
    )
    roles = F.expr(
        f"IF({PREDICTED_CLASS_COL} = 1, array('customer', 'lead'), array('customer'))"
    )
    deduped_df = scored_df.select(
        "_branch", id_column, F.explode(roles).alias("role")
    ).dropDuplicates()
    events = deduped_df.unionByName(
        scored_df.select("_branch", PROBABILITY_COL), allowMissingColumns=True
    )
    branch_metrics = events.groupBy(F.col("_branch").alias(branch)).agg(
        F.expr("count_if(role = 'customer') AS n_customers"),
        F.expr("count_if(role = 'lead') AS n_leads"),
        F.max(PROBABILITY_COL).alias("max_proba"),
    )
    return output.merge_rising(branch_metrics, branch)
