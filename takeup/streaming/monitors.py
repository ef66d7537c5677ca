"""Streaming data quality and model quality metrics.

The state is a few aggregates or one sketch per day or model. It stays small without a watermark, so
late-arriving rows always count towards their event date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from takeup.functions.classification import confusion_rates
from takeup.functions.lending import is_eligible, is_heavily_indebted
from takeup.functions.values import as_double
from takeup.operators.evaluation import confusion_counts, labelled_scores
from takeup.operators.sketches import approx_separation, class_quantiles
from takeup.settings import DEFAULTS, Settings
from takeup.streaming.runner import StreamOutput


def monitor_feed(
    feed: DataFrame, output: StreamOutput, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Track the standard diagnostics per extraction day. A row is late if delivered over a day after extraction."""
    extract_day = F.col(settings.extracted_at).cast("date")
    avg_columns = {
        "avg_offer": settings.offer_amount,
        "avg_irr": settings.interest_rate,
        "avg_foir": settings.obligation_ratio,
        "avg_salary": settings.salary,
    }
    daily_metrics = feed.groupBy(extract_day.alias("extract_day")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.datediff(settings.delivered_on, extract_day) > 1).alias("n_late"),
        F.count_if(is_eligible(feed, settings)).alias("rows_kept"),
        F.count_if(is_heavily_indebted(feed, settings)).alias("high_foir_cnt"),
        F.expr(f"count_if({as_double(feed, settings.salary)} IS NULL) AS miss_salary"),
        *[
            F.expr(f"avg({as_double(feed, name)}) AS {alias}")
            for alias, name in avg_columns.items()
        ],
    )
    return output.refresh(daily_metrics)


def monitor_confusion(
    score_log: DataFrame,
    output: StreamOutput,
    keys: Sequence[str] = ("model_name",),
    scored_at: str = "scored_at",
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Track confusion matrix counts, precision and recall per ``keys`` and ``score_day``."""
    scores = labelled_scores(
        score_log,
        [*keys, F.col(scored_at).cast("date").alias("score_day")],
        settings=settings,
    )
    counts = scores.groupBy(*keys, "score_day").agg(
        *confusion_counts(settings.threshold)
    )
    rates = confusion_rates()
    return output.refresh(
        counts.withColumns({name: rates[name] for name in ("precision", "recall")})
    )


def monitor_separation(
    score_log: DataFrame,
    output: StreamOutput,
    keys: Sequence[str] = ("model_name", "dataset"),
    error: float = 0.002,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Track exact counts and approximate AUC and KS (within ``error``) over all labelled scores so far."""
    quantiles = class_quantiles(
        labelled_scores(score_log, keys, settings=settings), keys, error
    )
    return output.refresh(quantiles, lambda batch_df: approx_separation(batch_df, keys))
