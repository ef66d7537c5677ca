"""Exact binary classification metrics for any number of groups of any size.

:func:`labelled_scores` projects a DataFrame onto the schema used here. :func:`score_curve` then aggregates it
to one row per distinct score with cumulative counts, from which the metrics are simple aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takeup.functions.classification import confusion_rates, has_label
from takeup.functions.names import quoted
from takeup.functions.values import array_literal, double_literal
from takeup.operators.joins import LookupTable, estimate_size_bytes
from takeup.operators.ranking import RANGE, running_totals
from takeup.settings import DEFAULTS, Settings
from takeup.sources.scratch import materialize, materialize_with_metrics

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")

# Reported metrics and the number of decimal places each is rounded to.
METRIC_DECIMAL_PLACES = {
    "auc": 4,
    "accuracy": 4,
    "precision": 4,
    "recall": 4,
    "f1": 4,
    "ks": 4,
    "lift_top10": 2,
}


def has_score(score: str = "score") -> Column:
    """Return a condition that is true when the score is neither null nor NaN."""
    return F.expr(f"{quoted(score)} IS NOT NULL AND NOT isnan({quoted(score)})")


def labelled_scores(
    df: DataFrame,
    keys: Sequence[str | Column] = (),
    score: str = "score",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select ``keys``, ``id``, ``score`` and ``label`` from the rows that have both a score and a label."""
    return df.filter(has_label(settings.label) & has_score(score)).select(
        *keys,
        F.expr(f"{quoted(settings.id_column)} AS id"),
        F.expr(f"CAST({quoted(score)} AS DOUBLE) AS score"),
        F.expr(f"CAST({quoted(settings.label)} AS BIGINT) AS label"),
    )


def _count_outcomes(scores_df: DataFrame, *columns: str) -> DataFrame:
    return scores_df.groupBy(*columns).agg(
        F.expr("count(*) AS n"), F.expr("sum(label) AS pos")
    )


def score_curve(
    scores_df: DataFrame, keys: Sequence[str], read_once: bool = False
) -> DataFrame:
    """Aggregate to one row per group and distinct score, so ties are counted together and cannot cause skew.

    ``n`` is the row count and ``pos`` the responder count. ``cum_n`` and ``cum_pos`` also include all higher
    scores, and ``total_n`` and ``total_pos`` are group totals. A lightweight scan precedes the main one. If the
    scores are expensive to compute, set ``read_once`` to materialise their counts and scan those instead.
    """
    counts_df = _count_outcomes(scores_df, *keys, "score")
    if read_once:
        return running_totals(materialize(counts_df), keys, ["score"], ["n", "pos"])
    return running_totals(counts_df, keys, ["score"], ["n", "pos"], source=scores_df)


def confusion_counts(threshold: float = DEFAULTS.threshold) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn`` over labelled scores."""
    predicted_positive = f"score >= {double_literal(threshold)}"
    return [
        F.expr(f"count_if(label = 1 AND {predicted_positive}) AS tp"),
        F.expr(f"count_if(label = 0 AND {predicted_positive}) AS fp"),
        F.expr(f"count_if(label = 1 AND NOT {predicted_positive}) AS fn"),
        F.expr(f"count_if(label = 0 AND NOT {predicted_positive}) AS tn"),
    ]


def confusion_cells(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each row of confusion counts into four rows of ``actual``, ``predicted`` and ``n``."""
    return counts_df.select(
        *keys,
        F.expr(
            "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)"
        ),
    )


def confusion_matrix(
    scores_df: DataFrame, keys: Sequence[str], threshold: float = DEFAULTS.threshold
) -> DataFrame:
    """Return the confusion matrix as four rows per group, by actual and predicted class. Empty cells have count 0."""
    return confusion_cells(
        scores_df.groupBy(*keys).agg(*confusion_counts(threshold)), keys
    )


def threshold_sweep(
    scores_df: DataFrame,
    keys: Sequence[str],
    threshold_pcts: Sequence[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute confusion counts and rates per group at each threshold, given as a percentage.

    Rows are pre-aggregated by the highest threshold they meet, so only the counts are exploded per threshold.
    """
    when_clauses = " ".join(
        f"WHEN score >= {double_literal(p / 100)} THEN {p}"
        for p in sorted(threshold_pcts, reverse=True)
    )
    bins_df = scores_df.groupBy(
        *keys, "label", F.expr(f"CASE {when_clauses} ELSE -1 END AS passed")
    ).agg(F.count("*").alias("n"))
    exploded_df = bins_df.withColumn(
        "threshold_pct", F.explode(array_literal(threshold_pcts, "int"))
    )
    counts_df = exploded_df.groupBy(*keys, "threshold_pct").agg(
        F.expr("sum(IF(label = 1 AND passed >= threshold_pct, n, 0)) AS tp"),
        F.expr("sum(IF(label = 0 AND passed >= threshold_pct, n, 0)) AS fp"),
        F.expr("sum(IF(label = 1 AND passed < threshold_pct, n, 0)) AS fn"),
        F.expr("sum(IF(label = 0 AND passed < threshold_pct, n, 0)) AS tn"),
    )
    return counts_df.withColumns(confusion_rates())


def capture_curves(curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the cumulative share of responders and non-responders at or above each score."""
    return curve_df.select(
        *keys,
        "score",
        F.expr("n AS cnt"),
        F.expr("cum_n AS cum_rows"),
        F.expr("try_divide(cum_pos, total_pos) AS cum_event"),
        F.expr("try_divide(cum_n - cum_pos, total_n - total_pos) AS cum_non_event"),
    )


# Pair counts are products of row counts, so they would overflow a bigint at a few billion rows.
_TOTAL_PAIRS_SQL = "(CAST(sum(pos) AS DOUBLE) * sum(n - pos))"


def _scaled_ks_distance_sql(sql_type: str) -> str:
    """Return SQL for the distance between the two capture curves, multiplied by the total pair count."""
    return f"abs(CAST(cum_pos AS {sql_type}) * total_n - CAST(cum_n AS {sql_type}) * total_pos)"


def _separation_aggregates() -> list[Column]:
    return [
        F.expr("coalesce(sum(n), 0) AS n_rows"),
        F.expr("coalesce(sum(pos), 0) AS responders"),
        F.expr("try_divide(sum(score * n), sum(n)) AS avg_score"),
        F.expr(
            f"try_divide(sum((n - pos) * (cum_pos - pos / 2)), {_TOTAL_PAIRS_SQL}) AS auc"
        ),
        F.expr(
            f"try_divide(max({_scaled_ks_distance_sql('DOUBLE')}), {_TOTAL_PAIRS_SQL}) AS ks"
        ),
    ]


def compute_separation_metrics(curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``responders``, ``avg_score``, ``auc`` and ``ks`` per group.

    Tied pairs count half towards the AUC. AUC and KS are null for single-class groups.
    """
    return curve_df.groupBy(*keys).agg(*_separation_aggregates())


def compute_auc_from_ranges(ranges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and the exact ``auc`` per group from one row per ``RANGE``, numbered by descending score.

    Each range has ``n`` rows, ``pos`` responders and ``won`` concordant pairs within the range. Concordant
    pairs across ranges are derived from these counts.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(RANGE)
    return (
        ranges_df.withColumn(
            "above", F.sum("pos").over(cumulative_window) - F.col("pos")
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr(
                f"try_divide(sum(won + DOUBLE(n - pos) * above), {_TOTAL_PAIRS_SQL}) AS auc"
            ),
        )
    )


def compute_ks_statistic(curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the KS statistic, the highest score that attains it exactly, and the row count at or above that score."""
    peaks_df = curve_df.groupBy(*keys).agg(
        F.expr(
            f"max(struct({_scaled_ks_distance_sql('DECIMAL(18)')} AS gap, score, cum_n)) AS peak"
        ),
        F.expr(f"{_TOTAL_PAIRS_SQL} AS pairs"),
    )
    return peaks_df.select(
        *keys,
        F.expr("try_divide(CAST(peak.gap AS DOUBLE), pairs) AS ks"),
        F.expr("IF(pairs > 0, peak.score, NULL) AS ks_score"),
        F.expr("IF(pairs > 0, peak.cum_n, NULL) AS rows_at_or_above"),
    )


def _count_responders_at_cutoff(
    scores_df: DataFrame, keys: Sequence[str], cutoff_lookup: LookupTable, n_tied: int
) -> DataFrame:
    """Count the responders at each group's cutoff score that fall within the top 10%.

    Ties are broken by id, then with non-responders first.
    """
    tied_df = cutoff_lookup.attach(scores_df, [*keys, "score"])
    group_cols = [*keys, "places_left"]
    order_cols = ["score", "id"]
    cumulative_df = running_totals(
        _count_outcomes(tied_df, *group_cols, *order_cols),
        group_cols,
        order_cols,
        ["n", "pos"],
        tied_df,
        n_tied,
    )
    return cumulative_df.select(
        *keys, F.expr("greatest(0, least(pos, places_left - (cum_n - pos))) AS top_pos")
    )


def metrics(
    scores_df: DataFrame,
    keys: Sequence[str],
    threshold: float = DEFAULTS.threshold,
    curve_df: DataFrame | None = None,
) -> DataFrame:
    """Compute ``n_rows``, ``responders``, confusion counts and all reported metrics per group, without rounding.

    ``lift_top10`` is the response rate of the top 10% by score divided by that of the group. Individual rows
    are read only when the 10% cutoff falls within a tie. Pass ``curve_df`` to reuse a precomputed score curve.
    """
    curve_df = score_curve(scores_df, keys) if curve_df is None else curve_df
    predicted_positive = f"score >= {double_literal(threshold)}"
    top_n = "(total_n div 10)"
    spans_cutoff = f"pos > 0 AND cum_n - n < {top_n} AND {top_n} < cum_n"
    summary_df = curve_df.groupBy(*keys).agg(
        *_separation_aggregates(),
        F.expr(f"coalesce(sum(pos) FILTER (WHERE {predicted_positive}), 0) AS tp"),
        F.expr(f"coalesce(sum(n - pos) FILTER (WHERE {predicted_positive}), 0) AS fp"),
        F.expr(f"coalesce(sum(pos) FILTER (WHERE cum_n <= {top_n}), 0) AS top_pos"),
        F.expr(f"max(score) FILTER (WHERE {spans_cutoff}) AS cut_score"),
        F.expr(
            f"max({top_n} - (cum_n - n)) FILTER (WHERE {spans_cutoff}) AS places_left"
        ),
        F.expr(f"max(n) FILTER (WHERE {spans_cutoff}) AS n_tied"),
    )
    summary_df, observed_metrics = materialize_with_metrics(
        summary_df, n_bytes=estimate_size_bytes(), n_tied=F.sum("n_tied")
    )

    if observed_metrics["n_tied"]:
        cutoffs_df = summary_df.filter("cut_score IS NOT NULL").select(
            *keys, F.expr("cut_score AS score"), "places_left"
        )
        tied_responders_df = _count_responders_at_cutoff(
            scores_df,
            keys,
            LookupTable(cutoffs_df, observed_metrics["n_bytes"]),
            observed_metrics["n_tied"],
        )
        passthrough_aggs = [
            F.max(name).alias(name)
            for name in ("n_rows", "responders", "auc", "ks", "tp", "fp")
        ]
        combined_df = summary_df.unionByName(
            tied_responders_df, allowMissingColumns=True
        )
        summary_df = combined_df.groupBy(*keys).agg(
            *passthrough_aggs, F.sum("top_pos").alias("top_pos")
        )

    lift = F.expr(
        "try_divide(CAST(top_pos AS DOUBLE) * n_rows, CAST(n_rows div 10 AS DOUBLE) * responders)"
    )
    counts_df = summary_df.selectExpr(
        "*", "responders - tp AS fn", "n_rows - responders - fp AS tn"
    )
    metrics_df = counts_df.withColumns({**confusion_rates(), "lift_top10": lift})
    return metrics_df.select(
        *keys, "n_rows", "responders", *CONFUSION_CELLS, *METRIC_DECIMAL_PLACES
    )


def round_metrics(metrics_df: DataFrame) -> DataFrame:
    """Round the reported metrics present in ``metrics_df`` using half-even rounding."""
    return metrics_df.withColumns(
        {
            name: F.bround(name, decimals)
            for name, decimals in METRIC_DECIMAL_PLACES.items()
            if name in metrics_df.columns
        }
    )


def leaderboard_sort_order(
    auc_col: str, model_col: str, candidate_order: Sequence[str] | None = None
) -> list[Column]:
    """Return sort expressions for descending AUC (nulls last), then ``candidate_order`` if given or else model name."""
    tiebreaker = (
        F.array_position(array_literal(candidate_order, "string"), F.col(model_col))
        if candidate_order
        else model_col
    )
    return [F.desc_nulls_last(auc_col), F.asc(tiebreaker)]


def build_leaderboard(
    auc_df: DataFrame,
    model_col: str,
    dataset_col: str,
    validation_name: str,
    out_of_time_name: str,
) -> DataFrame:
    """Rank the models that have validation scores by rounded validation AUC. Rank 1 is the champion."""
    is_validation = F.col(dataset_col) == validation_name
    models_df = (
        round_metrics(auc_df)
        .groupBy(model_col)
        .agg(
            F.max(F.when(is_validation, F.col("auc"))).alias("validation_auc"),
            F.max(F.when(F.col(dataset_col) == out_of_time_name, F.col("auc"))).alias(
                "oot_auc"
            ),
            F.bool_or(is_validation).alias("validated"),
        )
    )
    # An unpartitioned window is safe because there is only one row per model.
    rank = F.row_number().over(
        Window.orderBy(*leaderboard_sort_order("validation_auc", model_col))
    )
    ranked_df = models_df.filter("validated").select(
        model_col, rank.alias("rank_no"), "validation_auc", "oot_auc"
    )
    return ranked_df.withColumn("is_champion", F.col("rank_no") == 1)
