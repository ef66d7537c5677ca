"""Score comparison across models (agreement) and over time (drift)."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from takeup.functions.names import quoted
from takeup.functions.values import array_literal, double_literal, text_literal
from takeup.operators.correlation import pearson
from takeup.operators.deciles import with_baseline_deciles
from takeup.operators.evaluation import score_curve
from takeup.operators.profiling import column_name
from takeup.settings import DEFAULTS, Settings

# Scores are pivoted to one row per customer, so this limits the row width.
MAX_MODELS = 1_000

# Lower bound on a decile's share in the PSI. An empty decile would otherwise make the logarithm infinite.
MIN_SHARE = 0.0001


def model_agreement(
    df: DataFrame, keys: Sequence[str], model_col: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ``score`` correlation and selection overlap for each model pair, over customers scored by both.

    If a customer has several rows for a model, the highest score is used. A single shuffle pivots the scores
    to one row per customer, and the pairwise comparisons are then pre-aggregated within each partition.
    """
    model_names = sorted(
        name for (name,) in df.select(model_col).distinct().take(MAX_MODELS + 1)
    )
    if len(model_names) > MAX_MODELS:
        raise ValueError(f"cannot compare more than {MAX_MODELS} models at once")
    max_scores_sql = ", ".join(
        f"max(IF({quoted(model_col)} = {text_literal(name)}, score, NULL))"
        for name in model_names
    )
    scores_array = F.expr(f"CAST(array({max_scores_sql}) AS ARRAY<DOUBLE>) AS scores")
    pivoted_df = df.groupBy(*keys, quoted(settings.id_column)).agg(scores_array)

    model_pairs = [
        {"a": a, "b": b} for a, b in itertools.combinations(range(len(model_names)), 2)
    ]
    score_pairs_df = (
        pivoted_df.select(
            *keys,
            "scores",
            F.inline(array_literal(model_pairs, "struct<a int, b int>")),
        )
        .selectExpr("* EXCEPT (scores)", "scores[a] AS score_a", "scores[b] AS score_b")
        .filter("score_a IS NOT NULL AND score_b IS NOT NULL")
    )
    selected_by_a, selected_by_b = (
        f"score_{side} >= {double_literal(settings.threshold)}" for side in "ab"
    )
    agreement_df = score_pairs_df.groupBy(*keys, "a", "b").agg(
        F.expr("count(*) AS n_customers"),
        pearson("score_a", "score_b"),
        F.expr(f"count_if({selected_by_a} AND {selected_by_b}) AS n_both"),
        F.expr(f"count_if({selected_by_a} AND NOT {selected_by_b}) AS n_only_a"),
        F.expr(f"count_if({selected_by_b} AND NOT {selected_by_a}) AS n_only_b"),
    )
    named_df = agreement_df.withColumns(
        {side: column_name(model_names, side) for side in "ab"}
    )
    return named_df.withColumnsRenamed({"a": "model_a", "b": "model_b"})


def counts_in_baseline_deciles(
    baseline_df: DataFrame,
    later_df: DataFrame,
    keys: Sequence[str],
    names: tuple[str, str] = ("baseline", "later"),
) -> DataFrame:
    """Bin two sets of labelled scores by the baseline's deciles to check decile stability.

    Returns ``cnt``, ``share`` and ``rate`` per group and decile for each set, prefixed with its entry in ``names``.
    """
    side_filters = dict(zip(names, ("NOT is_later", "is_later")))
    combined_df = baseline_df.selectExpr("*", "false AS is_later").unionByName(
        later_df.selectExpr("*", "true AS is_later")
    )
    deciles_df = (
        with_baseline_deciles(combined_df, score_curve(baseline_df, keys), keys)
        .groupBy(*keys, "decile")
        .agg(
            *[
                F.expr(f"count_if({condition}) AS {side}_cnt")
                for side, condition in side_filters.items()
            ],
            *[
                F.expr(f"avg(label) FILTER (WHERE {condition}) AS {side}_rate")
                for side, condition in side_filters.items()
            ],
        )
    )
    group_window = Window.partitionBy(*keys)
    return deciles_df.select(
        *keys,
        "decile",
        *[f"{side}_cnt" for side in side_filters],
        *[
            F.try_divide(f"{side}_cnt", F.sum(f"{side}_cnt").over(group_window)).alias(
                f"{side}_share"
            )
            for side in side_filters
        ],
        *[f"{side}_rate" for side in side_filters],
    )


def population_stability(
    baseline_df: DataFrame,
    later_df: DataFrame,
    keys: Sequence[str],
    names: tuple[str, str] = ("baseline", "later"),
) -> DataFrame:
    """Compute the population stability index (PSI) of ``score`` over the baseline's deciles.

    Returns both row counts, ``n_deciles`` and ``psi`` per group. The PSI is 0 when the decile shares are
    equal, and null for a group with no rows in ``later_df``. Labels are ignored.
    """
    score_dfs = [
        df.select(*keys, "score", F.lit(0).alias("label"))
        for df in (baseline_df, later_df)
    ]
    baseline_share, later_share = (
        F.greatest(f"{name}_share", F.lit(MIN_SHARE)) for name in names
    )
    return (
        counts_in_baseline_deciles(*score_dfs, keys, names)
        .groupBy(*keys)
        .agg(
            *[F.sum(f"{name}_cnt").alias(f"{name}_rows") for name in names],
            F.count("*").cast("int").alias("n_deciles"),
            F.when(
                F.sum(f"{names[1]}_cnt") > 0,
                F.sum(
                    (later_share - baseline_share) * F.log(later_share / baseline_share)
                ),
            ).alias("psi"),
        )
    )
