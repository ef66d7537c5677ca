"""Single-pass approximations with known error. Sketches are small and mergeable, so they also support streaming."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takeup.functions.names import quoted
from takeup.functions.values import array_literal, as_double, nan_to_null
from takeup.operators.evaluation import compute_separation_metrics
from takeup.operators.profiling import aggregate_per_column
from takeup.session import limit_sketch_partitions

# Per-task sketches are merged in parallel into this many intermediate sketches before the final merge.
_SKETCH_BUNDLES = 256


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str], exact_up_to: int = 2**14
) -> DataFrame:
    """Estimate ``approx_distinct`` per column with a theta sketch, ignoring null and NaN.

    Counts up to ``exact_up_to`` are exact, and larger counts are never estimated below it. The relative standard
    error is ``1 / sqrt(exact_up_to)``, or 0.8% by default. Values of all types are counted by their 64-bit
    hashes, which treat 0.0 and -0.0 as equal.
    """
    lg_nom_entries = max(4, math.ceil(math.log2(exact_up_to)))
    if not columns:
        return aggregate_per_column(
            df, columns, lambda source, name: {"approx_distinct": "count(*)"}
        )

    def build_sketch(name: str) -> Column:
        value = nan_to_null(df, name)
        return F.expr(
            f"theta_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {lg_nom_entries})"
        ).alias(name)

    def build_agg_exprs(source: DataFrame, name: str) -> dict[str, str]:
        return {
            "approx_distinct": f"theta_sketch_estimate(theta_union_agg({quoted(name)}, {lg_nom_entries}))"
        }

    bucketed = limit_sketch_partitions(df).withColumn(
        "_bundle", F.spark_partition_id() % _SKETCH_BUNDLES
    )
    return aggregate_per_column(
        bucketed.groupBy("_bundle").agg(*map(build_sketch, columns)),
        columns,
        build_agg_exprs,
    )


def _accuracy(rank_error: float) -> int:
    """Return the ``percentile_approx`` accuracy that bounds the error at half of ``rank_error``."""
    return math.ceil(2 / rank_error)


def approx_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return each column's exact ``n_values`` and its ``approx_median``, accurate to within ``rank_error``."""

    def build_agg_exprs(source: DataFrame, name: str) -> dict[str, str]:
        value = as_double(source, name)
        median = f"percentile_approx({value}, 0.5, {_accuracy(rank_error)})"
        return {"n_values": f"count({value})", "approx_median": median}

    return aggregate_per_column(limit_sketch_partitions(df), columns, build_agg_exprs)


def approx_decile_edges(
    df: DataFrame, keys: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return the eleven decile edges of ``score`` per group: the exact min and max, and nine approximate quantiles."""
    percentiles = ", ".join(f"{i / 10}D" for i in range(1, 10))
    inner_edges = (
        f"percentile_approx(score, array({percentiles}), {_accuracy(rank_error)})"
    )
    edges = f"concat(array(min(score)), {inner_edges}, array(max(score)))"
    groups = (
        limit_sketch_partitions(df)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), F.expr(edges).alias("edges"))
    )
    exploded = groups.select("*", F.posexplode("edges").alias("edge_no", "edge"))
    return exploded.select(*keys, "edge_no", "n_rows", "edge")


def class_quantiles(
    scores: DataFrame, keys: Sequence[str], error: float = 0.002
) -> DataFrame:
    """Compute exact counts and evenly spaced per-class score quantiles for each group of labelled scores.

    The quantiles approximate each class's distribution to within ``error / 2``, regardless of skew or ties.
    Half of that error comes from the quantile spacing and half from the sketch.
    """
    n_points = math.ceil(2.5 / error)
    ranks = array_literal([(i + 0.5) / n_points for i in range(n_points)], "double")

    def build_quantile_expr(label: int) -> Column:
        return F.percentile_approx(
            F.expr(f"IF(label = {label}, score, NULL)"), ranks, 2 * n_points
        )

    return (
        limit_sketch_partitions(scores)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("exact_rows"),
            F.sum("label").alias("exact_responders"),
            F.array(build_quantile_expr(0), build_quantile_expr(1)).alias("quantiles"),
        )
    )


def approx_separation(quantiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``responders``, ``auc`` and ``ks`` from :func:`class_quantiles`, within its ``error``.

    The quantiles replace the original rows, so each group has at most a few thousand points.
    """
    group_keys = [*keys, "exact_rows", "exact_responders"]
    classes = quantiles.select(
        *group_keys, F.posexplode("quantiles").alias("label", "points")
    )
    points = classes.select(*group_keys, "label", F.explode("points").alias("score"))
    score_counts = points.groupBy(*group_keys, "score").agg(
        F.count("*").alias("n"), F.sum("label").alias("pos")
    )

    score_window = Window.partitionBy(*group_keys).orderBy(F.desc("score"))
    frames = {"cum": Window.currentRow, "total": Window.unboundedFollowing}
    curve = score_counts.withColumns(
        {
            f"{prefix}_{name}": F.sum(name).over(
                score_window.rowsBetween(Window.unboundedPreceding, end)
            )
            for prefix, end in frames.items()
            for name in ("n", "pos")
        }
    )
    exact_counts = F.expr("exact_rows AS n_rows"), F.expr(
        "exact_responders AS responders"
    )
    return compute_separation_metrics(curve, group_keys).select(
        *keys, *exact_counts, "auc", "ks"
    )
