"""Exact quantiles and deciles, computed from cumulative counts (see ``evaluation.score_curve``).

With a group's n scores sorted ascending and indexed from 0, bin edge i is at position i(n - 1)/10. A score's
decile is 10 minus the number of distinct edges strictly below it, excluding the lowest edge. Decile 10 therefore
holds the lowest scores, tied scores share a decile, and heavy ties produce fewer than ten deciles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from takeup.operators.evaluation import score_curve
from takeup.operators.joins import LookupTable

DECILES = 10

_LAST_POSITION = "(total_n - 1)"
_ROWS_BELOW = "(total_n - cum_n)"


def quantile(numerator: int, denominator: int) -> Column:
    """Return an exact quantile aggregate over a score curve, interpolating linearly between adjacent scores."""
    position = f"({numerator} * {_LAST_POSITION})"
    lower = f"max(score) FILTER (WHERE {_ROWS_BELOW} <= {position} div {denominator})"
    upper = f"max(score) FILTER (WHERE {_ROWS_BELOW} <= ({position} + {denominator - 1}) div {denominator})"
    fraction = f"pmod(max({position}), {denominator}) / {denominator}"
    return F.expr(f"{lower} + ({upper} - {lower}) * ({fraction})")


def decile_bands(curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``cnt``, ``responders``, ``score_sum``, ``min_value`` and ``max_value`` per group and ``decile``.

    Deciles are assigned from score positions using integer arithmetic. Edge values are never computed,
    so floating-point rounding cannot move a score into another decile.
    """
    span = f"greatest({_LAST_POSITION}, 1)"
    edge_counts_df = curve_df.selectExpr(
        "*",
        f"({DECILES} * {_ROWS_BELOW} + {span} - 1) div {span} AS edges_below",
        f"({DECILES} * ({_ROWS_BELOW} + n - 1)) div {span} + 1 AS edges_reached",
    )
    bins_df = edge_counts_df.groupBy(*keys, "edges_below").agg(
        F.expr("sum(greatest(edges_reached - edges_below - 1, 0)) AS repeated_edges"),
        F.expr("sum(n) AS cnt"),
        F.expr("sum(pos) AS responders"),
        F.expr("sum(score * n) AS score_sum"),
        F.expr("min(score) AS min_value"),
        F.expr("max(score) AS max_value"),
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("edges_below")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    distinct_edges_below = F.col("edges_below") - F.sum("repeated_edges").over(
        preceding_window
    )
    deciles_df = bins_df.withColumn(
        "decile", (DECILES - F.coalesce(distinct_edges_below - 1, F.lit(0))).cast("int")
    )
    return deciles_df.groupBy(*keys, "decile").agg(
        *[F.sum(name).alias(name) for name in ("cnt", "responders", "score_sum")],
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def decile_table(curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a gains table per group. ``lift`` is a decile's rate divided by the unweighted mean of the decile rates."""
    group_window = Window.partitionBy(*keys)
    cumulative_responders = F.sum("responders").over(group_window.orderBy("decile"))
    deciles_df = decile_bands(curve_df, keys).selectExpr(
        "*", "responders / cnt AS response_rate"
    )
    return deciles_df.select(
        *keys,
        "decile",
        "cnt",
        "responders",
        F.expr("score_sum / cnt AS avg_score"),
        "response_rate",
        cumulative_responders.alias("cumulative_responders"),
        F.try_divide(
            cumulative_responders, F.sum("responders").over(group_window)
        ).alias("cumulative_rate"),
        F.try_divide("response_rate", F.avg("response_rate").over(group_window)).alias(
            "lift"
        ),
    )


def _decile_from_cutoffs(condition_template: str) -> Column:
    """Build a decile expression from a SQL condition that tests the i-th cutoff using the placeholder ``{i}``."""
    n_passed_sql = " + ".join(
        f"IF({condition_template.format(i=i)}, 1, 0)" for i in range(DECILES - 1)
    )
    return F.expr(f"{DECILES} - ({n_passed_sql})")


def with_deciles(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``decile`` of each row's ``score`` within its group, without shuffling the input rows."""
    curve_df = score_curve(df.select(*keys, "score", F.lit(0).alias("label")), keys)
    lower_bound_exprs = [
        f"min(min_value) FILTER (WHERE decile <= {decile})"
        for decile in range(1, DECILES)
    ]
    cutoffs_df = (
        decile_bands(curve_df, keys)
        .groupBy(*keys)
        .agg(F.expr(f"array({', '.join(lower_bound_exprs)}) AS _floors"))
    )
    joined_df = LookupTable.of(cutoffs_df).attach(df, keys)
    return joined_df.withColumn(
        "decile", _decile_from_cutoffs("score >= get(_floors, {i})")
    ).drop("_floors")


def with_baseline_deciles(
    df: DataFrame, baseline_curve_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the ``decile`` of each ``score``, using the bin edges of the baseline.

    Scores outside the baseline's range go into its outermost deciles. Groups missing from the baseline are dropped.
    """
    edges_df = baseline_curve_df.groupBy(*keys).agg(
        F.array(*[quantile(i, DECILES) for i in range(DECILES + 1)]).alias("all")
    )
    inner_edges_df = edges_df.select(
        *keys, F.expr(f"array_except(all, array(all[0], all[{DECILES}])) AS _edges")
    )
    joined_df = LookupTable.of(inner_edges_df).attach(df, keys)
    return joined_df.withColumn(
        "decile", _decile_from_cutoffs("score > get(_edges, {i})")
    ).drop("_edges")
