"""Pearson correlation over pairwise-complete observations.

The correlation is null if there are fewer than two complete pairs, or if either column is constant across them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takeup.functions.values import as_double
from takeup.operators.moments import PAIR_MOMENTS_SCHEMA, partition_moments
from takeup.operators.profiling import column_name
from takeup.operators.sampling import exact_sample


def _correlation_coefficient(
    is_defined: str, cross_products: str, squares_a: str, squares_b: str
) -> Column:
    ratio = f"try_divide({cross_products}, sqrt({squares_a}) * sqrt({squares_b}))"
    return F.expr(
        f"IF({is_defined}, IF(abs({ratio}) > 1, signum({ratio}), {ratio}), NULL) AS correlation"
    )


def pearson(col_a: str, col_b: str) -> Column:
    """Return a ``correlation`` aggregate for two non-null columns. Unlike ``corr``, it accepts constant input."""
    has_variance = f"min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b})"
    return _correlation_coefficient(
        has_variance,
        f"covar_pop({col_a}, {col_b})",
        f"var_pop({col_a})",
        f"var_pop({col_b})",
    )


def _complete_pairs(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    return df.selectExpr(
        f"{as_double(df, col_a)} AS a", f"{as_double(df, col_b)} AS b"
    ).filter("a IS NOT NULL AND b IS NOT NULL")


def pair_correlation(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Return a single row with ``n_pairs`` and the signed ``correlation`` of two columns."""
    return _complete_pairs(df, col_a, col_b).agg(
        F.count("*").alias("n_pairs"), pearson("a", "b")
    )


def sampled_pair_correlation(
    df: DataFrame, col_a: str, col_b: str, size: int, seed: int
) -> DataFrame:
    """Estimate the correlation of two columns from a uniform sample of at most ``size`` pairs.

    Returns a single row with ``n_pairs``, ``n_sampled`` and ``correlation``.
    """
    pairs_df = _complete_pairs(df, col_a, col_b)
    n_pairs = pairs_df.count()
    return exact_sample(pairs_df, n_pairs, size, seed).agg(
        F.lit(n_pairs).cast("long").alias("n_pairs"),
        F.count("*").alias("n_sampled"),
        pearson("a", "b"),
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and the signed ``correlation`` for all column indices ``a <= b`` in a single scan.

    Each task aggregates its rows to one set of moments per pair, and only the moments are shuffled. On the
    diagonal, ``n_pairs`` counts the column's values and the correlation is null if and only if it is constant.
    """
    numeric_df = df.selectExpr(
        *[f"{as_double(df, name)} AS c{i}" for i, name in enumerate(columns)]
    )
    all_pairs_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "INT(id) AS a",
        f"explode(sequence(INT(id), {len(columns) - 1})) AS b",
        "0L AS n",
    )
    if not columns:
        return all_pairs_df.selectExpr(
            "a", "b", "n AS n_pairs", "CAST(NULL AS DOUBLE) AS correlation"
        )
    moments_df = numeric_df.mapInArrow(
        partition_moments, PAIR_MOMENTS_SCHEMA
    ).unionByName(all_pairs_df, allowMissingColumns=True)

    # Express each task's mean relative to an anchor shared by the pair, then centre it on the pair's pooled mean.
    pair_window = "OVER (PARTITION BY a, b)"
    moments_df = moments_df.selectExpr(
        "*",
        *[
            f"anchor_{s} - min(anchor_{s}) {pair_window} + offset_{s} AS level_{s}"
            for s in "ab"
        ],
    )
    moments_df = moments_df.selectExpr(
        "*",
        *[
            f"level_{s} - try_divide(sum(n * level_{s}) {pair_window}, sum(n) {pair_window}) AS mean_{s}"
            for s in "ab"
        ],
    )

    pooled_df = moments_df.groupBy("a", "b").agg(
        F.expr("sum(n) AS n_pairs"),
        F.expr("sum(squares_a + n * mean_a * mean_a) AS squares_a"),
        F.expr("sum(squares_b + n * mean_b * mean_b) AS squares_b"),
        F.expr("sum(products + n * mean_a * mean_b) AS products"),
    )
    is_defined = "squares_a > 0 AND squares_b > 0 AND NOT isnan(products)"
    return pooled_df.select(
        "a",
        "b",
        "n_pairs",
        _correlation_coefficient(is_defined, "products", "squares_a", "squares_b"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``col_a``, ``col_b``, ``n_pairs`` and ``abs_corr`` for every column pair, in the given column order."""
    return (
        pairwise_correlations(df, columns)
        .filter("a < b")
        .select(
            column_name(columns, "a", "col_a"),
            column_name(columns, "b", "col_b"),
            "n_pairs",
            F.abs("correlation").alias("abs_corr"),
        )
    )
