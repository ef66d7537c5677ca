"""Tests for pairwise-complete correlation against exact results."""

import itertools
import math
import random
from fractions import Fraction

import pytest

from takeup.operators import correlation
from takeup.queries import profiling


def _exact_abs_correlation(xs, ys):
    pairs = [
        (Fraction(x), Fraction(y))
        for x, y in zip(xs, ys)
        if None not in (x, y) and math.isfinite(x + y)
    ]
    n = len(pairs)
    sum_x = sum(x for x, _ in pairs)
    sum_y = sum(y for _, y in pairs)
    denominator = (n * sum(x * x for x, _ in pairs) - sum_x**2) * (
        n * sum(y * y for _, y in pairs) - sum_y**2
    )
    return n, (
        math.sqrt((n * sum(x * y for x, y in pairs) - sum_x * sum_y) ** 2 / denominator)
        if denominator
        else None
    )


def _generate_edge_case_columns(n=600):
    rng = random.Random(4)
    base = [rng.gauss(0, 1) for _ in range(n)]
    return {
        "base": base,
        "patchy": [rng.choice([None, math.nan, math.inf, x, -x / 2]) for x in base],
        "large with small spread": [1e13 + round(3 * x) for x in base],
        "tiny": [x * 1e-30 + rng.random() * 1e-30 for x in base],
        "rising": [20240101.0 + i // 200 for i in range(n)],
        "odd rows only": [rng.random() if i % 2 else None for i in range(n)],
        "constant on odd rows": [0.1 if i % 2 else x for i, x in enumerate(base)],
        "far away on odd rows": [1e9 + x if i % 2 else 0.0 for i, x in enumerate(base)],
        "constant": [0.1] * n,
        "one value": [None] * (n - 1) + [2.0],
        "empty": [None] * n,
    }


def test_correlation_matrix_lists_column_pairs_for_empty_input(spark):
    df = spark.createDataFrame([], "x double, y long")
    assert correlation.correlation_matrix(df, ["x", "y"]).collect() == [
        ("x", "y", 0, None)
    ]
    assert correlation.correlation_matrix(df, []).collect() == []


def test_pair_correlation_is_signed_and_null_for_constant_column(spark):
    df = spark.range(1_000, numPartitions=7).selectExpr(
        "id AS x", "nullif(-2 * id, 0) AS y", "0.1D AS k"
    )
    assert correlation.pair_correlation(df, "x", "y").first() == pytest.approx(
        (999, -1)
    )
    assert correlation.pair_correlation(df, "x", "k").first() == (1_000, None)


def test_sample_has_exact_size_and_is_independent_of_row_order(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id < 30000, 0, id % 97) AS x", "IF(id < 30000, 0, x + id % 31) AS y"
    )
    first, second = (
        correlation.sampled_pair_correlation(
            input_df, "x", "y", size=30_000, seed=1
        ).first()
        for input_df in (df, df.repartition(5))
    )
    assert first[:2] == (90_000, 30_000)
    assert first == pytest.approx(tuple(second), abs=1e-12)
    full = correlation.pair_correlation(df, "x", "y").first()
    assert first.correlation == pytest.approx(full.correlation, abs=0.01)


def test_sample_includes_all_rows_of_small_table(spark, data_dir):
    sampled = profiling.sampled_vintage_correlation(spark, data_dir).first()
    full = profiling.vintage_pair_check(spark, data_dir).first()
    assert sampled == (
        full.n_pairs,
        full.n_pairs,
        pytest.approx(full.correlation),
        full.drop_vintage,
    )
