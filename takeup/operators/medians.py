"""Exact medians of many columns without a full sort.

As in Floyd-Rivest selection (1975), a sample gives each column narrow bounds that contain its median with
high probability. Values outside the bounds are only counted, so less than one percent of the values are
shuffled. If a median falls outside its bounds, that column is recomputed without bounds.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from takeup.functions.values import double_literal, as_double
from takeup.operators.deciles import quantile
from takeup.operators.evaluation import score_curve
from takeup.operators.profiling import COLUMN_NO, aggregate_per_column, unpivot_columns
from takeup.session import limit_sketch_partitions

SAMPLE_ROWS = 1_000_000

# Sampling is not worth the extra pass for tables smaller than this multiple of SAMPLE_ROWS.
_MIN_SAMPLES = 4

# Half-width of the quantile interval around the median: five standard errors for a column that is 50% null.
MARGIN = 0.0035
_SKETCH_ACCURACY = 3_000


def _estimate_median_bounds(
    df: DataFrame, columns: Sequence[str], n_rows: int
) -> dict[str, Sequence[float]]:
    if n_rows < _MIN_SAMPLES * SAMPLE_ROWS:
        return {}

    def build_aggs(sample_df: DataFrame, name: str) -> dict[str, str]:
        percentiles = f"array({0.5 - MARGIN}D, {0.5 + MARGIN}D)"
        return {
            "ends": f"percentile_approx({as_double(sample_df, name)}, {percentiles}, {_SKETCH_ACCURACY})"
        }

    bounds_df = aggregate_per_column(
        limit_sketch_partitions(df.sample(SAMPLE_ROWS / n_rows, seed=0)),
        columns,
        build_aggs,
    )
    return {name: bounds for name, bounds in bounds_df.collect() if bounds}


def _compute_medians_within_bounds(
    df: DataFrame, columns: Sequence[str], bounds: Mapping[str, Sequence[float]]
) -> dict[str, float]:
    """Compute medians after replacing values below or above each column's bounds with -inf or +inf."""

    def build_value_expr(name: str) -> str:
        expr = as_double(df, name)
        if name not in bounds:
            return expr
        low, high = map(double_literal, bounds[name])
        return f"CASE WHEN {expr} < {low} THEN DOUBLE('-inf') WHEN {expr} > {high} THEN DOUBLE('inf') ELSE {expr} END"

    long_df = unpivot_columns(df, [build_value_expr(name) for name in columns]).filter(
        "value IS NOT NULL"
    )
    curves = score_curve(
        long_df.selectExpr(COLUMN_NO, "value AS score", "0L AS label"),
        [COLUMN_NO],
        read_once=True,
    )
    medians_by_index = dict(curves.groupBy(COLUMN_NO).agg(quantile(1, 2)).collect())
    return {
        name: medians_by_index.get(index, 0.0) for index, name in enumerate(columns)
    }


def exact_medians(
    df: DataFrame, columns: Sequence[str], n_rows: int | None = None
) -> dict[str, float]:
    """Return each column's median, averaging the two middle values for an even count, or 0 if it has no values."""
    bounds = _estimate_median_bounds(
        df, columns, df.count() if n_rows is None else n_rows
    )
    medians = _compute_medians_within_bounds(df, columns, bounds)
    out_of_bounds = [name for name in bounds if not math.isfinite(medians[name])]
    return (
        medians | _compute_medians_within_bounds(df, out_of_bounds, {})
        if out_of_bounds
        else medians
    )
