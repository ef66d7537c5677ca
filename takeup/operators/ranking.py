"""Exact running totals and ranks in groups of any size.

A window over a whole group runs in one task. This module splits the sort order into ranges of similar size,
makes each range its own window partition, and passes it the total of all preceding ranges in an extra offset
row. Range boundaries come from a sample; they affect only task balance, never the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from takeup.functions.names import require_field
from takeup.functions.values import array_literal
from takeup.operators.copies import COPY_NO, expand_copies
from takeup.operators.joins import LookupTable, union_with_shuffle_reuse
from takeup.session import limit_sketch_partitions, get_shuffle_parallelism
from takeup.sources.scratch import materialize

MIN_ROWS_PER_RANGE = 4_096
MAX_ROWS_PER_RANGE = 2_000_000
RANGES_PER_TASK = 8

# Together these cap the sample collected to the driver at about 500,000 narrow rows.
MAX_RANGES = 25_000
SAMPLES_PER_RANGE = 20

# Rank error of the approximate quantile that prefilters rows in top_fraction before any shuffle.
_PREFILTER_RANK_ERROR = 0.005

_MAX_EXACT_DOUBLE_INT = 2**53
_ROW_INDEX_MASK = 2**33 - 1
RANGE = "_range"


def _with_bucket_index(
    df: DataFrame, column: str, bounds: Sequence, output_col: str
) -> DataFrame:
    """Add the bucket index of a numeric or string column: the number of sorted ``bounds`` at or below its value."""
    if not bounds:
        return df.withColumn(output_col, F.lit(0))
    if isinstance(require_field(df, column).dataType, NumericType):
        return Bucketizer(
            splits=[-math.inf, *bounds, math.inf], inputCol=column, outputCol=output_col
        ).transform(df)

    bounds_array = array_literal(bounds, "string")

    def binary_search_step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + stride - 1) <= F.col(column), index + stride
        ).otherwise(index)

    strides = [1 << level for level in reversed(range(len(bounds).bit_length()))]
    return df.withColumn(
        output_col,
        F.aggregate(array_literal(strides, "int"), F.lit(0), binary_search_step),
    )


def _compute_split_points(sample: Sequence, extra: Sequence[float] = ()) -> list:
    """Return sorted, distinct split points about ``SAMPLES_PER_RANGE`` sampled values apart."""
    splits = [
        *sorted(value for value in sample if value is not None)[
            SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
        ],
        *extra,
    ]
    if all(isinstance(value, str) for value in splits):
        return sorted(set(splits))
    return sorted({float(value) for value in splits if math.isfinite(value)})


def _find_skewed_values(sample: Iterable) -> set:
    """Return the values that are too frequent to fit in a single range."""
    return {value for value, n in Counter(sample).items() if n > SAMPLES_PER_RANGE}


def _sample_columns(keys: Sequence[str], order: Sequence[str]) -> list[Column]:
    return [*map(F.col, order[:2]), F.xxhash64(F.lit(0), *keys)]


def _sample_and_estimate_count(df: DataFrame) -> tuple[list[Sequence], int]:
    """Return a uniform sample in random order and an estimated row count, in a single pass.

    Each partition keeps its i-th row with probability c / i, which needs no row count and retains few rows.
    Those are then downsampled to the inclusion probability of the last row in the largest partition.
    """
    n_partitions = get_shuffle_parallelism(df.sparkSession)
    samples_per_task = SAMPLES_PER_RANGE * min(
        4 * RANGES_PER_TASK, MAX_RANGES / n_partitions
    )
    row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    numbered_df = df.coalesce(n_partitions).select(
        F.rand(0).alias("_draw"), row_number.alias("_place"), "*"
    )
    is_sampled = F.col("_draw") * F.col("_place") < samples_per_task
    sample_df = (
        numbered_df.filter(is_sampled)
        .withColumn("_place", F.max("_place").over(Window.partitionBy()))
        .filter(is_sampled)
    )
    sample = sorted(sample_df.collect(), key=lambda row: row[0])
    n_rows = (
        math.ceil(len(sample) * max(1, sample[0][1] / samples_per_task))
        if sample
        else 0
    )
    return [row[2:] for row in sample], n_rows


def _with_range_id(
    steps: DataFrame, keys: Sequence[str], order: Sequence[str], sample_df: DataFrame
) -> DataFrame:
    """Assign range IDs based on the first two ``order`` columns. Small groups are not split."""
    return _assign_ranges_from_sample(
        steps, keys, order, sample_df.select(_sample_columns(keys, order)).collect()
    )


def _assign_ranges_from_sample(
    steps: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample: Sequence[Sequence],
) -> DataFrame:
    group_hash = _sample_columns(keys, order)[-1]
    large_groups = _find_skewed_values(row[-1] for row in sample)
    sample = [row for row in sample if row[-1] in large_groups]

    # Give each skewed value its own bucket, then split that bucket by the tie-breaker column.
    ties = (
        _find_skewed_values(
            row[0] for row in sample if abs(row[0]) < _MAX_EXACT_DOUBLE_INT
        )
        if order[1:]
        else set()
    )
    tie_edges = [
        edge for value in ties for edge in (value, math.nextafter(value, math.inf))
    ]
    steps = _with_bucket_index(
        steps,
        order[0],
        _compute_split_points([row[0] for row in sample], tie_edges),
        "_slot",
    )
    range_id = -F.col("_slot")
    if ties:
        tie_bounds = _compute_split_points([row[1] for row in sample if row[0] in ties])
        steps = _with_bucket_index(steps, order[1], tie_bounds, "_tie_slot")
        tie_bucket = F.coalesce(
            F.when(F.col(order[0]).isin(ties), F.col("_tie_slot")), F.lit(0)
        )
        range_id = range_id * (len(tie_bounds) + 1) + tie_bucket

    bucketed_df = steps.withColumn(
        RANGE, F.when(group_hash.isin(large_groups), range_id.cast("long")).otherwise(0)
    )
    return bucketed_df.drop("_slot", "_tie_slot")


def _range_count(df: DataFrame, n_rows: int) -> int:
    target_ranges = max(
        RANGES_PER_TASK * get_shuffle_parallelism(df.sparkSession),
        n_rows // MAX_ROWS_PER_RANGE,
    )
    return min(target_ranges, math.ceil(n_rows / MIN_ROWS_PER_RANGE), MAX_RANGES)


def assign_ranges(
    steps: DataFrame,
    keys: Sequence[str],
    column: str,
    n_rows: int,
    sample_fn: Callable[[float], DataFrame],
) -> DataFrame:
    """Add a ``RANGE`` ID that splits large groups into ranges of bounded size and increases as ``column`` decreases.

    ``sample_fn`` returns the given fraction of the ``n_rows`` source rows that ``steps`` represents.
    """
    fraction = min(
        1.0, _range_count(steps, n_rows) * SAMPLES_PER_RANGE / max(n_rows, 1)
    )
    return _with_range_id(steps, keys, [column], sample_fn(fraction))


def range_bounds(
    df: DataFrame, n_orders: int, values: Callable[[DataFrame], Iterable[Sequence]]
) -> list[list]:
    """Return the boundaries that split each of several sort orders of ``df`` into ranges of bounded size.

    ``values`` takes a small sample of ``df`` and returns its sort key values for each order.
    """
    n_values = df.count() * n_orders
    fraction = min(
        1.0, _range_count(df, n_values) * SAMPLES_PER_RANGE / max(n_values, 1)
    )
    return [
        _compute_split_points(sample) for sample in values(df.sample(fraction, seed=0))
    ]


def running_totals(
    steps: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_cols: Sequence[str],
    source: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Compute cumulative sums of ``count_cols`` along ``order`` in a table that is unique on ``keys`` and ``order``.

    The first ``order`` column is sorted descending and must be numeric, without nulls or NaN. Further
    columns break ties in ascending order. Each count column ``x`` gets ``cum_x``, which includes the
    current row, and ``total_x``, the total for the row's group.

    Range boundaries are sampled from ``source``, the rows that ``steps`` aggregates, or else from ``steps``.
    Passing ``n_rows``, the row count of whichever is sampled, skips the sampling pass for a small table.
    """
    source = steps if source is None else source
    sample = None
    if n_rows is None:
        sample, n_rows = _sample_and_estimate_count(
            source.select(_sample_columns(keys, order))
        )
    sort_cols = [F.desc_nulls_first(order[0]), *order[1:]]
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing

    n_ranges = _range_count(steps, n_rows)
    if n_ranges <= 1:
        group_window = Window.partitionBy(*keys).orderBy(*sort_cols)
        return steps.select(
            "*",
            *[
                F.sum(name)
                .over(group_window.rowsBetween(start, 0))
                .alias(f"cum_{name}")
                for name in count_cols
            ],
            *[
                F.sum(name)
                .over(group_window.rowsBetween(start, end))
                .alias(f"total_{name}")
                for name in count_cols
            ],
        )

    if sample is None:
        steps = _with_range_id(
            steps,
            keys,
            order,
            source.sample(min(1.0, n_ranges * SAMPLES_PER_RANGE / n_rows), seed=0),
        )
    else:
        steps = _assign_ranges_from_sample(
            steps, keys, order, sample[: n_ranges * SAMPLES_PER_RANGE]
        )

    range_window = Window.partitionBy(*keys).orderBy(RANGE)
    range_sums = steps.groupBy(*keys, RANGE).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    offset_rows = range_sums.select(
        *keys,
        RANGE,
        *[
            F.sum(name).over(range_window.rowsBetween(start, -1)).alias(name)
            for name in count_cols
        ],
        *[
            F.sum(name)
            .over(range_window.rowsBetween(start, end))
            .alias(f"total_{name}")
            for name in count_cols
        ],
    )

    cumulative_window = (
        Window.partitionBy(RANGE, *keys).orderBy(*sort_cols).rowsBetween(start, 0)
    )
    cumulative_df = union_with_shuffle_reuse(steps, offset_rows).select(
        *keys,
        *order,
        *count_cols,
        *[
            F.sum(name).over(cumulative_window).alias(f"cum_{name}")
            for name in count_cols
        ],
        *[
            F.max(f"total_{name}").over(cumulative_window).alias(f"total_{name}")
            for name in count_cols
        ],
    )
    return cumulative_df.filter(F.col(order[0]).isNotNull())


def top_fraction(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], denominator: int = 10
) -> DataFrame:
    """Return the top ``n // denominator`` of each group's n rows, with ``keys``, a 1-based ``rank_no`` and ``order``.

    ``order`` is as in :func:`running_totals`. Duplicate rows get distinct ranks. A quantile sketch with
    bounded error first filters out rows that cannot qualify, so few extra rows are shuffled.
    """
    cutoff_quantile = max(0.0, 1 - 1 / denominator - 2 * _PREFILTER_RANK_ERROR)
    cutoffs = (
        limit_sketch_partitions(df)
        .groupBy(*keys)
        .agg(
            F.percentile_approx(
                order[0], cutoff_quantile, round(1 / _PREFILTER_RANK_ERROR)
            ).alias("_floor"),
            F.expr(f"count(*) div {denominator}").alias("_places"),
        )
    )
    candidates = (
        LookupTable.of(cutoffs)
        .attach(df, keys)
        .filter(F.col(order[0]) >= F.col("_floor"))
    )
    candidates = materialize(candidates.select(*keys, "_places", *order))

    row_counts = candidates.groupBy(*candidates.columns).agg(F.count("*").alias("n"))
    totals = running_totals(
        row_counts, [*keys, "_places"], order, ["n"], source=candidates
    )
    top_rows = totals.filter("cum_n - n < _places").select(
        *keys,
        *order,
        F.expr("cum_n - n AS _ahead"),
        F.expr("least(n, _places - cum_n + n) AS _admitted"),
    )
    ranked = expand_copies(top_rows, "_admitted")
    return ranked.select(*keys, F.expr(f"_ahead + {COPY_NO} AS rank_no"), *order)
