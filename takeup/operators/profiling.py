"""Per-column profiling statistics.

Columns are scanned in batches of 12. This adds no I/O for columnar formats, and keeps the code that Spark
generates for each scan small enough for the JVM to compile, regardless of table width.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from takeup.functions.classification import has_label
from takeup.functions.lending import (
    BAND_COLUMNS,
    is_heavily_indebted,
    with_derived_columns,
)
from takeup.functions.names import numeric_columns, quoted, require_field
from takeup.functions.values import (
    array_literal,
    double_literal,
    as_double,
    parse_double,
    nan_to_null,
    text_literal,
)
from takeup.operators.evaluation import score_curve
from takeup.settings import DEFAULTS, Settings

COLUMN_NO = "column_no"
COLUMNS_PER_SCAN = 12


def unpivot_columns(
    table: DataFrame, value_exprs: Sequence[str], *id_exprs: str
) -> DataFrame:
    """Unpivot to one row per input row and value expression, with ``id_exprs``, ``COLUMN_NO`` and ``value``."""
    scans = [
        table.selectExpr(
            *id_exprs, f"posexplode(array({', '.join(chunk)})) AS (_place, value)"
        ).selectExpr(
            "* EXCEPT (_place, value)",
            f"_place + {scan_index * COLUMNS_PER_SCAN} AS {COLUMN_NO}",
            "value",
        )
        for scan_index, chunk in enumerate(
            itertools.batched(value_exprs, COLUMNS_PER_SCAN)
        )
    ]
    if not scans:
        return table.selectExpr(
            *id_exprs, f"0 AS {COLUMN_NO}", "CAST(NULL AS DOUBLE) AS value"
        ).limit(0)
    return functools.reduce(DataFrame.union, scans)


def column_name(
    columns: Sequence[str], index_col: str = COLUMN_NO, alias: str = "column_name"
) -> Column:
    """Map a column index to its name in ``columns``."""
    return F.get(array_literal(columns, "string"), index_col).alias(alias)


def pad_missing_columns(long_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls per column index so that aggregations also include columns with no values."""
    index_df = long_df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        f"INT(id) AS {COLUMN_NO}"
    )
    return long_df.unionByName(index_df, allowMissingColumns=True)


def aggregate_per_column(
    table: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[DataFrame, str], Mapping[str, str]],
    columns_per_scan: int = COLUMNS_PER_SCAN,
) -> DataFrame:
    """Return one row per column with ``column_name`` and the named SQL aggregates from ``build_aggs``."""
    if not columns:
        return aggregate_per_column(
            table.selectExpr("0D AS nothing"), ["nothing"], build_aggs
        ).limit(0)

    def build_struct_expr(name: str) -> str:
        fields = {"column_name": text_literal(name), **build_aggs(table, name)}
        return (
            f"struct({', '.join(f'{sql} AS {alias}' for alias, sql in fields.items())})"
        )

    scans = [
        table.selectExpr(
            f"array({', '.join(map(build_struct_expr, chunk))}) AS figures"
        )
        for chunk in itertools.batched(columns, columns_per_scan)
    ]
    # Keep the final aggregations parallel: Spark runs a union of known single-partition inputs in one task.
    parallel_scans = [scan.coalesce(2) for scan in scans]
    return functools.reduce(DataFrame.union, parallel_scans).selectExpr(
        "inline(figures)"
    )


def _missing_count_exprs(table: DataFrame, name: str) -> dict[str, str]:
    return {
        "n_rows": "count(*)",
        "n_missing": f"count(*) - count({nan_to_null(table, name)})",
    }


def missing_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``n_rows`` and ``n_missing`` (null or NaN) for each column."""
    return aggregate_per_column(
        table, columns, _missing_count_exprs, columns_per_scan=4 * COLUMNS_PER_SCAN
    )


def missing_counts_with_types(table: DataFrame) -> DataFrame:
    """Return :func:`missing_counts` for all columns, along with each column's ``data_type``."""
    dtypes = dict(table.dtypes)

    def build_aggs(df: DataFrame, name: str) -> dict[str, str]:
        return {
            "data_type": text_literal(dtypes[name]),
            **_missing_count_exprs(df, name),
        }

    return aggregate_per_column(
        table, table.columns, build_aggs, columns_per_scan=4 * COLUMNS_PER_SCAN
    )


def _range_and_mean_exprs(expr: str) -> dict[str, str]:
    # Use the exact value for a constant column, since summation introduces floating-point error.
    mean = f"IF(min({expr}) = max({expr}), min({expr}), avg({expr}))"
    return {
        "min_value": f"min({expr})",
        "max_value": f"max({expr})",
        "mean_value": mean,
    }


def _summary_exprs(table: DataFrame, name: str) -> dict[str, str]:
    expr = as_double(table, name)
    stddev = f"IF(min({expr}) = max({expr}), 0D, stddev_pop({expr}))"
    return {
        "n_values": f"count({expr})",
        **_range_and_mean_exprs(expr),
        "std_value": stddev,
    }


def numeric_summary(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, min, max, mean and population standard deviation of each column."""
    return aggregate_per_column(table, columns, _summary_exprs)


def describe_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's 1-based position, missing counts and numeric range and mean. One scan, so it suits CSV."""
    positions = {name: position for position, name in enumerate(columns, 1)}
    numeric_cols = set(numeric_columns(table))

    def build_aggs(df: DataFrame, name: str) -> dict[str, str]:
        expr = as_double(df, name) if name in numeric_cols else "DOUBLE(NULL)"
        return {
            COLUMN_NO: str(positions.get(name, 0)),
            **_missing_count_exprs(df, name),
            **_range_and_mean_exprs(expr),
        }

    return aggregate_per_column(
        table, columns, build_aggs, columns_per_scan=len(columns)
    )


def distinct_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``n_distinct`` of each column, excluding null and NaN.

    Columns are unpivoted in groups by type, since casting them all to one type could lose precision.
    """

    def get_cast_type(name: str) -> str:
        data_type = require_field(table, name).dataType
        if isinstance(data_type, IntegralType):
            return "BIGINT"
        return "DOUBLE" if isinstance(data_type, (DoubleType, FloatType)) else "STRING"

    counts = []
    for cast_type, group in itertools.groupby(
        sorted(columns, key=get_cast_type), get_cast_type
    ):
        names = list(group)
        long_df = unpivot_columns(
            table,
            [f"CAST({nan_to_null(table, name)} AS {cast_type})" for name in names],
        )
        distinct = pad_missing_columns(long_df.distinct(), names).groupBy(COLUMN_NO)
        counts.append(
            distinct.agg(F.expr("count(value) AS n_distinct")).select(
                column_name(names), "n_distinct"
            )
        )
    return functools.reduce(DataFrame.union, counts)


def text_profile(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile columns as strings: ``n_values``, ``n_numeric``, ``is_constant`` and the effect of a numeric cast.

    ``is_converted`` is true if more than half of a column's values parse as numbers. In that case ``n_lost``
    counts the unparseable values, and ``mean_value`` is the mean of the parsed ones.
    """

    def build_aggs(df: DataFrame, name: str) -> dict[str, str]:
        text = f"STRING({nan_to_null(df, name)})"
        parsed = parse_double(text)
        is_converted = f"2 * count({parsed}) > count({text})"
        hashed = f"IF({text} IS NULL, NULL, xxhash64({text}))"
        return {
            "n_values": f"count({text})",
            "n_numeric": f"count({parsed})",
            "is_constant": f"min({hashed}) <=> max({hashed})",
            "is_converted": is_converted,
            "n_lost": f"IF({is_converted}, count({text}) - count({parsed}), 0)",
            "mean_value": f"IF({is_converted}, avg({parsed}), NULL)",
        }

    return aggregate_per_column(
        table, columns, build_aggs, columns_per_scan=COLUMNS_PER_SCAN // 3
    )


def segment_profile(
    table: DataFrame, columns: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the count, percentage of all rows and response rate per value of each column, sorted nulls first."""
    exprs = [f"CAST({nan_to_null(table, name)} AS STRING)" for name in columns]
    numeric_cols = numeric_columns(table)
    long_df = unpivot_columns(
        table, exprs, f"{as_double(table, settings.label)} AS label"
    )
    segments = long_df.groupBy(COLUMN_NO, "value").agg(
        F.count("*").alias("cnt"), F.avg("label").alias("rate")
    )
    numeric_indices = [
        index
        for index, name in enumerate(columns)
        if require_field(table, name).name in numeric_cols
    ]
    numeric_sort_key = F.when(
        F.col(COLUMN_NO).isin(numeric_indices), F.col("value").try_cast("double")
    )
    return segments.orderBy(COLUMN_NO, numeric_sort_key, "value").select(
        column_name(columns, alias="segment_column"),
        F.expr("value AS segment_value"),
        "cnt",
        F.expr(f"round(try_divide(100D * cnt, {table.count()}), 2) AS pct"),
        F.expr("round(rate, 6) AS response_rate"),
    )


def band_response_grid(
    customers: DataFrame, keys: Sequence[str] = (), settings: Settings = DEFAULTS
) -> DataFrame:
    """Return count and response rate by salary band and tenure bucket, for all and for heavily indebted customers."""
    label = F.expr(as_double(customers, settings.label))
    is_indebted = is_heavily_indebted(customers, settings)
    grid = (
        with_derived_columns(customers, settings)
        .groupBy(*keys, *BAND_COLUMNS)
        .agg(
            F.count("*").alias("cnt"),
            F.avg(label).alias("response_rate"),
            F.count_if(is_indebted).alias("high_foir_cnt"),
            F.avg(F.when(is_indebted, label)).alias("response_rate_high_foir"),
        )
    )
    pct = (100.0 * F.col("cnt") / F.sum("cnt").over(Window.partitionBy(*keys))).alias(
        "pct"
    )
    return grid.select(
        *keys,
        *BAND_COLUMNS,
        "cnt",
        pct,
        "response_rate",
        "high_foir_cnt",
        "response_rate_high_foir",
    )


def detect_schema_changes(
    train_df: DataFrame, batches: Mapping[str, DataFrame]
) -> DataFrame:
    """Report each batch's columns as absent, extra, changed in type or the same as in training, with missing counts."""

    def profile_schema(table: DataFrame, prefix: str) -> DataFrame:
        return missing_counts_with_types(table).selectExpr(
            "lower(column_name) AS column_name",
            f"data_type AS {prefix}_type",
            f"n_missing AS {prefix}_missing",
        )

    status = """CASE WHEN batch_type IS NULL THEN 'absent'
                     WHEN train_type IS NULL THEN 'extra'
                     WHEN train_type != batch_type THEN 'type_changed'
                     ELSE 'same' END AS status"""
    train_profile = profile_schema(train_df, "train")
    changes = [
        train_profile.join(
            profile_schema(table, "batch"), "column_name", "full"
        ).selectExpr(
            f"{text_literal(name)} AS table_name",
            "column_name",
            status,
            "train_missing",
            "batch_missing",
        )
        for name, table in batches.items()
    ]
    return functools.reduce(DataFrame.union, changes)


def compute_drift(
    train_df: DataFrame, oot_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure drift in each column's missing rate, mean and range. ``mean_shift`` is in training standard deviations."""

    def build_missing_pct_expr(table: DataFrame, name: str) -> str:
        return (
            f"try_divide(100D * (count(*) - count({as_double(table, name)})), count(*))"
        )

    def build_train_aggs(table: DataFrame, name: str) -> dict[str, str]:
        return {
            **_summary_exprs(table, name),
            "missing": build_missing_pct_expr(table, name),
        }

    baselines = {
        row.column_name: row.asDict()
        for row in aggregate_per_column(train_df, columns, build_train_aggs).collect()
    }

    def build_drift_aggs(table: DataFrame, name: str) -> dict[str, str]:
        def get_baseline(metric: str) -> str:
            return double_literal(baselines.get(name, {}).get(metric))

        expr = as_double(table, name)
        mean = _range_and_mean_exprs(expr)["mean_value"]
        return {
            "train_missing_pct": get_baseline("missing"),
            "oot_missing_pct": build_missing_pct_expr(table, name),
            "train_mean": get_baseline("mean_value"),
            "oot_mean": mean,
            "mean_shift": f"try_divide({mean} - {get_baseline('mean_value')}, {get_baseline('std_value')})",
            "n_outside": f"count_if({expr} < {get_baseline('min_value')} OR {expr} > {get_baseline('max_value')})",
        }

    return aggregate_per_column(oot_df, columns, build_drift_aggs)


def feature_score_curves(
    table: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Compute a score curve per ``COLUMN_NO`` over the labelled rows, using the column's values as scores."""
    value_exprs = [as_double(table, name) for name in columns]
    long_df = unpivot_columns(
        table.filter(has_label(label)), value_exprs, f"BIGINT({quoted(label)}) AS label"
    )
    scores = long_df.filter("value IS NOT NULL").withColumnRenamed("value", "score")
    return score_curve(scores, [COLUMN_NO], read_once=True)
