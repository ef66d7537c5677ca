"""Range join of events to time windows, with a cost that scales with the number of matching pairs."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from takeup.functions.names import quoted, require_field
from takeup.operators.joins import LookupTable, join_many_to_many, estimate_size_bytes
from takeup.sources.scratch import materialize, materialize_with_metrics

# Keys with at most this many rows on the smaller side are joined on the key alone, then filtered by time.
SMALL_GROUP_MAX_ROWS = 64

_TIME_BUCKET = "_cell"
_DST_MARGIN = timedelta(hours=2)


def _to_epoch_seconds(
    df: DataFrame, time_col: str, offset: timedelta = timedelta()
) -> Column:
    """Convert ``time_col`` plus ``offset`` to whole epoch seconds, preserving sort order."""
    timestamp = F.col(quoted(time_col)) + F.lit(offset)
    if isinstance(require_field(df, time_col).dataType, TimestampNTZType):
        timestamp = timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp.cast("long")


def _explode_bucket_levels(df: DataFrame, window: timedelta) -> DataFrame:
    """Replicate each row per bucket size that fits in ``window`` (1, 4, 16, ... seconds), stored as a bit shift."""
    n_levels = math.floor(math.log((window + _DST_MARGIN).total_seconds(), 4)) + 1
    return df.withColumn(
        "_shift", F.explode(F.lit([2 * level for level in range(n_levels)]))
    )


def _bucket_events(
    events_df: DataFrame, join_key: str, time_col: str, window: timedelta
) -> DataFrame:
    levels_df = _explode_bucket_levels(
        events_df.withColumn("_second", _to_epoch_seconds(events_df, time_col)), window
    )
    bucket_sql = f"struct({quoted(join_key)} AS key, _shift, shiftright(_second, _shift) AS _place) AS {_TIME_BUCKET}"
    return levels_df.selectExpr(*map(quoted, events_df.columns), bucket_sql)


def _bucket_windows(
    starts_df: DataFrame, join_key: str, time_col: str, window: timedelta
) -> DataFrame:
    """Split each window into the largest aligned time buckets that fit, at most three of each size at either end."""
    bounds = {
        "_from": _to_epoch_seconds(starts_df, time_col),
        "_to": _to_epoch_seconds(starts_df, time_col, window) + 1,
    }
    levels_df = _explode_bucket_levels(
        starts_df.withColumns(bounds), window
    ).selectExpr(
        "*", "-shiftright(-_from, _shift) AS _first", "shiftright(_to, _shift) AS _end"
    )
    offsets_df = levels_df.withColumn("_step", F.explode(F.lit([0, 1, 2, -3, -2, -1])))
    buckets_df = offsets_df.withColumn(
        "_place", F.expr("_step + IF(_step < 0, _end, _first)")
    ).filter(
        """IF(_step < 0, _place > _first + 2, _place < _end)
           AND NOT (_place & -4 >= _first AND _place | 3 < _end)"""
    )
    return buckets_df.selectExpr(
        *map(quoted, starts_df.columns),
        f"struct({quoted(join_key)} AS key, _shift, _place) AS {_TIME_BUCKET}",
    )


def join_within_window(
    starts_df: DataFrame,
    events_df: DataFrame,
    join_key: str,
    time_cols: tuple[str, str],
    window: timedelta,
    few_starts: bool,
) -> DataFrame:
    """Join two materialised DataFrames on ``join_key``, matching events that occur at most ``window`` after a start.

    ``time_cols`` names each side's time column, and ``few_starts`` is true if ``starts_df`` is the smaller side.
    For hot keys on the smaller side, a time bucket is added to the join key: each window is split into buckets
    and each event is assigned to one bucket of every size. A matching pair therefore joins exactly once, and a
    non-matching pair reaches the final time filter only if it misses the window by less than a second.
    """
    start_time, event_time = (F.col(quoted(time_col)) for time_col in time_cols)
    is_in_window = event_time.between(start_time, start_time + F.lit(window))
    smaller_df, larger_df = (
        (starts_df, events_df) if few_starts else (events_df, starts_df)
    )
    key_sizes_df = smaller_df.groupBy(join_key).agg(
        F.count("*").alias("_n"), estimate_size_bytes().alias("_bytes")
    )
    hot_key = F.when(F.col("_n") > SMALL_GROUP_MAX_ROWS, F.col(quoted(join_key))).alias(
        join_key
    )
    key_stats_df, observed_metrics = materialize_with_metrics(
        key_sizes_df.groupBy(hot_key).agg(F.sum("_bytes").alias("_bytes")),
        n_crowded=F.count(join_key),
        census_bytes=estimate_size_bytes(),
        n_bytes=F.expr("coalesce(sum(_bytes), 0)"),
    )
    if not observed_metrics["n_crowded"]:
        return join_many_to_many(
            larger_df, smaller_df, observed_metrics["n_bytes"], join_key
        ).filter(is_in_window)

    hot_key_lookup = LookupTable(
        key_stats_df.dropna(), observed_metrics["census_bytes"]
    )

    def filter_by_hot_key(df: DataFrame, null_check: str) -> DataFrame:
        return (
            hot_key_lookup.attach(df, [join_key], "left")
            .filter(f"_bytes IS {null_check}")
            .drop("_bytes")
        )

    unbucketed_pairs_df = join_many_to_many(
        larger_df,
        filter_by_hot_key(smaller_df, "NULL"),
        observed_metrics["n_bytes"],
        join_key,
    )
    window_buckets_df = materialize(
        _bucket_windows(
            filter_by_hot_key(starts_df, "NOT NULL"), join_key, time_cols[0], window
        )
    )
    event_buckets_df = materialize(
        _bucket_events(
            filter_by_hot_key(events_df, "NOT NULL"), join_key, time_cols[1], window
        ).drop(join_key)
    )
    return unbucketed_pairs_df.unionByName(
        join_many_to_many(
            window_buckets_df, event_buckets_df, math.inf, _TIME_BUCKET
        ).drop(_TIME_BUCKET)
    ).filter(is_in_window)
