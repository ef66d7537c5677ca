"""Skew-resistant numbering of duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takeup.functions.names import quoted
from takeup.operators.joins import union_with_shuffle_reuse
from takeup.session import get_shuffle_parallelism

COPY_NO = "_copy_no"

# Rows with more copies than this are split into chunks and repartitioned before being exploded.
LOCAL_COPIES = 64


def expand_copies(counts_df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 1 in ``COPY_NO``.

    Counts must be positive. To keep arrays small, n copies are generated in about sqrt(n) chunks of sqrt(n) rows.
    """
    low_count_df = counts_df.filter(f"{count_col} <= {LOCAL_COPIES}").selectExpr(
        "*", f"{count_col} AS _size", "1L AS _first"
    )
    high_count_df = counts_df.filter(f"{count_col} > {LOCAL_COPIES}").selectExpr(
        "*", f"ceil(sqrt({count_col})) + {LOCAL_COPIES} AS _size"
    )
    high_count_df = high_count_df.selectExpr(
        "*", f"explode(sequence(1L, {count_col}, _size)) AS _first"
    )
    chunks_df = union_with_shuffle_reuse(
        low_count_df,
        high_count_df.repartition(get_shuffle_parallelism(counts_df.sparkSession)),
    )
    copy_number_sql = f"explode(sequence(_first, least({count_col}, _first + _size - 1))) AS {COPY_NO}"
    return chunks_df.selectExpr("*", copy_number_sql).drop("_first", "_size", count_col)


def number_copies(df: DataFrame) -> DataFrame:
    """Add ``COPY_NO``, a 1-based row number within each group of exact duplicates.

    Duplicates are counted before the shuffle and expanded after it, so they cannot skew it.
    """
    counts_df = df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("_copies"))
    return expand_copies(counts_df, "_copies")
