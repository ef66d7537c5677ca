"""Read input tables and register them as temporary views."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from takeup.functions.values import array_literal
from takeup.sources import files
from takeup.sources.csv import read_csv
from takeup.sources.versions import SnapshotTable

_CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named Parquet table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_input(spark, table_path(data_dir, name))


def is_csv(path: str) -> bool:
    """Return whether a file, directory or glob has a CSV extension."""
    return path.rstrip("/").lower().endswith(_CSV_SUFFIXES)


def read_input(spark: SparkSession, path: str) -> DataFrame:
    """Read a path as CSV (by extension), a snapshot table or plain Parquet, in that order. The path must exist."""
    if is_csv(path):
        return read_csv(spark, path)
    snapshot_df = SnapshotTable(spark, path).read_if_any()
    return (
        spark.read.parquet(files.require(spark, path, "input table"))
        if snapshot_df is None
        else snapshot_df
    )


def store_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Write ``df`` as the table ``name`` in ``folder`` and register a temporary view with the same name.

    The write replaces any previous load, so reloading does not duplicate rows.
    """
    snapshot_df = SnapshotTable(df.sparkSession, f"{folder}/{name}").replace(df)
    snapshot_df.createOrReplaceTempView(name)
    return snapshot_df


def load_table(spark: SparkSession, source: str, name: str, folder: str) -> DataFrame:
    """Register an input as the temporary view ``name``, replacing any previous load.

    CSV is parsed once and stored in ``folder``. Parquet is read in place, since copying it has no benefit.
    """
    df = read_input(spark, source)
    if is_csv(source):
        return store_table(df, name, folder)
    df.createOrReplaceTempView(name)
    return df


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, such as fitted per-column statistics, without a Python worker."""
    field_names = StructType.fromDDL(schema).names
    records = array_literal(
        [dict(zip(field_names, row)) for row in rows], f"struct<{schema}>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))
