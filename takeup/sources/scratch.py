"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from takeup.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_temporary_folders: dict[tuple[str, str], str] = {}


@functools.cache
def _create_local_root() -> str:
    return tempfile.mkdtemp(prefix="takeup-")


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return _create_local_root()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
    )


def _application_folder(spark: SparkSession) -> str:
    return f"{_shared_root(spark)}/takeup-{spark.sparkContext.applicationId}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for outputs that must persist after the application exits."""
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the context's checkpoint directory if it has none, so iterative algorithms can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_shared_root(spark))


def _temporary_root(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, _shared_root(spark))
    if cache_key not in _temporary_folders:
        _temporary_folders[cache_key] = files.new_temporary_folder(
            spark, _application_folder(spark)
        )
    return _temporary_folders[cache_key]


def temporary_folder(spark: SparkSession) -> str:
    """Create a directory shared by all executors and deleted on application exit. Return its fully qualified URI."""
    return files.make_folder(spark, f"{_temporary_root(spark)}/{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing Parquet that is kept until application exit.

    Unlike ``checkpoint()``, Parquet gives later scans column pruning and cheap row counts.
    """
    spark = df.sparkSession
    path = f"{_temporary_root(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the result of :func:`materialize` and a dict of the aggregates evaluated over it."""
    materialized = materialize(df)
    return (
        materialized,
        materialized.agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .first()
        .asDict(),
    )
