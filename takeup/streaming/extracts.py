"""Ingest CSV extracts from a landing directory, loading each file exactly once."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from takeup.functions.names import quoted
from takeup.plans.load import Load
from takeup.session import run_concurrently
from takeup.settings import DEFAULTS, Settings
from takeup.sources import files
from takeup.sources.extracts import CUSTOMER_EXTRACT, Extracts
from takeup.sources.lines import (
    LF_READ_OPTIONS,
    with_line_numbers,
    with_file_position,
    strip_trailing_cr,
)
from takeup.streaming.runner import NO_FILE_AGE_LIMIT, BATCH_ID, StreamOutput

_TABLES = ("table", "quarantine")


def load_landing_extracts(
    spark: SparkSession,
    landing_dir: str,
    output: StreamOutput,
    column_types: Mapping[str, str] = CUSTOMER_EXTRACT,
) -> StreamingQuery:
    """Append typed rows from new files to the output table, and rejected lines to a quarantine table.

    A micro-batch contains whole files, so every line is processed together with its file's header.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        extracts = Extracts(
            strip_trailing_cr(with_line_numbers(batch_df)), column_types
        )
        writes = [
            functools.partial(
                output.batches(spark, name).add,
                df.withColumn(BATCH_ID, F.lit(batch_id)),
                [batch_id],
            )
            for name, df in zip(_TABLES, (extracts.accepted(), extracts.rejected()))
        ]
        run_concurrently(batch_df.sparkSession, writes)

    reader = spark.readStream.options(
        recursiveFileLookup=True, **LF_READ_OPTIONS, **NO_FILE_AGE_LIMIT
    )
    return output.each_batch(
        with_file_position(
            reader.text(files.require(spark, landing_dir, "landing folder"))
        ),
        process_batch,
    )


def read_loaded_extracts(
    spark: SparkSession,
    output: StreamOutput,
    column_types: Mapping[str, str] = CUSTOMER_EXTRACT,
) -> Load:
    """Read the output and quarantine tables written by :func:`load_landing_extracts`. Both may be empty."""
    data_ddl = ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )

    def read_table(name: str, columns_ddl: str) -> DataFrame:
        schema = StructType.fromDDL(
            f"file_name string, {columns_ddl}, {BATCH_ID} bigint"
        )
        return output.batches(spark, name).read(schema).drop(BATCH_ID)

    return Load(
        *map(
            read_table,
            _TABLES,
            (data_ddl, "line_no bigint, reason string, line_text string"),
        )
    )


def compute_control_totals(load: Load, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute per-file control totals for reconciling a load against the sender's reported totals."""
    lines = load.table.withColumn("is_loaded", F.lit(True)).unionByName(
        load.quarantine.select("file_name", F.lit(False).alias("is_loaded")),
        allowMissingColumns=True,
    )
    return lines.groupBy("file_name").agg(
        F.expr("count_if(is_loaded) AS n_loaded"),
        F.expr("count_if(NOT is_loaded) AS n_rejected"),
        F.count_if(F.col(settings.label) == 1).alias("responders"),
        F.sum(settings.offer_amount).alias(f"total_{settings.offer_amount}"),
    )
