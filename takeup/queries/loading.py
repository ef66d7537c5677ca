"""Customer data ingestion and export: CSV extracts, CSV snapshots and schema checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from takeup.operators.profiling import detect_schema_changes
from takeup.sources.extracts import Extracts
from takeup.sources.scratch import scratch_folder
from takeup.sources.tables import read_table, store_table
from takeup.sources.versions import CsvSnapshotTable


def infer_extract_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and count missing values for each extract, without sampling."""
    return Extracts(
        read_table(spark, data_dir, "extract_lines"), declared={}
    ).inferred_schema()


def validate_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return malformed extract lines with their location and reason, so they can be fixed upstream."""
    malformed_df = Extracts(read_table(spark, data_dir, "extract_lines")).faults()
    return store_table(
        malformed_df, "extract_faults", scratch_folder(spark, "quarantine")
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table as CSV and read it back. NaN and empty strings become null; nothing else changes."""
    csv_table = CsvSnapshotTable(spark, scratch_folder(spark, "handover"))
    return csv_table.replace(read_table(spark, data_dir, "offers_train"))


def batch_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check scoring batches against the training schema: absent or extra columns, type changes and missing values."""
    batches = {
        name: read_table(spark, data_dir, name)
        for name in ("offers_oot", "offers_feed")
    }
    return detect_schema_changes(read_table(spark, data_dir, "offers_train"), batches)
