"""A streaming source for landing directories, and sinks with exactly-once output across restarts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from takeup.session import session_conf
from takeup.sources import files
from takeup.sources.versions import PartitionedTable, SnapshotTable

BATCH_ID = "batch_id"

# By default a file source skips files a week older than the newest one, which could drop late deliveries.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# For state that grows with the number of customers: keep it on disk and checkpoint only the changelog.
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream Parquet files from a landing directory with an explicit schema."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT
    )
    return reader.parquet(files.require(spark, folder, "landing folder"))


@dataclass(frozen=True)
class StreamOutput:
    """The directory for a streaming job's output table and checkpoint, plus its trigger and state settings.

    Without ``interval``, the job processes all available data and stops, to be restarted by a scheduler.
    With an interval such as ``"5 minutes"``, it keeps running. ``state_partitions`` defaults to the session's
    shuffle partitions and cannot change after the first run.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    @property
    def table(self) -> str:
        """The path of the job's output table."""
        return f"{self.folder}/table"

    def batches(self, spark: SparkSession, name: str = "table") -> PartitionedTable:
        """Return the named table, partitioned by batch id so that replayed micro-batches do not duplicate rows."""
        return PartitionedTable(spark, f"{self.folder}/{name}", BATCH_ID)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, large_state: bool = False
    ) -> StreamingQuery:
        conf = (
            dict(_ROCKSDB_STATE_CONF)
            if large_state and spark.conf.get(_STATE_PROVIDER, None) is None
            else {}
        )
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_conf(spark, conf):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def append(self, df: DataFrame) -> StreamingQuery:
        """Append rows to the output table. Spark's file sink provides exactly-once semantics."""
        return self._start(
            df.sparkSession, df.writeStream.format("parquet").option("path", self.table)
        )

    def each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch to ``process_batch``, which must be idempotent for a given batch id."""
        return self._start(df.sparkSession, df.writeStream.foreachBatch(process_batch))

    def refresh(
        self,
        agg_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Write a running aggregate as a new snapshot after each micro-batch, applying ``transform`` if given."""

        def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
            SnapshotTable(batch_df.sparkSession, self.table).replace(
                transform(batch_df) if transform else batch_df
            )

        writer = agg_df.writeStream.outputMode("complete").foreachBatch(write_snapshot)
        return self._start(agg_df.sparkSession, writer)

    def merge_rising(self, agg_df: DataFrame, key: str) -> StreamingQuery:
        """Upsert only the rows changed by each micro-batch. The aggregates must be monotonically non-decreasing."""
        measures = [[name] for name in agg_df.columns if name != key]

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            SnapshotTable(batch_df.sparkSession, self.table).merge(
                batch_df, key, *measures
            )

        writer = agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        return self._start(agg_df.sparkSession, writer, large_state=True)
