"""Versioned outputs that are replaced or appended to without deleting files.

Data is written to a new directory and then made visible by a small commit marker. A job can therefore fail
at any point, on any file system, and readers still see only committed data. Directories that no current
marker references are obsolete and are left for external cleanup.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from takeup.functions.names import quoted
from takeup.sources import files
from takeup.sources.csv import read_written_csv, write_csv

_ATTEMPT = "attempt"

# A merge triggers compaction when the table has more parts than this.
MAX_PARTS = 8


class Version(NamedTuple):
    """A version's data directory and the metadata recorded by its writer."""

    folder: str
    facts: dict[str, Any]


@dataclass(frozen=True)
class VersionedFolder:
    """An output directory whose readers see the latest committed version."""

    spark: SparkSession
    path: str

    def _marker(self, version_no: int) -> str:
        return f"{self.path}/_versions/{version_no:010d}.json"

    def _last_number(self) -> int:
        """Find the highest marker number by exponential search. Markers are numbered from 1 without gaps."""

        def is_unused(version_no: int) -> bool:
            return not files.exists(self.spark, self._marker(version_no))

        if not files.is_folder(self.spark, self.path):
            return 0
        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, upper_bound // 2, key=is_unused)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for version_no in range(self._last_number(), 0, -1):
            if marker := files.read_marker(self.spark, self._marker(version_no)):
                return Version(f"{self.path}/{marker['folder']}", marker["facts"])
        return None

    def require(self, description: str) -> Version:
        """Like :meth:`latest`, but raise ``FileNotFoundError`` with ``description`` if there is no version."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{description} not found: {self.path}")
        return version

    @contextmanager
    def publish(self, **facts: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it as the latest if the block succeeds.

        The block may add metadata to ``facts``. The commit fails if a concurrent writer publishes first.
        """
        version_no = self._last_number() + 1
        run_name = files.new_run_name()
        yield Version(f"{self.path}/{run_name}", facts)
        marker = {"folder": run_name, "facts": facts, "finished_at": files.utc_now()}
        files.write_json(self.spark, self._marker(version_no), marker)


def max_per_key(df: DataFrame, key: str, *precedences: Sequence[str]) -> DataFrame:
    """Return the lexicographic maximum of each column group in ``precedences`` per key. Nulls sort lowest."""
    max_exprs = [
        F.max(F.struct(*columns)).alias(f"part_{i}")
        for i, columns in enumerate(precedences)
    ]
    return (
        df.groupBy(key)
        .agg(*max_exprs)
        .select(key, *[f"part_{i}.*" for i in range(len(max_exprs))])
    )


class SnapshotTable(VersionedFolder):
    """A versioned Parquet table, updated by a full overwrite or an incremental merge."""

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _read(self, folder: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(folder)

    def _rows(self, version: Version) -> DataFrame:
        if "parts" in version.facts:
            return self._combined(version.facts["parts"], version.facts)
        return self._read(version.folder, StructType.fromJson(version.facts["schema"]))

    def _combined(self, parts: Sequence[Sequence], facts: dict[str, Any]) -> DataFrame:
        folders = [f"{self.path}/{name}" for name, _ in parts]
        df = self.spark.read.schema(StructType.fromJson(facts["schema"])).parquet(
            *folders
        )
        return (
            max_per_key(df, facts["key"], *facts["precedences"])
            if len(parts) > 1
            else df
        )

    def _new_part(self, df: DataFrame, folder: str) -> tuple[str, int]:
        df.write.parquet(folder)
        return folder.rpartition("/")[2], sum(
            file.n_bytes for file in files.list_data_files(self.spark, folder)
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot. Raise ``FileNotFoundError`` if the table has never been written."""
        return self._rows(self.require("stored table"))

    def read_if_any(self) -> DataFrame | None:
        """Read the latest snapshot, or return None if the table has never been written."""
        version = self.latest()
        return self._rows(version) if version else None

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may derive from the current snapshot, and return the new snapshot."""
        with self.publish(schema=df.schema.jsonValue()) as version:
            self._write(df, version.folder)
        return self._rows(version)

    def merge(
        self, updates: DataFrame, key: str, *precedences: Sequence[str]
    ) -> DataFrame:
        """Upsert ``updates`` and return the table, which holds :func:`max_per_key` of all rows ever merged.

        Merges are idempotent and independent of order and batching. Only the deduplicated updates are written, as
        a new part, and parts are merged on read. Above ``MAX_PARTS``, the newest parts are compacted, including an
        older part only if the newer ones total at least its size. Amortized writes thus scale with the rows merged.
        """
        with self.publish() as version:
            previous = self.latest()
            if previous and "parts" not in previous.facts:
                raise ValueError(
                    f"{self.path} was written whole; merge its rows into a new table"
                )
            parts, column_groups = (
                (previous.facts["parts"], previous.facts["precedences"])
                if previous
                else ([], [])
            )
            column_groups = column_groups + [
                list(cols) for cols in precedences if list(cols) not in column_groups
            ]
            if previous:
                updates = updates.unionByName(
                    self._rows(previous).limit(0), allowMissingColumns=True
                )
            deduped_df = max_per_key(updates, key, *column_groups)
            version.facts.update(
                schema=deduped_df.schema.jsonValue(),
                key=key,
                precedences=column_groups,
                parts=parts,
            )
            parts.append(self._new_part(deduped_df, version.folder))
            if len(parts) > MAX_PARTS:
                sizes = [n_bytes for _, n_bytes in parts]
                start = next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    len(parts) - 2,
                )
                compacted_df = self._combined(parts[start:], version.facts)
                parts[start:] = [
                    self._new_part(compacted_df, f"{version.folder}_compacted")
                ]
        return self._rows(version)


class CsvSnapshotTable(SnapshotTable):
    """A snapshot table stored as CSV with a header, for downstream tools that cannot read Parquet."""

    def _write(self, df: DataFrame, folder: str) -> None:
        write_csv(df, folder)

    def _read(self, folder: str, schema: StructType) -> DataFrame:
        return read_written_csv(self.spark, folder, schema)


@dataclass(frozen=True)
class PartitionedTable:
    """An append-only Parquet table partitioned by ``key``, where each partition is committed exactly once.

    Each write attempt has its own directory, and the partition's commit marker identifies the successful
    attempt. A retry therefore supersedes the output of a failed attempt.
    """

    spark: SparkSession
    path: str
    key: str

    def _markers(self) -> list[str]:
        return files.list_folder(self.spark, f"{self.path}/_finished")

    def finished(self) -> set[str]:
        """Return the keys of the committed partitions as strings."""
        return {marker.rpartition("@")[0] for marker in self._markers()}

    def add(
        self,
        df: DataFrame,
        keys: Iterable[object],
        partition_further: Sequence[str] = (),
    ) -> None:
        """Write ``df`` as the partitions ``keys`` (dates or numbers), leaving committed partitions unchanged."""
        pending_keys = {str(key) for key in keys} - self.finished()
        attempt_id = f"a{uuid.uuid4().hex[:12]}"
        if pending_keys:
            tagged_df = df.withColumn(_ATTEMPT, F.lit(attempt_id))
            tagged_df.write.partitionBy(self.key, _ATTEMPT, *partition_further).parquet(
                self.path, "append"
            )
        for key in sorted(pending_keys):
            files.write_json(
                self.spark,
                f"{self.path}/_finished/{key}@{attempt_id}",
                df.schema.jsonValue(),
            )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the committed partitions. ``schema`` is required if there are none."""
        markers = self._markers()
        if schema is None:
            json_schemas = (
                files.read_marker(self.spark, f"{self.path}/_finished/{marker}")
                for marker in markers
            )
            schema = next(map(StructType.fromJson, filter(None, json_schemas)), None)
        if schema is None:
            raise FileNotFoundError(f"stored table not found: {self.path}")
        if not markers:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(
            StructType(list(schema)).add(_ATTEMPT, "string")
        ).parquet(self.path)
        # Filter by excluding the few uncommitted attempts, so the query plan does not grow with the table's history.
        attempts = {
            "@".join(re.findall(rf"=([^/]*)/{_ATTEMPT}=(\w+)/", file)[-1])
            for file in df.inputFiles()
        }
        marker_col = F.concat_ws("@", F.col(quoted(self.key)).cast("string"), _ATTEMPT)
        return df.filter(~marker_col.isin(sorted(attempts - set(markers)))).select(
            *map(quoted, schema.names)
        )
