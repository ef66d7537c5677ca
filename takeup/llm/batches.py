"""Helpers for running NumPy code on Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from takeup.llm.arrays import slices_by_weight
from takeup.sources import files
from takeup.sources.scratch import temporary_folder

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
CHUNK_BYTES = 3 << 20

_applications_with_package: set[str] = set()


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once. Skip it if loaded from an archive, which they already have."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    uri = f"{temporary_folder(spark)}/{package_dir.name}-sources.zip"
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    files.write_bytes(spark, uri, buffer.getvalue())
    sc.addPyFile(uri)
    _applications_with_package.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with batches small enough to fit in worker memory.

    Spark reads the batch size at execution time, so it is set on the session unless already configured.
    """
    _distribute_package(df.sparkSession)
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return df.mapInArrow(func, schema)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Batches:
    """Split batches to at most ``max_bytes`` of ``column`` each. An oversized value stays intact in its own batch."""
    for batch in batches:
        for row_slice in slices_by_weight(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def text_bytes(batch: pa.RecordBatch) -> list[bytes]:
    """Return each ``text`` value as UTF-8 bytes."""
    return batch["text"].cast(pa.large_binary()).to_pylist()
