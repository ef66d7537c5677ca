"""Direct file I/O from tasks, in a folder shared by all executors.

Files are opened with PyArrow, so the folder can be on a mounted file system, HDFS, S3 or GCS. Only mounted
file systems support memory mapping; the others use range reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from takeup.llm.arrays import concat_ranges
from takeup.sources import files

_BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its full URI. It must be new or empty, so nothing is overwritten."""
    if files.list_folder(spark, folder):
        raise FileExistsError(f"output folder is not empty: {folder}")
    return files.make_folder(spark, folder)


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


@contextmanager
def atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Open a stream to a temporary file that is renamed on success, so task failures and retries are safe."""
    file_system, path = locate(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream
    except BaseException:
        if file_system.get_file_info(temp_path).is_file:
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def open_input(uri: str) -> pa.NativeFile:
    """Open a file for random access, without decompression."""
    file_system, path = locate(uri)
    return pa.memory_map(path) if can_map(uri) else file_system.open_input_file(path)


def can_map(uri: str) -> bool:
    """Return whether the file is on a mounted file system and can be memory-mapped."""
    return uri.startswith("file:")


def read_array(
    source: pa.NativeFile, dtype: str, start: int = 0, length: int | None = None
) -> np.ndarray:
    """Read elements from a flat file (all by default). Returns a zero-copy view if the file is memory-mapped."""
    item_size = np.dtype(dtype).itemsize
    source.seek(start * item_size)
    return np.frombuffer(
        source.read_buffer(None if length is None else length * item_size), dtype
    )


def read_ranges(
    uri: str, dtype: str, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read and concatenate several ranges of elements from a flat file."""
    with open_input(uri) as source:
        if can_map(uri):
            return read_array(source, dtype)[concat_ranges(starts, lengths)]
        return np.concatenate(
            [
                read_array(source, dtype, *span)
                for span in zip(starts.tolist(), lengths.tolist())
            ]
        )
