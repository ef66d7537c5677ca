"""Helpers for small files and directories on any Hadoop file system that Spark writes to."""

from __future__ import annotations

import hashlib
import json
import uuid
from datetime import datetime, timezone
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """A file's fully qualified URI, size in bytes and modification time in epoch milliseconds."""

    path: str
    n_bytes: int
    modified: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def require(spark: SparkSession, path: str, description: str) -> str:
    """Return the path or glob, raising ``FileNotFoundError`` with ``description`` if nothing matches it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"{description} not found: {path}")
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory. Some file systems raise if a parent component is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not (fs.isDirectory(hadoop_path.getParent()) and fs.exists(hadoop_path)):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """Recursively list the files at a path or glob, sorted. Like Spark, skip children that start with _ or a dot."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    data_files = []
    pending = list(fs.globStatus(hadoop_path) or [])
    while pending:
        status = pending.pop()
        if status.isFile():
            data_files.append(
                DataFile(
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        else:
            children = fs.listStatus(status.getPath())
            pending += [
                child
                for child in children
                if not child.getPath().getName().startswith(("_", "."))
            ]
    return sorted(data_files)


def listing_digest(spark: SparkSession, path: str) -> str:
    """Hash the recursive file listing to detect added or removed files and changes in size or modification time."""
    return hashlib.sha256(json.dumps(list_data_files(spark, path)).encode()).hexdigest()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory and any missing parents, and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a new file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write one JSON document to a new file."""
    write_bytes(spark, path, json.dumps(value, indent=2, ensure_ascii=False).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read one JSON document."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"file not found: {path}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> Any | None:
    """Read a job's JSON commit marker. Return None if the job stopped before or while writing it."""
    try:
        return read_json(spark, path)
    except (FileNotFoundError, ValueError):
        return None


def utc_now() -> str:
    """Return the current UTC time in ISO 8601 format, with second precision."""
    return datetime.now(timezone.utc).isoformat(timespec="seconds")


def new_run_name() -> str:
    """Generate a unique run directory name that sorts chronologically."""
    return f"run_{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}_{uuid.uuid4().hex[:8]}"


def new_run_folder(parent: str) -> str:
    """Return a unique run path under ``parent``."""
    return f"{parent}/{new_run_name()}"


def new_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
