"""Shuffle and aggregate large volumes of integer tuples as compressed columnar blocks.

One Spark row per n-gram or posting takes several times the size of the source text. Instead, each task batches
its tuples into per-shard blocks, and Spark shuffles each block as a single row. In this module, a *matrix* is a
``uint64`` array of shape (n_columns, n_tuples).
"""

from __future__ import annotations

import functools
import itertools
import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takeup.llm.arrays import groups, find_runs, sort_order
from takeup.llm.batches import Batches, map_batches
from takeup.session import get_shuffle_parallelism

Matrices = Iterator[np.ndarray]
ShardedMatrices = Iterator[tuple[np.ndarray, np.ndarray]]
Emit = Callable[[Batches], ShardedMatrices]

# Number of tuples a task buffers before aggregating by key.
COMBINE_ROWS = 500_000

# Above this many shards, each block would contain only a few dozen tuples.
MAX_FAN_OUT = 8_192

_SHARDS_PER_TASK = 8

# Smaller byte planes do not justify the overhead of a separate entropy coding table.
_MIN_PLANE_BYTES = 512


def build_matrix(*columns: np.ndarray) -> np.ndarray:
    """Stack integer columns into a ``uint64`` matrix."""
    return np.array(columns, dtype=np.uint64)


def _byte_planes(matrix: np.ndarray) -> np.ndarray:
    """Return a byte view of the matrix with axes (column, byte position, tuple)."""
    return matrix.view(np.uint8).reshape(*matrix.shape, 8).swapaxes(1, 2)


@functools.lru_cache
def _planes_in_use(widths: bytes) -> tuple[np.ndarray, ...]:
    return np.nonzero(np.arange(8) < np.frombuffer(widths, np.uint8)[:, None])


def _pack(matrix: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress a matrix by byte plane, omitting each column's all-zero high-order planes."""
    widths = bytes(
        max(1, (col_max.bit_length() + 7) // 8)
        for col_max in matrix.max(axis=1, initial=0).tolist()
    )
    header = bytes([len(widths)]) + widths
    planes = np.ascontiguousarray(_byte_planes(matrix)[_planes_in_use(widths)])
    if matrix.shape[1] < _MIN_PLANE_BYTES:
        return header + compressor.compress(planes.tobytes())
    stream = compressor.compressobj(planes.size)
    chunks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([header, *chunks, stream.flush()])


def _unpack(block: bytes, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    widths = block[1 : 1 + block[0]]
    planes = np.frombuffer(
        decompressor.decompress(block[1 + block[0] :]), np.uint8
    ).reshape(sum(widths), -1)
    matrix = np.zeros((len(widths), planes.shape[1]), np.uint64)
    _byte_planes(matrix)[_planes_in_use(widths)] = planes
    return matrix


def _shuffle_blocks(
    df: DataFrame, emit: Emit, n_shards: int, n_columns: int, n_bundles: int
) -> DataFrame:
    def encode_blocks(batches: Batches) -> Batches:
        compressor = zstandard.ZstdCompressor(level=1)
        for shards, matrix in emit(batches):
            packed = {
                shard: _pack(matrix.take(indices, axis=1), compressor)
                for shard, indices in groups(shards)
            }
            yield pa.record_batch(
                {
                    "shard": pa.array(packed.keys(), pa.int64()),
                    "block": pa.array(packed.values(), pa.binary()),
                }
            )

    spark = df.sparkSession
    empty_block = _pack(np.zeros((n_columns, 0), np.uint64), zstandard.ZstdCompressor())
    placeholders_df = spark.range(n_shards, numPartitions=1).select(
        "id", F.lit(empty_block)
    )
    blocks_df = map_batches(df, encode_blocks, "shard long, block binary").union(
        placeholders_df
    )
    n_partitions = max(get_shuffle_parallelism(spark), n_shards // _SHARDS_PER_TASK)
    return blocks_df.repartition(
        n_partitions, F.col("shard") % n_bundles
    ).sortWithinPartitions("shard")


def scatter(
    df: DataFrame,
    emit: Emit,
    n_shards: int,
    n_columns: int,
    n_bundles: int | None = None,
) -> DataFrame:
    """Shuffle tuples by shard. ``emit`` maps a partition's batches to (shard IDs, matrix) pairs.

    Every shard also receives an empty matrix, so shards without data are still gathered and write their output.
    Shards with the same ``shard % n_bundles`` go to the same partition.

    Above ``MAX_FAN_OUT`` shards, a two-stage shuffle keeps the blocks large. The n shards are split into groups
    of sqrt(n). Each task sends all its tuples for a group to one relay shard, which redistributes them.
    """
    n_bundles = n_bundles or n_shards
    if n_shards <= MAX_FAN_OUT:
        return _shuffle_blocks(df, emit, n_shards, n_columns, n_bundles)
    group_size = math.isqrt(n_shards)

    def route_to_relays(batches: Batches) -> ShardedMatrices:
        # Derive the relay from the partition ID alone so that routing is deterministic across task retries.
        relay_offset = TaskContext.get().partitionId() % group_size
        for shards, matrix in emit(batches):
            shard_offsets = shards % group_size
            yield shards - shard_offsets + relay_offset, build_matrix(
                shard_offsets, *matrix
            )

    def route_from_relays(batches: Batches) -> ShardedMatrices:
        for shard, matrices in gather(batches):
            for matrix in _coalesce_matrices(matrices):
                yield shard - shard % group_size + matrix[0], matrix[1:]

    relay_df = _shuffle_blocks(df, route_to_relays, n_shards, n_columns + 1, n_shards)
    return _shuffle_blocks(relay_df, route_from_relays, n_shards, n_columns, n_bundles)


def gather(batches: Batches) -> Iterator[tuple[int, Matrices]]:
    """Yield (shard ID, matrix iterator) for each shard in a partition of the :func:`scatter` output."""
    decompressor = zstandard.ZstdDecompressor()
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["block"])
    )
    for shard, blocks in itertools.groupby(rows, operator.itemgetter(0)):
        yield shard, (_unpack(block.as_py(), decompressor) for _, block in blocks)


def sum_by_key(matrix: Sequence[np.ndarray], n_keys: int) -> np.ndarray:
    """Group by the first ``n_keys`` columns and sum the rest, returning tuples sorted by key."""
    order = sort_order(*matrix[:n_keys])
    starts, _ = find_runs(*(column[order] for column in matrix[:n_keys]))
    result = np.empty((len(matrix), len(starts)), np.uint64)
    first_idx = order[starts]
    for i, column in enumerate(matrix):
        result[i] = (
            column[first_idx]
            if i < n_keys
            else np.add.reduceat(column[order], starts, dtype=np.uint64)
        )
    return result


def count_tuples(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sorted distinct tuples with a count column appended."""
    return sum_by_key([*columns, np.ones(len(columns[0]), bool)], len(columns))


def _coalesce_matrices(matrices: Iterable[np.ndarray]) -> Matrices:
    """Concatenate small matrices into batches of about ``COMBINE_ROWS`` tuples."""
    buffer, n_buffered = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        n_buffered += matrix.shape[1]
        if n_buffered >= COMBINE_ROWS:
            combined = np.concatenate(buffer, axis=1)
            buffer = []
            n_buffered = 0
            yield combined
    if buffer:
        yield np.concatenate(buffer, axis=1)


def partial_sums(matrices: Iterable[np.ndarray], n_keys: int) -> Matrices:
    """Pre-aggregate by key before a shuffle (map-side combine), in batches to bound memory use."""
    return (sum_by_key(matrix, n_keys) for matrix in _coalesce_matrices(matrices))


def final_sums(matrices: Iterable[np.ndarray], n_keys: int) -> np.ndarray:
    """Sum a shard's matrices by key. Memory use scales with the number of distinct keys, not the input size."""
    buffer = []
    n_buffered = 0
    limit = 2 * COMBINE_ROWS
    for matrix in matrices:
        buffer.append(matrix)
        n_buffered += matrix.shape[1]
        if n_buffered >= limit:
            buffer = [np.concatenate(buffer, axis=1)]
            buffer = [sum_by_key(buffer.pop(), n_keys)]
            n_buffered = buffer[0].shape[1]
            limit = max(limit, 2 * n_buffered)
    buffer = [np.concatenate(buffer, axis=1)]
    return sum_by_key(buffer.pop(), n_keys)
