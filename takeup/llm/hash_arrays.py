"""Read-only maps from 64-bit hashes to integer tuples, stored as sorted arrays that workers memory-map.

A task sorts one shard at a time. Each shard has four arrays: bucket offsets indexed by the leading hash bits, the
remaining hash bits in sorted order, a dictionary code per hash, and the dictionary of distinct value tuples. A file
contains multiple shards followed by a shard index, and lookups are vectorised across its shards. Workers on the
same machine share the mapped pages, and no process loads an entire map into memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa

from takeup.llm import storage
from takeup.llm.arrays import (
    LOW_BYTE_MASKS,
    factorize,
    groups,
    hash_rows,
    lengths_to_offsets,
    sort_order,
)

_ALIGNMENT = 8
_HASHES_PER_BUCKET = 16
_MIN_FILES = 128
_MAX_SHARDS_PER_FILE = 256
_MAX_MAPPED_FILES = 4_096

_DIRECTORY_DTYPE = np.dtype("<u4")

# Shard index entry: start offset in bytes, relative offsets of the later arrays, total size, and encoding widths.
_ENTRY_FIELDS = (
    "start",
    "remainders",
    "codes",
    "values",
    "size",
    "bucket_bits",
    "code_bytes",
    "value_bytes",
)
_ENTRY_DTYPE = np.dtype([(name, "<i8") for name in _ENTRY_FIELDS])


def file_count(n_shards: int) -> int:
    """Return a file count high enough for parallel writes but low enough to batch many lookups per file."""
    return min(
        n_shards,
        max(
            _MIN_FILES,
            math.isqrt(4 * n_shards),
            math.ceil(n_shards / _MAX_SHARDS_PER_FILE),
        ),
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values, np.min_scalar_type(values.max(initial=0)))


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Argsort by as many leading bits as fit in one fast pass, then resolve the few ties using the full hash."""
    prefix_order = sort_order(hashes >> max(1, len(hashes).bit_length()))
    return prefix_order[np.argsort(hashes[prefix_order], kind="stable")]


def _split_hashes(
    hashes: np.ndarray, bucket_bits: np.ndarray | int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Split each hash into a bucket (the leading bits) and a remainder (the following bits that fit in ``dtype``)."""
    buckets = (hashes >> (64 - bucket_bits)).view(np.int64)
    return buckets, (hashes << bucket_bits >> (64 - 8 * dtype.itemsize)).astype(dtype)


def _read_packed_integers(
    data: np.ndarray, starts: np.ndarray, n_bytes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Read integers from packed arrays, each with its own start offset and element size in bytes."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return (words[starts + indices * n_bytes] & LOW_BYTE_MASKS[n_bytes]).view(np.int64)


class HashArrays:
    """A sharded map stored in files starting with ``path_prefix``. Each hash maps to ``width`` values.

    ``compact`` stores only 32 bits after the bucket bits. This halves the file size, with a collision rate below
    four per billion lookups regardless of the map size.
    """

    def __init__(
        self, path_prefix: str, n_shards: int, width: int = 1, compact: bool = False
    ) -> None:
        self.n_shards = n_shards
        self.n_files = file_count(n_shards)
        self._stem = path_prefix
        self._width = width
        self._stored = np.dtype("<u4" if compact else "<u8")
        self._mapped: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _uri(self, file_id: int) -> str:
        return f"{self._stem}-{file_id:06d}.hashes"

    def _shards_in(self, file_id: int) -> range:
        return range(file_id, self.n_shards, self.n_files)

    def _append(
        self, out: pa.NativeFile, hashes: np.ndarray, values: np.ndarray
    ) -> tuple[int, ...]:
        """Write one shard's arrays and return its index entry."""
        order = _argsort_hashes(hashes)
        bucket_bits = max(1, (len(hashes) // _HASHES_PER_BUCKET).bit_length())
        buckets, remainders = _split_hashes(hashes[order], bucket_bits, self._stored)
        uniques, codes = factorize(hash_rows(values))
        unique_idx = np.zeros(len(uniques), np.int64)
        unique_idx[codes] = np.arange(len(codes))

        directory = lengths_to_offsets(
            np.bincount(buckets, minlength=1 << bucket_bits)
        ).astype(_DIRECTORY_DTYPE)
        codes = _downcast(codes)[order]
        tuples = _downcast(values[:, unique_idx].T)
        start = out.tell()
        ends = []
        for array in (directory, remainders, codes, tuples):
            out.write(array.tobytes() + bytes(-array.nbytes % _ALIGNMENT))
            ends.append(out.tell() - start)
        return start, *ends, bucket_bits, codes.itemsize, tuples.itemsize

    def _index(self, source: pa.NativeFile, file_id: int) -> np.ndarray:
        start = source.size() - len(self._shards_in(file_id)) * _ENTRY_DTYPE.itemsize
        return storage.read_array(source, "u1", start).view(_ENTRY_DTYPE)

    def _regions(
        self, file_id: int, slots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Group lookups by file region, yielding (lookup indices, region bytes, shard index, slots in that index).

        A memory-mapped file is a single region. Other files are read one shard at a time.
        """
        if file_id not in self._mapped:
            with storage.open_input(self._uri(file_id)) as source:
                index = self._index(source, file_id)
                if not storage.can_map(self._uri(file_id)):
                    for slot, lookup_idx in groups(slots):
                        entry = index[[slot]]
                        start, entry["start"] = int(entry["start"][0]), 0
                        data = storage.read_array(
                            source, "u1", start, int(entry["size"][0]) + _ALIGNMENT
                        )
                        yield lookup_idx, data, entry, np.zeros_like(lookup_idx)
                    return
                if len(self._mapped) == _MAX_MAPPED_FILES:
                    self._mapped.popitem()
                self._mapped[file_id] = storage.read_array(source, "u1"), index
        yield np.arange(len(slots)), *self._mapped[file_id], slots

    def _search(
        self, hashes: np.ndarray, data: np.ndarray, index: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search each hash's bucket and return the indices of the matched hashes and their value matrix."""
        directories = data.view(_DIRECTORY_DTYPE)
        remainders = data.view(self._stored)
        starts = index["start"]
        buckets, targets = _split_hashes(
            hashes, index["bucket_bits"].astype(np.uint64)[slots], self._stored
        )
        buckets += (starts // _DIRECTORY_DTYPE.itemsize)[slots]
        base = ((starts + index["remainders"]) // self._stored.itemsize)[slots]
        pos = base + directories[buckets]
        end = base + directories[buckets + 1]
        for level in reversed(range(int((end - pos).max()).bit_length())):
            probe = pos + ((1 << level) - 1)
            pos += ((probe < end) & (remainders.take(probe, mode="clip") < targets)) * (
                1 << level
            )
        hits = np.flatnonzero(
            (pos < end) & (remainders.take(pos, mode="clip") == targets)
        )

        slots = slots[hits]
        codes = _read_packed_integers(
            data,
            (starts + index["codes"])[slots],
            index["code_bytes"][slots],
            (pos - base)[hits],
        )
        value_idx = codes * self._width + np.arange(self._width)[:, None]
        return hits, _read_packed_integers(
            data,
            (starts + index["values"])[slots],
            index["value_bytes"][slots],
            value_idx,
        )

    def get(self, hashes: np.ndarray, shards: np.ndarray | None = None) -> np.ndarray:
        """Return the value matrix for ``hashes``, with zeros for misses. Shards default to ``hash % n_shards``."""
        result = np.zeros((self._width, len(hashes)), np.int64)
        shards = (hashes % self.n_shards if shards is None else shards).astype(np.int64)
        slots = shards // self.n_files
        for file_id, file_lookups in groups(shards - slots * self.n_files):
            for region_lookups, *region in self._regions(file_id, slots[file_lookups]):
                lookup_idx = file_lookups[region_lookups]
                hits, values = self._search(hashes[lookup_idx], *region)
                for column, column_values in zip(result, values):
                    column[lookup_idx[hits]] = column_values
        return result


WriteShard = Callable[[HashArrays, int, np.ndarray, np.ndarray], None]


@contextmanager
def shard_writer() -> Iterator[WriteShard]:
    """Yield a function that writes one shard of a map from its distinct hashes and their value matrix.

    Shards with the same ``shard % n_files`` share a file, so they must all go to the same writer. Each file is
    committed atomically when the context exits.
    """
    open_files: dict[tuple[HashArrays, int], tuple[pa.NativeFile, dict]] = {}
    with ExitStack() as stack:

        def write(
            table: HashArrays, shard: int, hashes: np.ndarray, values: np.ndarray
        ) -> None:
            file_id = shard % table.n_files
            if (table, file_id) not in open_files:
                open_files[table, file_id] = (
                    stack.enter_context(storage.atomic_output(table._uri(file_id))),
                    {},
                )
            out, entries = open_files[table, file_id]
            entries[shard] = table._append(out, hashes, values)

        yield write
        for (table, file_id), (out, entries) in open_files.items():
            out.write(
                np.array(
                    [entries[shard] for shard in table._shards_in(file_id)],
                    _ENTRY_DTYPE,
                ).tobytes()
            )
