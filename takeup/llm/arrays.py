"""NumPy utilities for ragged arrays, stored as one flat array plus row lengths or offsets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

# Bitmasks that select the lowest 0 to 8 bytes.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which every column is constant."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight up to ``max_weight``. A row over the limit gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sort_order(*columns: np.ndarray) -> np.ndarray:
    """Return a stable argsort over non-negative integer columns, with the first column as the primary key.

    NumPy's ``sort`` is several times faster than ``argsort``, so this uses an LSD radix sort: the key bits are
    split into digits, and each digit is packed with an index into 64 bits and sorted by value.
    """
    size = len(columns[0])
    index_bits = max(1, (size - 1).bit_length())
    index, order = np.arange(size, dtype=np.uint64), None

    def sort_by_digit(digit: np.ndarray) -> np.ndarray:
        packed = (digit if order is None else digit[order]) | index
        packed.sort()
        packed &= np.uint64((1 << index_bits) - 1)
        return packed.view(np.int64) if order is None else order[packed.view(np.int64)]

    digit, used_bits = np.zeros(size, np.uint64), index_bits
    for column in reversed(columns):
        column = column.astype(np.uint64, copy=False)
        column_bits = int(column.max(initial=0)).bit_length()
        while used_bits + column_bits > 64:
            order = sort_by_digit(digit | (column << np.uint64(used_bits)))
            column = column >> np.uint64(64 - used_bits)
            column_bits = column_bits - (64 - used_bits)
            digit, used_bits = np.zeros(size, np.uint64), index_bits
        digit |= column << np.uint64(used_bits)
        used_bits += column_bits
    return sort_by_digit(digit)


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with the indices where it occurs. Labels must be non-negative."""
    downcast_labels = labels.astype(np.min_scalar_type(labels.max(initial=0)))
    order = np.argsort(downcast_labels, kind="stable")
    for start, length in zip(*find_runs(downcast_labels[order])):
        yield int(downcast_labels[order[start]]), order[start : start + length]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values in order of first appearance, and each input value's index into them."""
    codes, uniques = pd.factorize(values, size_hint=len(values) // 4)
    return uniques, codes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Compute a bijective 64-bit hash using the output step of the SplitMix64 generator."""
    hashes = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one 64-bit hash per row across the integer columns."""
    hashes = splitmix64(columns[0])
    for column in columns[1:]:
        hashes = splitmix64(hashes ^ column.astype(np.uint64, copy=False))
    return hashes
