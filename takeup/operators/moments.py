"""Per-partition step of pairwise correlation: centred moments of all column pairs via matrix products."""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value into task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_MOMENTS_SCHEMA = (
    "a int, b int, n bigint, anchor_a double, offset_a double, squares_a double, "
    "anchor_b double, offset_b double, squares_b double, products double"
)

# Recompute a pair on its complete rows if centring loses more than five digits of a sum of squares to cancellation.
_CANCELLATION_THRESHOLD = 1e-5


class Moments(NamedTuple):
    """Pairwise moments as square matrices. Entry [a, b] describes column a over rows where a and b are present.

    The mean is ``anchor + offset``. The anchor is a value from the data, which preserves precision for large
    values with low variance and makes ``squares`` exactly 0 for a column that is constant on those rows.
    """

    n: np.ndarray
    anchor: np.ndarray
    offset: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _compute_centred_moments(block: np.ndarray) -> tuple[Moments, np.ndarray]:
    """Return the moments of a (columns, rows) block and a mask of entries with excessive precision loss."""
    is_finite = np.isfinite(block)
    anchor = np.where(
        is_finite.any(axis=1),
        block[np.arange(len(block)), is_finite.argmax(axis=1)],
        0.0,
    )[:, None]
    shifted = np.where(is_finite, block - anchor, 0.0)
    weights = is_finite.astype(float)

    n = weights @ weights.T
    sums = shifted @ weights.T
    raw_squares = (shifted * shifted) @ weights.T
    offset = sums / np.maximum(n, 1)
    squares = raw_squares - sums * offset
    products = shifted @ shifted.T - sums * offset.T
    moments = Moments(n, anchor.repeat(len(block), axis=1), offset, squares, products)
    return moments, squares < _CANCELLATION_THRESHOLD * raw_squares


def block_moments(block: np.ndarray) -> Moments:
    """Compute the moments of a (columns, rows) block, treating NaN and infinities as missing."""
    moments, is_imprecise = _compute_centred_moments(block)
    for pair in np.argwhere(np.triu(is_imprecise | is_imprecise.T, 1)):
        pair_block = block[pair]
        pair_moments, _ = _compute_centred_moments(
            pair_block[:, np.isfinite(pair_block).all(axis=0)]
        )
        for matrix, pair_matrix in zip(moments, pair_moments):
            matrix[pair, pair[::-1]] = pair_matrix[[0, 1], [1, 0]]
    return moments


def merge(first: Moments, second: Moments) -> Moments:
    """Merge the moments of two blocks using the update formula of Chan, Golub and LeVeque (1979)."""
    n = first.n + second.n
    anchor = np.where(first.n > 0, first.anchor, second.anchor)
    delta = (second.anchor - anchor) + (second.offset - first.offset)
    second_fraction = second.n / np.maximum(n, 1)
    weight = first.n * second_fraction
    return Moments(
        n,
        anchor,
        first.offset + delta * second_fraction,
        first.squares + second.squares + weight * delta * delta,
        first.products + second.products + weight * delta * delta.T,
    )


def partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition of double columns to one row per column pair a <= b with at least one complete row."""
    blocks = (
        np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        for batch in batches
        if len(batch)
    )
    moments_per_block = map(block_moments, blocks)
    first = next(moments_per_block, None)
    if first is None:
        return
    total = functools.reduce(merge, moments_per_block, first)
    a, b = (index.astype(np.int32) for index in np.nonzero(np.triu(total.n)))
    column_stats = [
        matrix[pair]
        for pair in ((a, b), (b, a))
        for matrix in (total.anchor, total.offset, total.squares)
    ]
    names = [field.split()[0] for field in PAIR_MOMENTS_SCHEMA.split(",")]
    yield pa.record_batch(
        [a, b, total.n[a, b].astype(np.int64), *column_stats, total.products[a, b]],
        names=names,
    )
