"""Executor-side ensemble scoring that traverses one tree at a time with a batch of rows.

MLlib traverses all trees for each row, so a forest larger than the CPU cache causes a cache miss at nearly every
node. A single tree fits in the cache and can score thousands of rows before the next one is loaded.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from takeup.operators.margins import tally

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per batch when scoring permutations, and the number of scores a task buffers before aggregating them.
PERMUTATION_BATCH_ROWS = 2_500
MAX_SCORES_PER_BATCH = 4_000_000

# Indices are always in range, and clipping is cheaper than bounds checking.
_take = functools.partial(np.take, mode="clip")


class TreeArrays(NamedTuple):
    """The nodes of an ensemble as flat arrays, with the tree roots first.

    A row moves to node ``right``, or to ``right - 1`` if its ``feature`` is at most ``threshold``. A leaf points to
    itself. For boosted trees, ``vote`` is the contribution to the margin. For a random forest, it is a complex number,
    so that one addition accumulates the probabilities of both classes.
    """

    depths: list[int]
    feature: np.ndarray
    threshold: np.ndarray
    right: np.ndarray
    vote: np.ndarray


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _votes_to_probability(votes: np.ndarray) -> np.ndarray:
    if np.iscomplexobj(votes):
        return votes.imag / (votes.real + votes.imag)
    with np.errstate(over="ignore"):
        return 1 - 1 / (1 + np.exp(2 * votes))


def probabilities(trees: TreeArrays, features: pa.Array) -> pa.Array:
    """Return the response probability for each feature vector."""
    if not len(features):
        return pa.array([], pa.float64())
    rows = _matrix(features)
    row_offsets = np.arange(0, rows.size, rows.shape[1])
    votes = np.zeros(len(rows), trees.vote.dtype)
    for root, depth in enumerate(trees.depths):
        node = np.full(len(rows), root)
        for _ in range(depth):
            goes_left = _take(rows, row_offsets + _take(trees.feature, node)) <= _take(
                trees.threshold, node
            )
            node = _take(trees.right, node) - goes_left
        votes += _take(trees.vote, node)
    return pa.array(_votes_to_probability(votes))


def _predict_permuted_probabilities(
    trees: TreeArrays, rows: np.ndarray, donors: np.ndarray
) -> np.ndarray:
    """Return each row's baseline probability, then its probability with each feature in turn set to the donor's value.

    A permuted row follows the baseline path until a split on the permuted feature sends the two values to different
    children, so it is only tracked separately from that fork. Most permutations never fork and reuse the baseline leaf.
    """
    row_offsets = np.arange(0, rows.size, rows.shape[1])
    all_values = np.append(rows, donors)
    baseline_votes = np.zeros(len(rows), trees.vote.dtype)
    votes = np.zeros(rows.shape, trees.vote.dtype)
    for root, depth in enumerate(trees.depths):
        node = np.full(len(rows), root)
        on_path = np.ones(rows.size, bool)
        fork_offset = fork_cell = fork_node = np.empty(0, np.intp)
        for _ in range(depth):
            split_cell = fork_offset + _take(trees.feature, fork_node)
            value = _take(
                all_values, split_cell + (split_cell == fork_cell) * rows.size
            )
            fork_node = _take(trees.right, fork_node) - (
                value <= _take(trees.threshold, fork_node)
            )

            cell = row_offsets + _take(trees.feature, node)
            threshold = _take(trees.threshold, node)
            goes_left = _take(rows, cell) <= threshold
            right = _take(trees.right, node)
            forked = np.flatnonzero(
                (goes_left != (_take(donors, cell) <= threshold)) & _take(on_path, cell)
            )
            on_path[cell[forked]] = False
            fork_offset = np.append(fork_offset, row_offsets[forked])
            fork_cell = np.append(fork_cell, cell[forked])
            fork_node = np.append(fork_node, right[forked] - ~goes_left[forked])
            node = right - goes_left
        vote = _take(trees.vote, node)
        fork_votes = _take(votes, fork_cell) + _take(trees.vote, fork_node)
        baseline_votes += vote
        votes += vote[:, None]
        votes.put(fork_cell, fork_votes)
    return _votes_to_probability(np.column_stack([baseline_votes, votes]))


def count_permuted_scores(
    trees: TreeArrays, edges: Sequence[float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield score counts for (features, donor, label) rows. Round 0 is the baseline; round i permutes feature i."""

    def aggregate_buffer(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for label in (0, 1) if buffer else ():
            class_scores = np.vstack(
                [scores[labels == label] for scores, labels in buffer]
            )
            for round_no, values in enumerate(class_scores.T):
                yield tally(round_no, None, label, values, edges)

    buffer, n_buffered, step = [], 0, PERMUTATION_BATCH_ROWS
    for chunk in (
        batch[start : start + step]
        for batch in batches
        for start in range(0, len(batch), step)
    ):
        scores = _predict_permuted_probabilities(
            trees, _matrix(chunk["features"]), _matrix(chunk["donor"])
        )
        buffer.append((scores, chunk["label"].to_numpy().copy()))
        if (n_buffered := n_buffered + scores.size) >= MAX_SCORES_PER_BATCH:
            yield from aggregate_buffer(buffer)
            buffer, n_buffered = [], 0
    yield from aggregate_buffer(buffer)
