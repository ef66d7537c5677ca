"""Corpus vocabulary: a count and a compact id for each word, stored in hash arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from takeup.llm import exchange
from takeup.llm.arrays import factorize, sort_order
from takeup.llm.batches import Batches, map_batches, text_bytes, split_batches_by_bytes
from takeup.llm.hash_arrays import HashArrays, WriteShard, shard_writer
from takeup.llm.words import Words

UNKNOWN, START, END = range(3)
_FIRST_WORD_ID = END + 1


def _word_table(folder: str, n_shards: int) -> HashArrays:
    return HashArrays(f"{folder}/words", n_shards, width=2)


@dataclass(frozen=True)
class Vocabulary:
    """Word ids and counts, keyed by 64-bit hash. Words are split on ASCII whitespace and lowercased (A-Z only).

    More frequent words get lower ids. Words are hash-partitioned into shards and ranked by count within each shard,
    then the ranks are interleaved. This gives all tasks a consistent ordering without a global sort.
    """

    table: HashArrays
    n_shards: int
    n_distinct: int
    n_words: int
    max_id: int

    @classmethod
    def open(cls, folder: str, metadata: dict[str, int]) -> Vocabulary:
        """Open the vocabulary that :func:`count_words` wrote to ``folder``."""
        return cls(_word_table(folder, metadata["n_shards"]), **metadata)

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's id and corpus count, or ``UNKNOWN`` and 0 for out-of-vocabulary words."""
        distinct_hashes, inverse_indices = factorize(words.hashes())
        ids, counts = self.table.get(distinct_hashes).take(inverse_indices, axis=1)
        return ids, counts

    def facts(self) -> dict[str, int]:
        """Return the metadata needed to reopen the vocabulary from its folder."""
        return {name: value for name, value in vars(self).items() if name != "table"}


def count_words(texts: DataFrame, folder: str) -> Vocabulary:
    """Count the words in a non-null ``text`` column and write them to ``folder``, in as many shards as partitions."""
    n_shards = max(1, texts.rdd.getNumPartitions())
    table = _word_table(folder, n_shards)

    def count_per_chunk(batches: Batches) -> exchange.Matrices:
        for chunk in split_batches_by_bytes(batches):
            distinct_hashes, inverse_indices = factorize(
                Words.of(text_bytes(chunk)).hashes()
            )
            yield exchange.build_matrix(distinct_hashes, np.bincount(inverse_indices))

    def emit_partial_counts(batches: Batches) -> exchange.ShardedMatrices:
        return (
            (counts[0] % n_shards, counts)
            for counts in exchange.partial_sums(count_per_chunk(batches), 1)
        )

    def write_shard(
        write: WriteShard, shard: int, word_counts: np.ndarray
    ) -> dict[str, list[int]]:
        hashes, counts = word_counts
        ids = np.empty(len(hashes), np.int64)
        ids[sort_order(counts.max(initial=0) - counts)] = (
            np.arange(len(hashes)) * n_shards + shard + _FIRST_WORD_ID
        )
        write(table, shard, hashes, exchange.build_matrix(ids, counts))
        return {
            "n_distinct": [len(ids)],
            "n_words": [int(counts.sum())],
            "max_id": [int(ids.max(initial=END))],
        }

    def write_partition(batches: Batches) -> Batches:
        with shard_writer() as write:
            for shard, matrices in exchange.gather(batches):
                yield pa.record_batch(
                    write_shard(write, shard, exchange.final_sums(matrices, 1))
                )

    counts = exchange.scatter(
        texts.select("text"),
        emit_partial_counts,
        n_shards,
        n_columns=2,
        n_bundles=table.n_files,
    )
    shard_stats = map_batches(
        counts, write_partition, "n_distinct long, n_words long, max_id long"
    )
    totals = shard_stats.selectExpr(
        "sum(n_distinct)", "sum(n_words)", "max(max_id)"
    ).first()
    return Vocabulary(table, n_shards, *totals)
