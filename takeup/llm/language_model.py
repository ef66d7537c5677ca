"""An interpolated modified Kneser-Ney n-gram model, counted in Spark and memory-mapped for scoring.

The estimator follows Chen and Goodman, "An empirical study of smoothing techniques for language modeling"
(1998). No pruning is applied.

N-grams are sharded by their *pivot*, the second-to-last word. An n-gram's lower-order forms and all their contexts
share that pivot, so one shuffle is enough to count every order from two up. To handle skew, the n-grams of a
frequent pivot are split across several shards by their last word. A second, much smaller shuffle aggregates these
split contexts and the unigrams.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takeup.llm import exchange, storage
from takeup.llm.arrays import (
    factorize,
    hash_rows,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    splitmix64,
)
from takeup.llm.batches import Batches, map_batches, text_bytes, split_batches_by_bytes
from takeup.llm.documents import select_texts
from takeup.llm.hash_arrays import HashArrays, WriteShard, file_count, shard_writer
from takeup.llm.vocabulary import END, START, Vocabulary, count_words
from takeup.llm.words import Words
from takeup.sources import files

MANIFEST = "model.json"
TOKENS_PER_SHARD = 700_000

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_PIECES_PER_SHARD = 3

# Entries in the second shuffle hold a kind, order - 1 words and four sums. Kind k >= 2 is a context of order k.
_COUNTS_OF_COUNTS, _UNIGRAM = range(2)

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)

# A model's hash tables, keyed by table name and n-gram order.
_Tables = Mapping[tuple[str, int], HashArrays]


@dataclass(frozen=True)
class _ShardLayout:
    """The sharding scheme for a model's n-grams and contexts."""

    n_shards: int
    n_merged_shards: int
    piece_tokens: int

    def pieces(self, pivot_counts: np.ndarray) -> np.ndarray:
        return (pivot_counts // self.piece_tokens + 1).astype(np.uint64)

    def shards(
        self, pivots: np.ndarray, last_words: np.ndarray, n_splits: np.ndarray
    ) -> np.ndarray:
        return (
            splitmix64(pivots) % self.n_shards + splitmix64(last_words) % n_splits
        ) % self.n_shards

    def tables(self, folder: str, order: int) -> _Tables:
        shapes = {
            "grams": (self.n_shards, 1),
            "contexts": (self.n_shards, 4),
            "split": (self.n_merged_shards, 4),
        }
        higher_order_tables = {
            (name, k): HashArrays(f"{folder}/{name}{k}", n_shards, width, compact=True)
            for name, (n_shards, width) in shapes.items()
            for k in range(2, order + 1)
        }
        return {
            ("grams", 1): HashArrays(f"{folder}/grams1", self.n_merged_shards),
            **higher_order_tables,
        }


@dataclass(frozen=True)
class _Tokens:
    """A tokenized batch of texts, with ``END`` appended to each text."""

    ids: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    n_starts: int

    @classmethod
    def of(
        cls, chunk: pa.RecordBatch, vocabulary: Vocabulary, n_train_docs: int
    ) -> _Tokens:
        words = Words.of(text_bytes(chunk))
        ids, counts = vocabulary.look_up(words)
        ends = words.offsets[1:]
        return cls(
            np.insert(ids, ends, END),
            np.insert(counts, ends, n_train_docs),
            words.counts + 1,
            n_train_docs,
        )

    def _earlier(self, values: np.ndarray, lag: int, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, lag)
        shifted[
            concat_ranges(
                lengths_to_offsets(self.lengths)[:-1], np.minimum(self.lengths, lag)
            )
        ] = fill_value
        return shifted

    def pivot_counts(self) -> np.ndarray:
        return self._earlier(self.counts, 1, self.n_starts)

    def grams(self, order: int) -> list[np.ndarray]:
        """Return the pivot, the last word, then earlier words by increasing lag. The first k columns form the k-gram."""
        return [self._earlier(self.ids, lag, START) for lag in (1, 0, *range(2, order))]


def _context_columns(ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
    return [ngrams[0], *ngrams[2:]]


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return [int(np.count_nonzero(counts == n)) for n in (1, 2, 3, 4)]


def _build_merge_entries(
    kind: int, words: Sequence[np.ndarray], sums: Sequence[np.ndarray], order: int
) -> np.ndarray:
    matrix = np.zeros((order + 4, len(words[0])), np.uint64)
    matrix[0], matrix[1 : 1 + len(words)], matrix[order : order + len(sums)] = (
        kind,
        words,
        sums,
    )
    return matrix


def _store_shard(
    write: WriteShard, tables: _Tables, shard: int, ngram_counts: np.ndarray, order: int
) -> np.ndarray:
    """Write a shard's n-grams and unsplit contexts for orders 2 and up. Return the entries for the second shuffle."""
    is_split = ngram_counts[0] > 0
    ngrams = ngram_counts[1:-1]
    counts = ngram_counts[-1]
    merge_entries = []
    for k in range(order, 1, -1):
        # An n-gram padded beyond the start token is really a lower-order one, so its count carries over to that order.
        is_padded = (
            ngrams[k - 2 if k > 3 else 0] == START
            if k > 2
            else np.zeros(len(counts), bool)
        )
        kgrams, kgram_counts = ngrams.compress(~is_padded, axis=1), counts[~is_padded]
        write(tables["grams", k], shard, hash_rows(kgrams), kgram_counts[None])
        merge_entries.append(
            _build_merge_entries(
                _COUNTS_OF_COUNTS,
                [[k]],
                [[n] for n in _counts_of_counts(kgram_counts)],
                order,
            )
        )

        contexts = exchange.sum_by_key(
            [
                is_split[~is_padded],
                *_context_columns(kgrams),
                kgram_counts,
                kgram_counts == 1,
                kgram_counts == 2,
                kgram_counts > 2,
            ],
            k,
        )
        unsplit, split = np.split(
            contexts[1:], [np.count_nonzero(contexts[0] == 0)], axis=1
        )
        write(
            tables["contexts", k], shard, hash_rows(unsplit[: k - 1]), unsplit[k - 1 :]
        )
        merge_entries.append(
            _build_merge_entries(k, split[: k - 1], split[k - 1 :], order)
        )

        if k > 2:
            starts, _ = find_runs(*ngrams[: k - 1])
            is_split = is_split[starts]
            ngrams = ngrams[: k - 1].take(starts, axis=1)
            counts = np.add.reduceat(np.where(is_padded, counts, 1), starts)
    last_words, continuation_counts = np.unique(ngrams[1], return_counts=True)
    return np.concatenate(
        [
            *merge_entries,
            _build_merge_entries(_UNIGRAM, [last_words], [continuation_counts], order),
        ],
        axis=1,
    )


def _store_merged(
    write: WriteShard, tables: _Tables, shard: int, merged: np.ndarray, order: int
) -> list[list[int]]:
    """Write unigrams and split contexts. Return the counts of counts 1 to 4, type count and total for each order."""
    for k in range(2, order + 1):
        contexts = merged[:, merged[0] == k]
        write(tables["split", k], shard, hash_rows(contexts[1:k]), contexts[order:])
    unigrams = merged[:, merged[0] == _UNIGRAM]
    counts = unigrams[order]
    write(tables["grams", 1], shard, splitmix64(unigrams[1]), counts[None])
    higher_order_stats = [
        [entry[1], *entry[order:], 0, 0]
        for entry in merged[:, merged[0] == _COUNTS_OF_COUNTS].T.tolist()
    ]
    return [
        [1, *_counts_of_counts(counts), len(counts), int(counts.sum())],
        *higher_order_stats,
    ]


def _assign_merge_shards(
    merge_entries: np.ndarray, order: int, n_shards: int
) -> np.ndarray:
    """Assign each entry to a shard by the same hash that is later used to look it up."""
    hashes = splitmix64(merge_entries[1])
    for k in range(3, order + 1):
        kind_mask = merge_entries[0] == k
        hashes[kind_mask] = hash_rows(merge_entries[1:k, kind_mask])
    return hashes % n_shards


def _estimate_discounts(counts_of_counts: Sequence[int]) -> Sequence[float]:
    n = counts_of_counts
    if min(n) == 0:
        return FALLBACK_DISCOUNTS
    estimates = [
        k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1] for k in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _interpolate(
    counts: np.ndarray,
    context_stats: np.ndarray,
    discounts: Sequence[float],
    lower_order_probs: np.ndarray,
) -> np.ndarray:
    """Interpolate discounted counts with ``lower_order_probs``, which are returned unchanged for unseen contexts.

    ``context_stats`` holds each context's total count and its number of n-grams with counts of 1, 2 and 3+.
    """
    total = context_stats[0]
    backoff_mass = sum(
        discount * n for discount, n in zip(discounts, context_stats[1:])
    )
    discounted_counts = counts - np.array([0, *discounts]).take(counts, mode="clip")
    return np.where(
        total > 0,
        (discounted_counts + backoff_mass * lower_order_probs) / np.maximum(total, 1),
        lower_order_probs,
    )


class KneserNeyModel:
    """An n-gram model loaded from a ``folder`` written by :func:`train_kneser_ney`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        folder = files.qualify_path(spark, folder)
        manifest = files.read_json(spark, f"{folder}/{MANIFEST}")
        self.order = manifest["order"]
        self.discounts = manifest["discounts"]
        self._n_docs = manifest["n_docs"]
        self._vocabulary = Vocabulary.open(folder, manifest["vocabulary"])
        self._layout = _ShardLayout(**manifest["layout"])
        self._tables = self._layout.tables(folder, self.order)
        self._empty_context = np.array(manifest["empty_context"])
        self.n_tokens = self._vocabulary.n_words + self._n_docs
        self.n_distinct = self._vocabulary.n_distinct + (self._n_docs > 0)

    def _contexts(
        self, k: int, shards: np.ndarray, hashes: np.ndarray, is_split: np.ndarray
    ) -> np.ndarray:
        context_stats = np.empty((4, len(hashes)), np.int64)
        split_idx = np.flatnonzero(is_split)
        unsplit_idx = np.flatnonzero(~is_split)
        context_stats[:, split_idx] = self._tables["split", k].get(hashes[split_idx])
        context_stats[:, unsplit_idx] = self._tables["contexts", k].get(
            hashes[unsplit_idx], shards[unsplit_idx]
        )
        return context_stats

    def _probabilities(self, tokens: _Tokens) -> np.ndarray:
        unique_hashes, inverse = factorize(splitmix64(tokens.ids))
        (counts,) = self._tables["grams", 1].get(unique_hashes)
        probs = _interpolate(
            counts, self._empty_context, self.discounts[0], 1 / (self.n_distinct + 1)
        )[inverse]

        ngrams = tokens.grams(self.order)
        n_splits = self._layout.pieces(tokens.pivot_counts())
        shards = self._layout.shards(ngrams[0], ngrams[1], n_splits)
        active_idx = np.arange(len(probs))
        for k in range(2, self.order + 1):
            kgrams = [column[active_idx] for column in ngrams[:k]]
            active_shards = shards[active_idx]
            context_stats = self._contexts(
                k,
                active_shards,
                hash_rows(_context_columns(kgrams)),
                n_splits[active_idx] > 1,
            )
            (counts,) = self._tables["grams", k].get(hash_rows(kgrams), active_shards)
            probs[active_idx] = _interpolate(
                counts, context_stats, self.discounts[k - 1], probs[active_idx]
            )
            active_idx = active_idx[context_stats[0] > 0]
        return probs

    def _score_chunk(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _Tokens.of(chunk, self._vocabulary, self._n_docs)
        token_metrics = {
            "n_known": (tokens.counts > 0).astype(np.int64),
            "unigram_score": np.log10(
                (tokens.counts + 1) / (self.n_tokens + self.n_distinct + 1)
            ),
            "score": np.log10(self._probabilities(tokens)),
        }
        doc_metrics = {
            name: np.add.reduceat(values, lengths_to_offsets(tokens.lengths)[:-1])
            for name, values in token_metrics.items()
        }
        return pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_tokens": tokens.lengths, **doc_metrics}
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` per input row.

        A text's tokens are its words plus an end token; ``n_known`` counts those seen in training. ``score`` is the
        log10 probability of the sequence, with all out-of-vocabulary words mapped to one token. ``unigram_score`` is
        the same measure under an add-one unigram baseline. Null text is treated as empty, so it has only the end
        token. Null ids and duplicate rows are preserved. Workers memory-map the model files, so no join is needed.
        """
        scores = map_batches(
            select_texts(docs),
            lambda batches: map(self._score_chunk, split_batches_by_bytes(batches)),
            _SCORES_SCHEMA,
        )
        return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def train_kneser_ney(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> KneserNeyModel:
    """Train a model on ``docs`` and write it to ``folder``, which must be new or empty and shared by the executors.

    Text is split on ASCII whitespace and only A-Z is lowercased. Each text is one sequence between a start token
    and an end token. Null text is treated as empty, and duplicate rows are counted each time. If the input is
    empty, the model contains only the unknown token, with probability 1.
    """
    if order < 2:
        raise ValueError(f"the order must be 2 or more: {order}")
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    n_docs = docs.count()
    folder = storage.create_output_folder(spark, folder)
    vocabulary = count_words(texts, folder)
    n_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((vocabulary.n_words + n_docs) / tokens_per_shard),
    )
    layout = _ShardLayout(
        n_shards,
        math.ceil(n_shards * (order - 1) / 12),
        math.ceil(tokens_per_shard / _PIECES_PER_SHARD),
    )
    tables = layout.tables(folder, order)

    def count_ngrams(batches: Batches) -> exchange.ShardedMatrices:
        for chunk in split_batches_by_bytes(batches):
            tokens = _Tokens.of(chunk, vocabulary, n_docs)
            n_extra_splits = layout.pieces(tokens.pivot_counts()) - 1
            ngram_counts = exchange.count_tuples([n_extra_splits, *tokens.grams(order)])
            yield layout.shards(
                ngram_counts[1], ngram_counts[2], ngram_counts[0] + 1
            ), ngram_counts

    def store_ngrams(batches: Batches) -> exchange.ShardedMatrices:
        with shard_writer() as write:
            for shard, matrices in exchange.gather(batches):
                merge_entries = _store_shard(
                    write,
                    tables,
                    shard,
                    exchange.final_sums(matrices, order + 1),
                    order,
                )
                yield _assign_merge_shards(
                    merge_entries, order, layout.n_merged_shards
                ), merge_entries

    stats_columns = ["k", "n1", "n2", "n3", "n4", "types", "total"]

    def store_merged(batches: Batches) -> Batches:
        with shard_writer() as write:
            for shard, matrices in exchange.gather(batches):
                stats = _store_merged(
                    write, tables, shard, exchange.final_sums(matrices, order), order
                )
                yield pa.record_batch(dict(zip(stats_columns, zip(*stats))))

    ngrams = exchange.scatter(
        texts, count_ngrams, n_shards, order + 2, file_count(n_shards)
    )
    merged = exchange.scatter(
        ngrams,
        store_ngrams,
        layout.n_merged_shards,
        order + 4,
        file_count(layout.n_merged_shards),
    )
    shard_stats = map_batches(
        merged, store_merged, ", ".join(f"{name} long" for name in stats_columns)
    )
    stats_by_order = {k: [0] * 6 for k in range(1, order + 1)}
    stats_by_order |= {
        k: values
        for k, *values in shard_stats.groupBy("k").sum(*stats_columns[1:]).collect()
    }

    n1, n2, _, _, n_types, total = stats_by_order[1]
    manifest = {
        "order": order,
        "n_docs": n_docs,
        "vocabulary": vocabulary.facts(),
        "layout": vars(layout),
        "discounts": [
            _estimate_discounts(values[:4]) for values in stats_by_order.values()
        ],
        "empty_context": [total, n1, n2, n_types - n1 - n2],
    }
    files.write_json(spark, f"{folder}/{MANIFEST}", manifest)
    return KneserNeyModel(spark, folder)
