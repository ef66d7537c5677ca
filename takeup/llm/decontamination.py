"""Detect and remove benchmark contamination in training documents, using one FM-index per shard."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takeup.llm import storage
from takeup.llm.arrays import concat_ranges, row_indices, find_runs, sort_order
from takeup.llm.batches import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    text_bytes,
    split_batches_by_bytes,
)
from takeup.llm.documents import doc_key, text_or_empty, select_texts, join_doc_results
from takeup.llm.fm_index import FMIndex
from takeup.llm.words import ASCII_PUNCTUATION_TRANSLATION, Words
from takeup.sources import files
from takeup.sources.scratch import temporary_folder

WINDOW = 10

_ITEMS_PER_BLOCK = 4_096
_BOUNDARY_ID = 1
_FIRST_WORD_ID = 2

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REPORT_SCHEMA = (
    "doc_id long, key struct<id: long, digest: long>, n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<start: long, end: long>>, clean_text string"
)


class _ShardIndex:
    """An FM-index over a shard of whole documents, with the benchmark matches accumulated so far."""

    def __init__(self, texts: list[bytes]) -> None:
        self._words = Words.of(texts, ASCII_PUNCTUATION_TRANSLATION)
        encoded = self._words.spelled().dictionary_encode()
        self._alphabet = encoded.dictionary
        self._index = FMIndex(
            np.insert(
                encoded.indices.to_numpy() + _FIRST_WORD_ID,
                self._words.offsets[1:],
                _BOUNDARY_ID,
            )
        )
        self._doc_starts = self._words.offsets + np.arange(len(texts) + 1)
        self._depth_changes = np.zeros(self._doc_starts[-1] + 1, np.int64)
        self._items: dict[int, set[str]] = defaultdict(set)

    def _docs_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._doc_starts, positions, "right") - 1

    def _occurring_windows(self, items: pa.RecordBatch, ngram_size: int) -> np.ndarray:
        """Return the first FM-index row, length, match count and item index of each n-gram found in the shard."""
        words = Words.of(text_bytes(items), ASCII_PUNCTUATION_TRANSLATION)
        symbols = (
            pc.add(pc.index_in(words.spelled(), self._alphabet), _FIRST_WORD_ID)
            .fill_null(0)
            .to_numpy()
        )
        lengths = np.minimum(words.counts, ngram_size)
        ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_indices = row_indices(ngram_counts)
        starts = concat_ranges(words.offsets[:-1], ngram_counts)
        oov_prefix_sum = np.concatenate([[0], np.cumsum(symbols == 0)])
        in_vocabulary = (
            oov_prefix_sum[starts] == oov_prefix_sum[starts + lengths[item_indices]]
        )
        item_indices = item_indices[in_vocabulary]
        starts = starts[in_vocabulary]
        first_rows, n_rows = self._index.search(symbols, starts, lengths[item_indices])
        return np.array([first_rows, lengths[item_indices], n_rows, item_indices])[
            :, n_rows > 0
        ]

    def search(self, items: pa.RecordBatch, ngram_size: int) -> None:
        """Record every match of the items' n-grams. An n-gram shared by several items is located only once."""
        matches = self._occurring_windows(items, ngram_size)
        matches = matches[:, sort_order(matches[0], matches[1])]
        run_starts, run_lengths = find_runs(matches[0], matches[1])
        first_rows, lengths, n_rows, _ = matches[:, run_starts]
        positions = self._index.locate(concat_ranges(first_rows, n_rows))
        ngram_indices = row_indices(n_rows)
        np.add.at(self._depth_changes, positions, 1)
        np.add.at(self._depth_changes, positions + lengths[ngram_indices], -1)

        item_ids = items["item_id"].take(matches[3]).to_pylist()
        ids_by_ngram = [
            set(item_ids[i : i + n]) - {None}
            for i, n in zip(run_starts.tolist(), run_lengths.tolist())
        ]
        for pair_key in np.unique(
            self._docs_at(positions) * len(ids_by_ngram) + ngram_indices
        ).tolist():
            doc_idx, ngram_idx = divmod(pair_key, len(ids_by_ngram))
            self._items[doc_idx] |= ids_by_ngram[ngram_idx]

    def report(self) -> dict[str, pa.Array]:
        """Merge overlapping and adjacent matches into spans, and return the per-document results."""
        words = self._words
        n_docs = len(self._doc_starts) - 1
        span_bounds = np.flatnonzero(
            np.diff(np.cumsum(self._depth_changes) > 0, prepend=False)
        )
        doc_indices = self._docs_at(span_bounds[0::2])
        first_words = span_bounds[0::2] - doc_indices
        last_words = span_bounds[1::2] - doc_indices - 1
        byte_spans = np.column_stack(
            [words.starts[first_words], words.ends[last_words]]
        )

        spans = [[]] * n_docs
        clean_texts = [None] * n_docs
        for first, n in zip(*find_runs(doc_indices)):
            doc_idx = doc_indices[first]
            offsets = [
                words.text_starts[doc_idx],
                *byte_spans[first : first + n].ravel(),
                words.text_starts[doc_idx + 1] - 1,
            ]
            segments = [
                words.raw[start:end].decode(errors="replace")
                for start, end in zip(offsets, offsets[1:])
            ]
            ends = np.cumsum([len(segment) for segment in segments]).tolist()
            spans[doc_idx], clean_texts[doc_idx] = list(
                zip(ends[0::2], ends[1::2])
            ), "".join(segments[0::2])
        return {
            "n_words": pa.array(words.counts),
            "n_hit": pa.array(
                np.bincount(doc_indices, last_words - first_words + 1, n_docs).astype(
                    np.int64
                )
            ),
            "item_ids": pa.array(
                [sorted(self._items.get(i, ())) for i in range(n_docs)],
                pa.list_(pa.string()),
            ),
            "spans": pa.array(spans, _SPANS_TYPE),
            "clean_text": pa.array(clean_texts, pa.string()),
        }


def _write_benchmark_items(benchmark: DataFrame) -> list[str]:
    """Write the distinct benchmark items to Parquet files on shared storage, and return their URIs."""
    folder = f"{temporary_folder(benchmark.sparkSession)}/items"
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    )
    items_df.distinct().write.parquet(folder)
    return [file.path for file in files.list_data_files(benchmark.sparkSession, folder)]


def _read_item_blocks(item_files: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Yield all items in blocks of bounded size. Small files are combined because each block costs one search."""
    buffered = []
    for uri in item_files:
        with storage.open_input(uri) as source:
            for batch in pq.ParquetFile(source).iter_batches(
                _ITEMS_PER_BLOCK, use_threads=False
            ):
                buffered.append(batch)
                if sum(map(len, buffered)) >= _ITEMS_PER_BLOCK:
                    yield from split_batches_by_bytes([pa.concat_batches(buffered)])
                    buffered = []
    if buffered:
        yield from split_batches_by_bytes([pa.concat_batches(buffered)])


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, shard_bytes: int
) -> DataFrame:
    if ngram_size < 1:
        raise ValueError(f"a window needs at least one word: {ngram_size}")
    item_files = _write_benchmark_items(benchmark)

    def search_partition(batches: Batches) -> Batches:
        for chunk in split_batches_by_bytes(batches, shard_bytes):
            shard = _ShardIndex(text_bytes(chunk))
            for items in _read_item_blocks(item_files):
                shard.search(items, ngram_size)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "key": chunk["key"], **shard.report()}
            )

    return map_batches(
        select_texts(docs, doc_key().alias("key")), search_partition, _REPORT_SCHEMA
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW,
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Find all word n-gram matches between the documents and the ``benchmark`` items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item shorter than
    ``ngram_size`` words must match in full, and one with no words never matches. Returns one row per input row:

    - ``doc_id``, ``n_words``, and ``n_hit``, the number of words covered by a match;
    - ``item_ids``, distinct and sorted as strings. An item with a null id still matches but is not listed;
    - ``spans``, the merged matches as zero-based, end-exclusive character offsets;
    - ``clean_text``, the text with the spans removed, or null if there are none.

    Null text has no words, and null ids and duplicate rows are preserved. The documents are not shuffled: each task
    indexes ``shard_bytes`` of whole documents at a time and probes that index with items streamed from shared
    storage, so neither table has to fit in memory.
    """
    return _find_matches(docs, benchmark, ngram_size, shard_bytes).drop("key")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW,
    max_hit_ratio: float = 0.0,
) -> DataFrame:
    """Remove the contamination detected by :func:`find_contamination`, keeping the input columns.

    A document is dropped if its fraction of matched words exceeds ``max_hit_ratio`` (by default, on any match).
    Otherwise its matched spans are removed. Documents with no match, including those with null text, are unchanged.
    """
    matched_df = _find_matches(docs, benchmark, ngram_size, CHUNK_BYTES).filter(
        "n_hit > 0"
    )
    should_drop = F.col("n_hit") > max_hit_ratio * F.col("n_words")
    results_df = matched_df.select(
        "key",
        should_drop.alias("goes"),
        F.when(~should_drop, F.col("clean_text")).alias("clean_text"),
    ).distinct()
    retained_df = join_doc_results(docs, results_df).filter("goes IS NOT TRUE")
    cleaned_row = F.col("row").withField("text", F.coalesce("clean_text", "row.text"))
    return retained_df.select(cleaned_row.alias("row")).select("row.*")
