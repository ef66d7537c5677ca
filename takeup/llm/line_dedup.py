"""Near-duplicate line removal using an exact set-similarity join.

The filters follow Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008):

1. Each line is converted to a word set, sorted rarest first. Identical sets are deduplicated to the earliest line.
2. Prefix filter: two similar sets share one of their first few words, so a line is indexed only under those.
3. Length and positional filters: a posting only matches candidates within a size range, which narrows the later
   its word appears in the set.
4. Per-set bitmaps give a lower bound on the symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
5. Remaining candidate pairs are verified against the full sets, stored in flat files in the shared folder.

Candidate pairs are never shuffled, and a line stops probing at its first match, so near-duplicates take linear time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takeup.llm import exchange, storage
from takeup.llm.arrays import (
    factorize,
    groups,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    find_runs,
    splitmix64,
    slices_by_weight,
    sort_order,
)
from takeup.llm.batches import Batches, map_batches, text_bytes, split_batches_by_bytes
from takeup.llm.documents import doc_key, has_word, let, select_texts, join_doc_results
from takeup.llm.vocabulary import UNKNOWN, Vocabulary, count_words
from takeup.llm.words import Words
from takeup.sources.scratch import materialize, temporary_folder

POSTINGS_PER_SHARD = 500_000

# Posting lists longer than POSTINGS_PER_SPLIT are split. The list of these skewed words is broadcast, so on a
# very large corpus the split size is increased to keep the list within MAX_SPLIT_WORDS.
POSTINGS_PER_SPLIT = 100_000
MAX_SPLIT_WORDS = 1_000_000

_TOKENS_PER_CHUNK = 1_000_000
_TOKENS_PER_CHECK = 500_000
_PAIRS_PER_STEP = 200_000

# A set's address packs its file id into the high bits and its offset within the file into the low bits.
_POSITION_BITS = 34

_LINES_SCHEMA = (
    "id long, digest long, line_no long, size long, address long, high long, low long"
)
_WORD, _SIZE, _REACH, _ID, _LINE_NO, _ADDRESS, _SEEKS, _BITMAP = range(8)
_POSTING_COLUMNS = _BITMAP + 2


@dataclass(frozen=True)
class _WordSetStore:
    """Storage for the word sets of all lines, with one flat file per tokenization task."""

    folder: str
    id_bits: int

    @property
    def dtype(self) -> str:
        return "<u4" if self.id_bits <= 32 else "<u8"

    def uri(self, file_id: int) -> str:
        return f"{self.folder}/sets-{file_id}.bin"

    def read(self, addresses: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read and concatenate the first ``lengths`` words of the sets at ``addresses``."""
        offsets = lengths_to_offsets(lengths)
        words = np.empty(offsets[-1], self.dtype)
        for file_id, set_idx in groups(addresses >> _POSITION_BITS):
            file_offsets = addresses[set_idx] & ((1 << _POSITION_BITS) - 1)
            file_words = storage.read_ranges(
                self.uri(file_id), self.dtype, file_offsets, lengths[set_idx]
            )
            words[concat_ranges(offsets[set_idx], lengths[set_idx])] = file_words
        return words


def _split_lines(
    texts: DataFrame, vocabulary: Vocabulary, set_store: _WordSetStore
) -> DataFrame:
    """Write each non-blank line's word set and return its position, size, address and 128-bit fingerprint."""
    id_mask = (1 << set_store.id_bits) - 1

    def write_word_sets(batches: Batches) -> Batches:
        file_id = TaskContext.get().taskAttemptId()
        n_written = 0
        with storage.atomic_output(set_store.uri(file_id)) as out:
            for chunk in split_batches_by_bytes(batches):
                words = Words.of(text_bytes(chunk))
                newlines = np.flatnonzero(
                    np.frombuffer(words.raw, np.uint8) == ord("\n")
                )
                entries = (
                    row_indices(np.diff(np.searchsorted(words.starts, newlines)))
                    << set_store.id_bits
                )
                entries |= id_mask - vocabulary.look_up(words)[0]
                entries.sort()
                entries = entries[find_runs(entries)[0]]
                word_ids = id_mask - (entries & id_mask)
                out.write(word_ids.astype(set_store.dtype))

                starts, sizes = find_runs(entries >> set_store.id_bits)
                line_idx, first_line_idx = entries[
                    starts
                ] >> set_store.id_bits, np.searchsorted(newlines, words.text_starts - 1)
                doc_idx, hashes = np.searchsorted(
                    first_line_idx, line_idx, "right"
                ) - 1, splitmix64(word_ids)
                columns = {
                    "line_no": line_idx - first_line_idx[doc_idx],
                    "size": sizes,
                    "address": (file_id << _POSITION_BITS) + n_written + starts,
                    "high": np.add.reduceat(hashes, starts).view(np.int64),
                    "low": np.add.reduceat(splitmix64(hashes), starts).view(np.int64),
                }
                yield pa.record_batch(
                    {
                        "id": chunk["id"].take(doc_idx),
                        "digest": chunk["digest"].take(doc_idx),
                        **columns,
                    }
                )
                n_written += len(word_ids)

    return map_batches(texts, write_word_sets, _LINES_SCHEMA)


def _line_chunks(batches: Batches) -> Iterator[dict[str, np.ndarray]]:
    """Rebatch lines into large columnar chunks to avoid sending tiny blocks to each shard."""

    def flush(pending_batches: list[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        lines = pa.concat_batches(pending_batches)
        for part in slices_by_weight(lines["size"].to_numpy(), 2 * _TOKENS_PER_CHUNK):
            yield {
                name: lines[name].to_numpy(False)[part] for name in lines.column_names
            }

    buffer, n_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        n_tokens += batch["size"].to_numpy().sum()
        if n_tokens >= _TOKENS_PER_CHUNK:
            yield from flush(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield from flush(buffer)


def _build_bitmaps(word_ids: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Build a 128-bit bitmap per set by flipping the bit that each word hashes to.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
    """
    bit_positions = (word_ids.astype(np.uint32) * np.uint32(0x9E3779B1) >> 25).astype(
        np.uint8
    )
    return [
        np.bitwise_xor.reduceat(np.uint64(1) << (bit_positions ^ bit_offset), starts)
        for bit_offset in (0, 64)
    ]


def _lookup_entries(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Look up ``words`` in a matrix sorted by word. Its first entry is the default for missing words."""
    idx = np.searchsorted(table[0], words, "right") - 1
    return table[1:].take(np.where(table[0, idx] == words, idx, 0), axis=1)


@dataclass(frozen=True)
class _SimilarityJoin:
    """A self-join of the stored word sets at a given Jaccard similarity threshold."""

    sets: _WordSetStore
    threshold: Fraction
    n_shards: int

    def _least_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def _prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        return sizes - self._least_partner(sizes) + 1

    def _postings(self, lines: dict[str, np.ndarray]) -> np.ndarray:
        """Build a posting for each prefix word of each line.

        ``_REACH`` is how far a candidate whose first shared word is this one may exceed the minimum candidate size.
        """
        sizes, (numerator, denominator) = (
            lines["size"],
            self.threshold.as_integer_ratio(),
        )
        word_ids = self.sets.read(lines["address"], sizes)
        starts = lengths_to_offsets(sizes)
        prefix_lengths = self._prefix_lengths(sizes)
        positions = concat_ranges(starts[:-1], prefix_lengths)
        word_order = sort_order(word_ids[positions])
        positions = positions[word_order]
        line_idx = row_indices(prefix_lengths)[word_order]

        postings = np.empty((_POSTING_COLUMNS, len(line_idx)), np.uint64)
        set_sizes = sizes[line_idx]
        suffix_lengths = starts[line_idx + 1] - positions
        size_slack = (
            suffix_lengths * (numerator + denominator) // numerator
            - set_sizes
            - self._least_partner(set_sizes)
        )
        postings[_WORD], postings[_SIZE], postings[_REACH] = (
            word_ids[positions],
            set_sizes,
            size_slack,
        )
        line_columns = [
            lines["id"],
            lines["line_no"],
            lines["address"],
            lines["seeks"],
            *_build_bitmaps(word_ids, starts[:-1]),
        ]
        for column, values in zip(postings[_ID:], line_columns):
            column[:] = values[line_idx]
        return postings

    def _verify(self, addresses: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that meet the threshold. Each argument has two rows, one per side of the pair."""
        overlaps = np.zeros(sizes.shape[1], np.int64)
        total_sizes = sizes.sum(axis=0)
        for part in slices_by_weight(total_sizes, _TOKENS_PER_CHECK):
            n_pairs = len(total_sizes[part])
            lengths = sizes[:, part].ravel()
            entries = np.repeat(
                np.tile(np.arange(1, n_pairs + 1), 2) << self.sets.id_bits, lengths
            )
            entries -= self.sets.read(addresses[:, part].ravel(), lengths).astype(
                np.int64
            )
            entries.sort(kind="stable")
            overlaps[part] = np.bincount(
                entries[1:][entries[1:] == entries[:-1]] >> self.sets.id_bits,
                minlength=n_pairs,
            )
        return self.threshold.denominator * overlaps >= self.threshold.numerator * (
            total_sizes - overlaps
        )

    def _matched(self, postings: np.ndarray) -> np.ndarray:
        """Return the addresses of probe lines that match an earlier line within one shard's postings."""
        order = sort_order(postings[_WORD], postings[_SIZE])
        for column in postings:
            column[:] = column[order]
        words, sizes, size_slack, ids, line_nos, addresses, is_probe = postings[
            :_BITMAP
        ].view(np.int64)
        numerator, denominator = self.threshold.as_integer_ratio()
        min_sizes = self._least_partner(sizes)
        max_sizes = min_sizes + size_slack
        list_keys = row_indices(find_runs(words)[1]) << _POSITION_BITS
        cursors, ends = np.searchsorted(
            list_keys + sizes, [list_keys + min_sizes, list_keys + max_sizes + 1]
        )
        unique_addresses, line_idx = factorize(addresses)
        is_matched = np.zeros(len(unique_addresses), bool)

        def generate_candidates(probes: np.ndarray, counts: np.ndarray) -> np.ndarray:
            left, right = np.repeat(probes, counts), concat_ranges(
                cursors[probes], counts
            )
            eligible_idx = np.flatnonzero(
                (ids[right] <= ids[left]) & (sizes[left] <= max_sizes[right])
            )
            left, right = left[eligible_idx], right[eligible_idx]
            hamming_distances = sum(
                np.bitwise_count(bits[left] ^ bits[right]).astype(np.int64)
                for bits in postings[_BITMAP:]
            )
            passes_bitmap = hamming_distances * (denominator + numerator) <= (
                sizes[left] + sizes[right]
            ) * (denominator - numerator)
            left, right = left[passes_bitmap], right[passes_bitmap]
            return np.array([left, right])[
                :, (ids[right] < ids[left]) | (line_nos[right] < line_nos[left])
            ]

        def verify_candidates(pairs: np.ndarray) -> None:
            _, first_idx = np.unique(
                line_idx[pairs[0]] * len(is_matched) + line_idx[pairs[1]],
                return_index=True,
            )
            pairs = pairs[:, first_idx]
            is_matched[
                line_idx[pairs[0, self._verify(addresses[pairs], sizes[pairs])]]
            ] = True

        probes, window_size = np.flatnonzero((is_probe > 0) & (cursors < ends)), 2
        while len(probes):
            counts, candidates = (
                np.minimum(ends[probes] - cursors[probes], window_size),
                [],
            )
            for part in slices_by_weight(counts, _PAIRS_PER_STEP):
                candidates.append(generate_candidates(probes[part], counts[part]))
                if (
                    part.stop == len(probes)
                    or sum(pairs.shape[1] for pairs in candidates) > _PAIRS_PER_STEP
                ):
                    verify_candidates(np.concatenate(candidates, axis=1))
                    candidates = []
            cursors[probes] += counts
            probes, window_size = (
                probes[
                    (cursors[probes] < ends[probes]) & ~is_matched[line_idx[probes]]
                ],
                4 * window_size,
            )
        return unique_addresses[is_matched]

    def crowded_words(self, lines: DataFrame, max_postings: int) -> dict[int, int]:
        """Return the number of splits needed for each skewed word, one with more than ``max_postings`` postings."""

        def count_prefix_words(batches: Batches) -> exchange.ShardedMatrices:
            for chunk in _line_chunks(batches):
                words = self.sets.read(
                    chunk["address"], self._prefix_lengths(chunk["size"])
                )
                counts = exchange.build_matrix(*np.unique(words, return_counts=True))
                yield splitmix64(counts[0]) % self.n_shards, counts

        def find_skewed_words(batches: Batches) -> Batches:
            for _, matrices in exchange.gather(batches):
                words, counts = exchange.final_sums(matrices, 1).view(np.int64)
                yield pa.record_batch(
                    {"word": words, "pieces": -(-counts // max_postings)}
                ).filter(counts > max_postings)

        word_counts = exchange.scatter(
            lines.select("address", "size"),
            count_prefix_words,
            self.n_shards,
            n_columns=2,
        )
        return dict(
            map_batches(
                word_counts, find_skewed_words, "word long, pieces long"
            ).collect()
        )

    def _matches(
        self,
        lines: DataFrame,
        assign_shards: Callable[[np.ndarray], exchange.ShardedMatrices],
        n_shards: int,
    ) -> DataFrame:
        """Return the ``address`` of each probe line (flagged by ``seeks``) that matches an earlier line in any shard."""

        def emit_postings(batches: Batches) -> exchange.ShardedMatrices:
            for chunk in _line_chunks(batches):
                yield from assign_shards(self._postings(chunk))

        def find_matches(batches: Batches) -> Batches:
            for _, matrices in exchange.gather(batches):
                yield pa.record_batch(
                    {"address": self._matched(np.concatenate(list(matrices), axis=1))}
                )

        projected = lines.select("id", "line_no", "size", "address", "seeks")
        sharded_postings = exchange.scatter(
            projected, emit_postings, n_shards, _POSTING_COLUMNS
        )
        return materialize(
            map_batches(sharded_postings, find_matches, "address long").distinct()
        )

    def within_pieces(
        self, lines: DataFrame, splits_by_word: Mapping[int, int]
    ) -> DataFrame:
        """Return lines with a match under any prefix word, probing only their own split of a skewed posting list."""
        routing_table = lines.sparkSession.sparkContext.broadcast(
            np.array(sorted({UNKNOWN: 1, **splits_by_word}.items()), np.uint64).T
        )

        def assign_shards(postings: np.ndarray) -> exchange.ShardedMatrices:
            (n_splits,) = _lookup_entries(routing_table.value, postings[_WORD])
            salt = splitmix64(postings[_ADDRESS]) % n_splits
            yield (
                splitmix64(postings[_WORD]) % self.n_shards + salt
            ) % self.n_shards, postings

        return self._matches(
            lines.withColumn("seeks", F.lit(True)), assign_shards, self.n_shards
        )

    def across_pieces(
        self,
        lines: DataFrame,
        splits_by_word: Mapping[int, int],
        probe_splits_by_word: Mapping[int, int],
    ) -> DataFrame:
        """Return probe lines (flagged by ``seeks``) with a match in any split of a skewed posting list.

        The probe side is also divided into splits of bounded size. Each (split, probe split) pair gets its own shard.
        """
        entries, n_shards = [(UNKNOWN, 0, 0, 0)], 0
        for word, n_splits in sorted(splits_by_word.items()):
            entries.append(
                (word, n_shards, n_splits, probe_splits_by_word.get(word, 1))
            )
            n_shards += n_splits * probe_splits_by_word.get(word, 1)
        routing_table = lines.sparkSession.sparkContext.broadcast(
            np.array(entries, np.uint64).T
        )

        def assign_shards(postings: np.ndarray) -> exchange.ShardedMatrices:
            first_shard, n_splits, n_probe_splits = _lookup_entries(
                routing_table.value, postings[_WORD]
            ).view(np.int64)
            hashes = (splitmix64(postings[_ADDRESS]) >> 1).view(np.int64)
            for is_probe, n_replicas in (
                (False, n_probe_splits),
                (True, n_splits * (postings[_SEEKS] > 0)),
            ):
                for part in slices_by_weight(n_replicas, _PAIRS_PER_STEP):
                    posting_idx = part.start + row_indices(n_replicas[part])
                    replica_id = concat_ranges(0, n_replicas[part])
                    split_id = (
                        replica_id
                        if is_probe
                        else hashes[posting_idx] % n_splits[posting_idx]
                    )
                    probe_split_id = (
                        hashes[posting_idx] % n_probe_splits[posting_idx]
                        if is_probe
                        else replica_id
                    )
                    replicas = postings.take(posting_idx, axis=1)
                    replicas[_SEEKS] = is_probe
                    yield first_shard[posting_idx] + split_id * n_probe_splits[
                        posting_idx
                    ] + probe_split_id, replicas

        return self._matches(lines, assign_shards, n_shards)


def _find_retained_lines(docs: DataFrame, threshold: float) -> DataFrame:
    """Return the retained non-blank line numbers (``kept``) per document ``key``, omitting documents with none."""
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie in (0, 1]: {threshold}")
    spark = docs.sparkSession
    folder = temporary_folder(docs.sparkSession)
    texts = select_texts(docs, doc_key().alias("key")).select("key.*", "text")
    vocabulary = count_words(texts, folder)
    set_store = _WordSetStore(folder, vocabulary.max_id.bit_length())

    earliest = F.min(F.struct("id", "line_no", "digest", "address")).alias("earliest")
    lines_by_set = _split_lines(texts, vocabulary, set_store).groupBy(
        "high", "low", "size"
    )
    lines = materialize(lines_by_set.agg(earliest).select("earliest.*", "size"))
    n_postings = lines.agg(F.sum(F.col("size") * (1 - threshold) + 1)).first()[0] or 0
    n_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_postings / POSTINGS_PER_SHARD),
    )

    join = _SimilarityJoin(
        set_store, Fraction(threshold).limit_denominator(10_000), n_shards
    )
    max_postings = max(POSTINGS_PER_SPLIT, math.ceil(n_postings / MAX_SPLIT_WORDS))
    splits_by_word = join.crowded_words(lines, max_postings)
    duplicates = join.within_pieces(lines, splits_by_word)
    if splits_by_word:
        flagged = lines.join(
            duplicates.withColumn("seeks", F.lit(False)), "address", "left"
        ).fillna({"seeks": True})
        duplicates = duplicates.union(
            join.across_pieces(
                flagged,
                splits_by_word,
                join.crowded_words(flagged.filter("seeks"), max_postings),
            )
        )

    retained = (
        lines.join(duplicates, "address", "anti")
        .groupBy("id", "digest")
        .agg(F.collect_list("line_no").alias("kept"))
    )
    return retained.select(
        F.struct("id", "digest").alias("key"), F.col("kept").cast("array<int>")
    )


def _rewrite_text(text: Column, retained_line_nos: Column) -> Column:
    """Build a struct of the remaining ``text``, ``n_lines`` and ``removed_lines``, in time linear in the line count."""

    def rewrite_lines(lines: Column) -> Column:
        line_nos = F.sequence(F.lit(0), F.size(lines) - 1)

        def drop_lines(removed_line_nos: Column) -> Column:
            remaining_text = F.array_join(
                F.transform(
                    F.array_except(line_nos, removed_line_nos),
                    lambda i: F.get(lines, i),
                ),
                "\n",
            )
            return F.struct(
                F.when(F.size(removed_line_nos) > 0, remaining_text)
                .otherwise(text)
                .alias("text"),
                (F.size(retained_line_nos) + F.size(removed_line_nos))
                .cast("long")
                .alias("n_lines"),
                removed_line_nos.alias("removed_lines"),
            )

        return let(
            F.filter(
                F.array_except(line_nos, retained_line_nos),
                lambda i: has_word(F.get(lines, i)),
            ),
            drop_lines,
        )

    return let(F.split(F.coalesce(text, F.lit("")), "\n"), rewrite_lines)


def _with_rewritten_text(docs: DataFrame, threshold: float) -> DataFrame:
    rewritten = _rewrite_text(
        F.col("row.text"), F.coalesce("kept", F.array().cast("array<int>"))
    )
    return join_doc_results(docs, _find_retained_lines(docs, threshold)).select(
        "row", rewritten.alias("rewritten")
    )


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove near-duplicate lines, returning ``doc_id``, ``text``, ``n_lines`` and ``removed_lines`` per input row.

    Lines are delimited by line feeds and numbered from 0; ``n_lines`` counts the non-blank input lines. Each line
    is split on ASCII whitespace and only A-Z is lowercased. A line is removed if the Jaccard similarity between its
    word set and that of any earlier line, removed or not, is at least ``threshold``. Lines are ordered by
    ``doc_id``, then by line number.

    Blank lines are kept, and null text stays null. Null ids sort last. Rows with the same id and text are treated
    as one document and get the same result. If different texts share an id, their lines with the same line number
    match only when the word sets are identical, and a hash of the text breaks the tie.
    """
    return _with_rewritten_text(docs.select("doc_id", "text"), threshold).select(
        "row.doc_id", "rewritten.*"
    )


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all input rows and columns, with ``text`` deduplicated as in :func:`dedup_lines`."""
    cleaned = F.col("row").withField("text", F.col("rewritten.text"))
    return (
        _with_rewritten_text(docs, threshold)
        .select(cleaned.alias("row"))
        .select("row.*")
    )
