"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Split each signature into chunks. By the pigeonhole principle, two signatures within the distance threshold have
   a chunk with few mismatches. Each chunk emits a key for every combination of mismatch positions, so every such
   pair shares a key (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
3. Count the keys. Keys shared by multiple signatures become buckets, within which distances are computed.
4. Group the documents connected by close signatures once, and verify the links on their full shingle sets.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takeup.llm import exchange
from takeup.llm.arrays import (
    factorize,
    hash_rows,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    splitmix64,
)
from takeup.llm.batches import Batches, map_batches, text_bytes, split_batches_by_bytes
from takeup.llm.components import connected_components
from takeup.llm.documents import (
    MAX_DOC_ID,
    doc_key,
    text_or_empty,
    select_texts,
    join_doc_results,
)
from takeup.llm.hash_arrays import HashArrays, shard_writer
from takeup.llm.linking import link_within_groups
from takeup.llm.words import Words
from takeup.operators.joins import LookupTable
from takeup.sources.scratch import materialize, temporary_folder

MAX_FALSE_NEGATIVE_RATE = 1e-6
SIGNATURE_SYMBOLS = 128

# At this key width, random collisions are rare even among ten billion documents.
KEY_BITS = 40
_MAX_KEY_SYMBOLS = 5

# Per-task size limits for a bucket, a candidate group and the keys being counted.
SIGNATURES_PER_SPLIT = 4_096
SHINGLES_PER_SPLIT = 1_000_000
KEYS_PER_SHARD = 1_000_000

# Fixed cost per candidate, in shingles. This also bounds the number of short texts in a split.
_CANDIDATE_OVERHEAD = 100

# Block sizes for hashing, chosen to fit in the CPU cache.
_SHINGLES_PER_BLOCK = 16_384
_SIGNATURE_BYTES_PER_CHUNK = 512 << 10

_NODE_TYPE = "struct<id: long, digest: long>"


@dataclass(frozen=True)
class MinHashIndex:
    """The Jaccard similarity threshold and signature layout used to find near-duplicates.

    A signature has ``chunks`` times ``chunk_length`` symbols of ``bits`` bits. Unset parameters are derived from
    the threshold, using the longest (most selective) chunks that miss a pair at the threshold with probability at
    most ``MAX_FALSE_NEGATIVE_RATE``. This gives 21 chunks of six 8-bit symbols for 0.85, and 25 of five 10-bit
    symbols for 0.8. Raises ``ValueError`` if the threshold is too low for any layout; see :meth:`miss_chance`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bits: int | None = None
    chunks: int | None = None
    chunk_length: int | None = None
    chunk_errors: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.chunk_length is None:
            object.__setattr__(self, "chunk_length", self._longest_safe_chunk())
        if not (0 < self.threshold <= 1 and 0 <= self.chunk_errors < self.chunk_length):
            raise ValueError(
                f"need a threshold in (0, 1], and fewer errors than a chunk is long: {self}"
            )
        if self.chunks is None:
            object.__setattr__(self, "chunks", SIGNATURE_SYMBOLS // self.chunk_length)
        if self.bits is None:
            object.__setattr__(
                self,
                "bits",
                min(16, math.ceil(KEY_BITS / (self.chunk_length - self.chunk_errors))),
            )
        if not (1 <= self.bits <= 16 and self.chunks >= 1 and self.shingle_words >= 1):
            raise ValueError(
                f"need 1 to 16 bits, a chunk, and a word in a shingle: {self}"
            )

    def _longest_safe_chunk(self) -> int:
        for chunk_length in range(
            self.chunk_errors + _MAX_KEY_SYMBOLS, self.chunk_errors, -1
        ):
            if (
                replace(self, chunk_length=chunk_length).miss_chance(self.threshold)
                <= MAX_FALSE_NEGATIVE_RATE
            ):
                return chunk_length
        raise ValueError(
            f"signatures this short would miss pairs of similarity {self.threshold}; ask for more chunks"
        )

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def _symbol_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.bits - 1)

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity has signatures beyond ``max_distance``."""
        p_diff = (1 - similarity) * (1 - 2.0**-self.bits)
        n = self.length
        return sum(
            math.comb(n, k) * p_diff**k * (1 - p_diff) ** (n - k)
            for k in range(self.max_distance + 1, n + 1)
        )

    def shingle_sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array, with per-text offsets."""
        words, width = Words.of(texts), self.shingle_words
        # Zero padding after each text stops shingles from spanning texts and completes a short text's shingle.
        padded = np.zeros(words.offsets[-1] + width * (len(texts) + 1), np.uint64)
        text_starts = words.offsets[:-1] + width * np.arange(len(texts))
        padded[concat_ranges(text_starts, words.counts)] = words.hashes()
        counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
        shingles = hash_rows([padded[i : i - width] for i in range(width)])[
            concat_ranges(text_starts, counts)
        ]

        offsets = lengths_to_offsets(counts)
        for start, end in itertools.pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_indices, _ = find_runs(
            shingles, np.repeat(np.arange(len(texts), dtype=np.int32), counts)
        )
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's signature: the low bits of its minimum under each of ``length`` hash functions."""
        factors = (
            splitmix64(np.arange(self.length) + self.seed * self.length).astype(
                np.uint32
            )
            | 1
        )
        minima = np.full((self.length, len(offsets) - 1), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLES_PER_BLOCK):
            block = shingles[start : start + _SHINGLES_PER_BLOCK].astype(np.uint32)
            block_offsets = np.clip(offsets - start, 0, len(block))
            sets = np.flatnonzero(np.diff(block_offsets))
            starts = block_offsets[sets]
            minima[:, sets] = np.minimum(
                minima[:, sets],
                [np.minimum.reduceat(block * a, starts) for a in factors],
            )
        return np.ascontiguousarray(minima.T & (2**self.bits - 1), self._symbol_type)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute bucket keys by hashing each chunk with every combination of ``chunk_errors`` symbols omitted."""
        chunks = signatures.reshape(-1, self.chunks, self.chunk_length)
        combos = list(
            itertools.combinations(
                range(self.chunk_length), self.chunk_length - self.chunk_errors
            )
        )
        salts = np.arange(len(combos) * self.chunks).reshape(len(combos), 1, -1)
        return np.hstack(
            [
                hash_rows([salt, *(chunks[..., i] for i in combo)])
                for salt, combo in zip(salts, combos)
            ]
        )

    def _matrix(self, signatures: pa.Array) -> np.ndarray:
        return np.frombuffer(
            b"".join(signatures.to_numpy(False)), self._symbol_type
        ).reshape(-1, self.length)

    def _close(self, signatures: pa.Array, _: np.ndarray) -> Callable:
        symbols = self._matrix(signatures)
        return (
            lambda left, right: np.count_nonzero(
                symbols[left] != symbols[right], axis=1
            )
            <= self.max_distance
        )

    def _similar(self, texts: pa.Array, tiles: np.ndarray) -> Callable:
        shingles, offsets = self.shingle_sets(texts.to_pylist())
        sizes = np.diff(offsets)
        threshold = Fraction(str(self.threshold))
        uniques, codes = factorize(shingles ^ np.repeat(splitmix64(tiles), sizes))
        in_pivot = np.zeros(len(uniques), bool)

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pivots = left[find_runs(left)[0]]
            pivot_codes = codes[concat_ranges(offsets[pivots], sizes[pivots])]
            in_pivot[pivot_codes] = True
            matches = in_pivot.take(codes[concat_ranges(offsets[right], sizes[right])])
            in_pivot[pivot_codes] = False
            overlap = np.add.reduceat(
                matches, lengths_to_offsets(sizes[right])[:-1], dtype=np.int64
            )
            return threshold.denominator * overlap >= threshold.numerator * (
                sizes[left] + sizes[right] - overlap
            )

        return meets_threshold


def _compute_signatures(docs: DataFrame, index: MinHashIndex) -> DataFrame:
    """Return each row's ``doc_id``, ``node``, shingle count, 128-bit shingle set ``fingerprint`` and signature."""

    def compute_sketches(batches: Batches) -> Batches:
        for chunk in split_batches_by_bytes(batches):
            shingles, offsets = index.shingle_sets(text_bytes(chunk))
            shingle_sets = (
                shingles[start:end]
                for start, end in itertools.pairwise(offsets.tolist())
            )
            columns = {
                "n_shingles": np.diff(offsets),
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "signature": pa.array(
                    map(bytes, index.signatures(shingles, offsets)), pa.binary()
                ),
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "node": chunk["node"], **columns}
            )

    schema = f"doc_id long, node {_NODE_TYPE}, n_shingles long, fingerprint binary, signature binary"
    return materialize(
        map_batches(
            select_texts(docs, doc_key().alias("node")), compute_sketches, schema
        )
    )


def find_hamming_links(sketches: DataFrame, index: MinHashIndex) -> DataFrame:
    """Return edges between ``node`` values whose ``signature`` values are within ``index.max_distance``.

    The edges give the same connected components as the full set of such pairs. The input must be materialized.
    """
    spark = sketches.sparkSession
    folder = temporary_folder(sketches.sparkSession)
    n_keys = (
        sketches.count()
        * index.chunks
        * math.comb(index.chunk_length, index.chunk_errors)
    )
    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_keys / KEYS_PER_SHARD)
    )
    buckets = HashArrays(f"{folder}/buckets", n_shards)
    split_size = SIGNATURES_PER_SPLIT

    def iter_keyed_chunks(batches: Batches):
        for chunk in split_batches_by_bytes(
            batches, _SIGNATURE_BYTES_PER_CHUNK, "signature"
        ):
            yield chunk, index.keys(index._matrix(chunk["signature"])).ravel()

    def count_keys(batches: Batches) -> exchange.ShardedMatrices:
        unit_counts = (
            exchange.build_matrix(keys, np.ones_like(keys))
            for _, keys in iter_keyed_chunks(batches)
        )
        return (
            (counts[0] % n_shards, counts)
            for counts in exchange.partial_sums(unit_counts, 1)
        )

    def write_shared_keys(batches: Batches) -> Batches:
        with shard_writer() as write:
            for shard, matrices in exchange.gather(batches):
                keys, counts = exchange.final_sums(matrices, 1)
                write(buckets, shard, keys[counts > 1], counts[None, counts > 1])
                yield pa.record_batch({"shard": [shard]})

    def assign_buckets(batches: Batches) -> Batches:
        for chunk, keys in iter_keyed_chunks(batches):
            (bucket_sizes,) = buckets.get(keys)
            shared_indices = np.flatnonzero(bucket_sizes)
            for indices in np.array_split(
                shared_indices, len(shared_indices) // (1 << 15) + 1
            ):
                rows = chunk.take(indices // (len(keys) // len(chunk)))
                bucket = {
                    "group": keys[indices].view(np.int64),
                    "n_pieces": -(-bucket_sizes[indices] // split_size),
                }
                yield pa.record_batch(
                    {**bucket, "node": rows["node"], "payload": rows["signature"]}
                )

    partials = exchange.scatter(
        sketches.select("signature"),
        count_keys,
        n_shards,
        n_columns=2,
        n_bundles=buckets.n_files,
    )
    map_batches(partials, write_shared_keys, "shard long").count()
    schema = f"group long, n_pieces long, node {sketches.schema['node'].dataType.simpleString()}, payload binary"
    return link_within_groups(
        map_batches(sketches.select("node", "signature"), assign_buckets, schema),
        index._close,
    )


def _verify_candidate_links(
    docs: DataFrame, sets: DataFrame, clusters: LookupTable, index: MinHashIndex
) -> DataFrame:
    """Link documents within each candidate cluster by the Jaccard similarity of their full shingle sets."""
    roots = clusters.table.selectExpr("root AS node", "root").distinct()
    candidates = clusters.table.union(roots).join(sets, "node")
    candidates = materialize(
        candidates.select("node", F.xxhash64("root").alias("group"), "n_shingles")
    )
    n_splits = F.ceil(
        F.sum(F.col("n_shingles") + _CANDIDATE_OVERHEAD) / SHINGLES_PER_SPLIT
    )
    split_counts = LookupTable.of(
        candidates.groupBy("group").agg(
            F.least(n_splits, F.count("*")).alias("n_pieces")
        )
    )
    texts = docs.select(
        doc_key().alias("node"), text_or_empty().cast("binary").alias("payload")
    )
    members = (
        LookupTable.of(split_counts.attach(candidates, ["group"]))
        .attach(texts, ["node"])
        .distinct()
    )
    return link_within_groups(members, index._similar)


def _assign_components(docs: DataFrame, index: MinHashIndex) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``key`` and ``root`` (the minimum key in its component)."""
    sketches = _compute_signatures(docs, index)
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles", "signature"
    )
    distinct_sets = materialize(
        by_fingerprint.agg(F.min("node").alias("node"), F.count("*").alias("n_rows"))
    )
    candidate_clusters = connected_components(find_hamming_links(distinct_sets, index))
    verified_clusters = connected_components(
        _verify_candidate_links(docs, distinct_sets, candidate_clusters, index)
    )

    duplicate_sets = verified_clusters.attach(distinct_sets, ["node"], "left").filter(
        "n_rows > 1 OR root IS NOT NULL"
    )
    roots = LookupTable.of(
        duplicate_sets.selectExpr("fingerprint", "coalesce(root, node) AS root")
    )
    with_roots = roots.attach(sketches, ["fingerprint"], "left")
    return with_roots.selectExpr(
        "doc_id", "n_shingles", "node AS key", "coalesce(root, node) AS root"
    )


def near_duplicate_components(
    docs: DataFrame, index: MinHashIndex = MinHashIndex()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace and lowercased (A-Z only). A text shorter than the shingle width yields one
    shingle. Documents are linked if the Jaccard similarity of their full shingle sets meets the threshold. Each
    component is identified by its smallest document id, and that document is kept.

    Documents with null text or no words are never linked and are always kept. Null ids sort last, so
    ``component_id`` is null only if the component has no other id. Rows with the same id and text get the same
    result. Rows with the same id but different text are separate documents.
    """
    component_id = F.when(F.col("root.id") != MAX_DOC_ID, F.col("root.id")).otherwise(
        F.col("doc_id")
    )
    is_root = F.expr("key = root AS kept")
    return _assign_components(docs, index).select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_root
    )


def drop_near_duplicates(
    docs: DataFrame, index: MinHashIndex = MinHashIndex()
) -> DataFrame:
    """Return the original rows kept by :func:`near_duplicate_components`, deduplicated on id and text."""
    key_counts = (
        _assign_components(docs, index)
        .groupBy("key", F.expr("key != root AS goes"))
        .count()
    )
    flagged = join_doc_results(
        docs, key_counts.filter("goes OR count > 1").drop("count")
    )
    deduplicated = (
        flagged.filter("NOT goes").groupBy("key").agg(F.any_value("row").alias("row"))
    )
    return (
        flagged.filter("goes IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
