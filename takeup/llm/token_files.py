"""Read and write token ids as flat files that a trainer can memory-map.

A folder contains ``manifest.json`` and three little-endian files per shard (a range of document ids):

    <shard>.bin   concatenated token ids of the shard's documents: uint16 if they fit, otherwise uint32
    <shard>.idx   start offset of each document in that file, plus the final end offset: uint64
    <shard>.ids   document ids: int64

The manifest records each shard's ``base``, the number of tokens in all earlier shards. It is written last, so
its presence marks the folder as complete.
"""

from __future__ import annotations

import itertools
import math
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from takeup.llm import storage
from takeup.llm.arrays import lengths_to_offsets, slices_by_weight
from takeup.llm.batches import BATCH_BYTES, Batches, map_batches, split_batches_by_bytes
from takeup.llm.documents import MAX_DOC_ID, doc_id, text_or_empty
from takeup.sources import files

MANIFEST = "manifest.json"
MAX_REMEMBERED_WORDS = 2_000_000

_BYTES_PER_CALL = 64 << 10
_TOKENS_PER_BATCH = 1 << 20
_PROBE_TEXT = "It's a  test,\tof 12 Words.\n\nÉtude ( again ) \r\nend "

# A plain word consists of ASCII and Latin-1 letters, with one optional trailing punctuation mark.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_TRAILING_PUNCTUATION}]?)")


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Each task has one core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer, dtype: str) -> None:
        self._tokenizer = tokenizer
        self._type = pa.list_(pa.from_numpy_dtype(np.dtype(dtype)))

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], self._type)]
        for span in slices_by_weight(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            strings = [
                text.decode(errors="replace")
                for text in texts[span].cast(pa.binary()).to_numpy(False)
            ]
            encoded.append(pa.array(self._ids_of(strings), self._type))
        return pa.concat_arrays(encoded)


class _CachedWordEncoder(_TextEncoder):
    """Encoder that tokenizes each distinct word once and assembles texts from the cached token ids.

    Normalising and pre-tokenizing a word takes three times as long as encoding it. Plain words therefore take a fast
    path to the model, using a per-letter mapping in place of those steps, unless a self-check shows this changes ids.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str) -> None:
        super().__init__(tokenizer, dtype)
        self._words, self._ids = pa.array([], pa.string()), pa.array([], self._type)
        self._tokenize = tokenizer.model.tokenize
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }
        suffixes = ["", *_TRAILING_PUNCTUATION]
        self._mark_ids = dict(zip(suffixes, super()._ids_of(suffixes)))

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        stems = [
            stem
            for part in (*_LETTERS, *added_tokens)
            for stem in (part, f"{part}ab", f"Ab{part}")
        ]
        probe_words = [stem + suffix for stem in stems for suffix in suffixes]
        self._skips_steps = self._ids_skipping_steps(probe_words) == super()._ids_of(
            probe_words
        )

    def _as_the_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _ids_skipping_steps(self, words: list[str]) -> list[list[int]]:
        matches = list(map(_PLAIN_WORD.fullmatch, words))
        fallback_ids = iter(
            super()._ids_of([word for word, match in zip(words, matches) if not match])
        )
        return [
            (
                [
                    token.id
                    for token in self._tokenize(match[1].translate(self._spelling))
                ]
                + self._mark_ids[match[2]]
                if match
                else next(fallback_ids)
            )
            for match in matches
        ]

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return (
            self._ids_skipping_steps(texts)
            if self._skips_steps
            else super()._ids_of(texts)
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        # Frequent words tend to appear early, so evict the most recently added entries.
        cached_words = self._words[:MAX_REMEMBERED_WORDS]
        cached_ids = self._ids[:MAX_REMEMBERED_WORDS]
        matches = pc.index_in(cached_words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(cached_words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        self._words = pa.concat_arrays([cached_words, new_words])
        self._ids = pa.concat_arrays([cached_ids, super().encode(new_words)])
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_lists.offsets), ids_per_word.values
        )


def _write_shard(
    batches: Batches, prefix: str, encoder: _TextEncoder, end_id: int
) -> dict[str, int]:
    totals = {"n_docs": 0, "n_without_id": 0, "n_tokens": 0}
    with (
        storage.atomic_output(f"{prefix}.bin") as tokens_out,
        storage.atomic_output(f"{prefix}.idx") as offsets_out,
        storage.atomic_output(f"{prefix}.ids") as ids_out,
    ):
        offsets_out.write(np.zeros(1, "<u8"))
        for chunk in split_batches_by_bytes(batches, 2 * BATCH_BYTES):
            encoded = encoder.encode(chunk["text"])
            ends = encoded.offsets.to_numpy()[1:]
            tokens = np.insert(encoded.values.to_numpy(), ends, end_id)
            tokens_out.write(tokens)
            offsets_out.write(
                (ends + np.arange(1, len(ends) + 1) + totals["n_tokens"]).astype("<u8")
            )
            ids_out.write(
                chunk["doc_id"].fill_null(MAX_DOC_ID).to_numpy().astype("<i8")
            )
            totals["n_docs"] += len(chunk)
            totals["n_without_id"] += chunk["doc_id"].null_count
            totals["n_tokens"] += len(tokens)
    return totals


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    docs_per_shard: int = 200_000,
) -> dict:
    """Tokenize each text without truncation, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, and ``folder`` must be new or empty.
    ``by_word`` produces the same ids several times faster if the tokenizer discards whitespace and encodes words
    independently; a tokenizer that fails a spot check is rejected. Null text is treated as empty. Rows are not
    deduplicated: null ids sort last, and ties are broken by a hash of the text. Returns the manifest.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = _load_tokenizer(tokenizer_json)
    if not 0 <= end_id < 2**32:
        raise ValueError(f"the end id must fit 32 unsigned bits: {end_id}")
    dtype = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    encoder_cls = _CachedWordEncoder if by_word else _TextEncoder
    probe = pa.array([_PROBE_TEXT])
    if encoder_cls(tokenizer, dtype).encode(probe) != _TextEncoder(
        tokenizer, dtype
    ).encode(probe):
        raise ValueError(
            f"{tokenizer_file} encodes white space, so it cannot be applied word by word"
        )
    folder = storage.create_output_folder(spark, folder)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Batches) -> Batches:
        if (first := next(batches, None)) is not None:
            name = f"shard-{TaskContext.get().partitionId():07d}"
            encoder = encoder_cls(_load_tokenizer(tokenizer_broadcast.value), dtype)
            totals = _write_shard(
                itertools.chain([first], batches), f"{folder}/{name}", encoder, end_id
            )
            yield pa.RecordBatch.from_pylist([{"name": name, **totals}])

    texts = docs.select(doc_id().alias("doc_id"), text_or_empty().alias("text"))
    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(texts.count() / docs_per_shard)
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    ordered = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shards = sorted(
        map_batches(
            ordered,
            write_partition,
            "name string, n_docs long, n_without_id long, n_tokens long",
        ).collect()
    )

    base_offsets = list(
        itertools.accumulate((shard.n_tokens for shard in shards), initial=0)
    )
    shard_entries = [
        {**shard.asDict(), "base": base} for shard, base in zip(shards, base_offsets)
    ]
    manifest = {
        "dtype": dtype,
        "end_id": end_id,
        "n_tokens": base_offsets[-1],
        "shards": shard_entries,
    }
    files.write_json(spark, f"{folder}/{MANIFEST}", manifest)
    return manifest


def _read_shard(folder: str, shard: dict, dtype: str, as_bytes: bool) -> Batches:
    prefix = f"{folder}/{shard['name']}"
    with (
        storage.open_input(f"{prefix}.idx") as offsets_in,
        storage.open_input(f"{prefix}.ids") as ids_in,
    ):
        offsets, doc_ids = storage.read_array(offsets_in, "<u8").astype(
            np.int64
        ), storage.read_array(ids_in, "<i8")
    lengths = np.diff(offsets)
    doc_ids = pa.array(
        doc_ids, mask=np.arange(len(doc_ids)) >= shard["n_docs"] - shard["n_without_id"]
    )

    with storage.open_input(f"{prefix}.bin") as tokens_in:
        actual_sizes = (
            len(doc_ids),
            len(lengths),
            tokens_in.size() / np.dtype(dtype).itemsize,
        )
        if actual_sizes != (shard["n_docs"], shard["n_docs"], shard["n_tokens"]):
            raise ValueError(
                f"the files of {prefix} do not have the sizes that the manifest gives"
            )
        for span in slices_by_weight(lengths, _TOKENS_PER_BATCH):
            batch_offsets = lengths_to_offsets(lengths[span]).astype(np.int32)
            tokens = storage.read_array(
                tokens_in, dtype, int(offsets[span.start]), int(batch_offsets[-1])
            )
            if as_bytes:
                buffers = [
                    None,
                    pa.py_buffer(4 * batch_offsets),
                    pa.py_buffer(tokens.astype("<u4")),
                ]
                ids = pa.Array.from_buffers(
                    pa.binary(), len(batch_offsets) - 1, buffers
                )
            else:
                ids = pa.ListArray.from_arrays(batch_offsets, tokens.astype(np.int64))
            starts = offsets[span] + shard["base"]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[span],
                    "start": starts,
                    "n_tokens": lengths[span],
                    "ids": ids,
                }
            )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` includes the end id. It is an array, or packed little-endian uint32 values if ``as_bytes`` is set.
    """
    folder = files.qualify_path(spark, folder)
    manifest = files.read_json(spark, f"{folder}/{MANIFEST}")
    dtype = manifest["dtype"]
    n_shards = len(manifest["shards"])
    shards_broadcast = spark.sparkContext.broadcast(manifest["shards"])

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for shard_index in batch["id"].to_pylist():
                yield from _read_shard(
                    folder, shards_broadcast.value[shard_index], dtype, as_bytes
                )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}"
    return map_batches(
        spark.range(n_shards, numPartitions=max(1, n_shards)), read_partition, schema
    )
