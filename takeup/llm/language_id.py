"""Language identification using a byte-level GRU, with predictions averaged over each document."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takeup.llm import gru
from takeup.llm.arrays import lengths_to_offsets, concat_ranges, row_indices, find_runs
from takeup.llm.batches import Batches, map_batches, text_bytes, split_batches_by_bytes
from takeup.llm.documents import text_or_empty, select_texts
from takeup.llm.examples import sample_texts

UNDETERMINED = "und"

# Texts are split into consecutive windows and batched, so long texts do not hurt throughput or memory use.
INFERENCE_WINDOW = 128
INFERENCE_BATCH_SIZE = 512

TRAINING_WINDOW = 64
TRAINING_BATCH_SIZE = 64
LEARNING_RATE = 0.02


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Extract ``length`` bytes from each start offset into a (time, window) array, padding past each end offset."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(gru.PADDING)
    )


def _concat_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        np.array([len(text) for text in texts], np.int64)
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier, holding the sorted language labels and the network weights."""

    languages: tuple[str, ...]
    network: gru.Network

    def _read(self, texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the source text indices and per-byte probabilities for each batch of windows, in input order."""
        data, offsets = _concat_texts(texts)
        n_windows = -(-np.diff(offsets) // INFERENCE_WINDOW)
        text_idx = row_indices(n_windows)
        starts = offsets[text_idx] + INFERENCE_WINDOW * concat_ranges(0, n_windows)
        for batch_start in range(0, len(starts), INFERENCE_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
            windows = _extract_windows(
                data,
                starts[batch_slice],
                offsets[text_idx[batch_slice] + 1],
                INFERENCE_WINDOW,
            )
            yield text_idx[batch_slice], gru.predict_position_probabilities(
                self.network, windows
            )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's language probabilities averaged over its bytes, or zeros for an empty text."""
        totals = np.zeros((len(texts), len(self.languages)))
        for text_idx, probs in self._read(texts):
            np.add.at(totals, text_idx, probs.sum(axis=0).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``end`` and ``lang`` for each run of bytes with the same predicted language.

        Positions are zero-based UTF-8 byte offsets, and ``end`` is exclusive. Null or empty texts have no spans.
        """

        def predict_spans(batches: Batches) -> Batches:
            for chunk in split_batches_by_bytes(batches):
                texts = text_bytes(chunk)
                labels = np.concatenate(
                    [
                        probs.argmax(axis=1).T[probs.any(axis=1).T]
                        for _, probs in self._read(texts)
                    ]
                )
                offsets = _concat_texts(texts)[1]
                text_idx = row_indices(np.diff(offsets))
                run_starts, lengths = find_runs(text_idx, labels)
                starts = run_starts - offsets[text_idx[run_starts]]
                langs = pa.array(self.languages).take(labels[run_starts])
                doc_ids = chunk["doc_id"].take(text_idx[run_starts])
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": starts,
                        "end": starts + lengths,
                        "lang": langs,
                    }
                )

        texts_df = select_texts(docs).filter(
            (F.col("text") != "") & F.lit(bool(self.languages))
        )
        return map_batches(
            texts_df, predict_spans, "doc_id long, start long, end long, lang string"
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the predicted language ``lang_pred`` and its mean probability ``score`` for each row.

        Predictions use only the text. Null texts and texts without letters get ``und`` with score 0, as do all texts
        if the model has no languages. Ties resolve to the first language. Null IDs and duplicate rows are preserved.
        """

        def predict(batches: Batches) -> Batches:
            for chunk in split_batches_by_bytes(batches):
                probs = self.probabilities(text_bytes(chunk))
                langs = pa.array(self.languages).take(probs.argmax(axis=1))
                scores = pa.array(probs.max(axis=1))
                yield chunk.drop_columns("text").append_column(
                    "best", langs
                ).append_column("score", scores)

        texts_df = select_texts(
            docs, text_or_empty().rlike(r"\p{L}").alias("has_letter")
        )
        if not self.languages:
            return texts_df.select(
                "doc_id",
                F.lit(UNDETERMINED).alias("lang_pred"),
                F.lit(0.0).alias("score"),
            )
        return map_batches(
            texts_df,
            predict,
            "doc_id long, has_letter boolean, best string, score double",
        ).select(
            "doc_id",
            F.when(F.col("has_letter"), F.col("best"))
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
        )


def fit_language_identifier(
    docs: DataFrame,
    max_texts: int = 8_000,
    max_bytes: int = 16 << 20,
    n_units: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> LanguageIdentifier:
    """Fit a classifier on ``text`` and ``lang``, sampling up to ``max_texts`` whole texts and ``max_bytes`` bytes.

    Rows with a null language or without text are ignored. Each step samples windows uniformly across languages,
    then uniformly across each language's texts, so that neither frequent languages nor long texts dominate.
    """
    labelled_df = docs.select(
        F.col("lang").cast("string").alias("label"), text_or_empty().alias("text")
    )
    sample = sample_texts(labelled_df, max_texts, max_bytes, seed)
    rng = np.random.default_rng(seed)
    network = gru.init_network(len(sample), n_units, rng)
    data, offsets = _concat_texts([text for texts in sample.values() for text in texts])
    label_offsets = lengths_to_offsets(
        np.array([len(texts) for texts in sample.values()], np.int64)
    )

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(sample), size=TRAINING_BATCH_SIZE)
        text_idx = rng.integers(label_offsets[labels], label_offsets[labels + 1])
        text_starts = offsets[text_idx]
        text_ends = offsets[text_idx + 1]
        window_starts = rng.integers(
            text_starts,
            np.maximum(text_starts, text_ends - TRAINING_WINDOW),
            endpoint=True,
        )
        return _extract_windows(data, window_starts, text_ends, TRAINING_WINDOW), labels

    if len(sample) > 1:
        gru.train(network, next_batch, steps, LEARNING_RATE)
    return LanguageIdentifier(tuple(sample), network)
