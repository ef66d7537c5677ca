"""Compression-based quality classifier: good text compresses better with a dictionary trained on good text."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takeup.llm.batches import Batches, map_batches, text_bytes, split_batches_by_bytes
from takeup.llm.documents import doc_id, text_or_empty, select_texts
from takeup.llm.examples import count_labels, sample_texts, sample_balanced

BAD, GOOD = 0, 1

# Compress in short passages; otherwise a text's own earlier content would soon outweigh either dictionary.
PASSAGE_BYTES = 512
DICTIONARY_BYTES = 64 << 10
COMPRESSION_LEVEL = 3
CALIBRATION_FOLDS = 4

_L2_PENALTY = 1e-3
_NEWTON_STEPS = 30


def _split_passages(text: bytes) -> list[bytes]:
    """Split the text into roughly equal passages of at most ``PASSAGE_BYTES``."""
    step = math.ceil(len(text) / math.ceil(len(text) / PASSAGE_BYTES)) if text else 1
    return [text[start : start + step] for start in range(0, len(text), step)]


def _build_dictionary(texts: Sequence[bytes]) -> bytes:
    passages = [passage for text in texts for passage in _split_passages(text)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, passages, k=256, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little training data: fall back to using the raw text as the dictionary.
        return b"".join(passages)[:DICTIONARY_BYTES]


def _compute_compression_features(
    dictionaries: Sequence[bytes], texts: Sequence[bytes]
) -> np.ndarray:
    """Return each text's compressed size difference per byte, worse compression ratio and intercept term.

    Highly repetitive text compresses to almost nothing with both dictionaries. The ratio lets the calibration
    distinguish this case from a near-zero difference on ordinary text.
    """
    sizes = np.zeros((2, len(texts)))
    for label, dictionary in enumerate(dictionaries):
        compressor = zstandard.ZstdCompressor(
            level=COMPRESSION_LEVEL,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        sizes[label] = [
            sum(map(len, map(compressor.compress, _split_passages(text))))
            for text in texts
        ]
    bad_ratio, good_ratio = sizes / np.maximum([len(text) for text in texts], 1)
    return np.column_stack(
        [
            bad_ratio - good_ratio,
            np.maximum(bad_ratio, good_ratio).clip(max=1),
            np.ones(len(texts)),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on smoothed labels (Platt scaling), using Newton steps that never increase the loss."""
    n_good = labels.sum()
    targets = np.where(
        labels == GOOD, (n_good + 1) / (n_good + 2), 1 / (len(labels) - n_good + 2)
    )

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + _L2_PENALTY * coefs @ coefs / 2
        )

    coefs = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ coefs)
        hessian = features.T * (
            weights * scores * (1 - scores)
        ) @ features + _L2_PENALTY * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian, features.T @ (weights * (scores - targets)) + _L2_PENALTY * coefs
        )
        coefs = min(
            [coefs, *(coefs - step / 2**halvings for halvings in range(6))], key=loss
        )
    return coefs


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted classifier: compression dictionaries for bad and good text, plus calibration coefficients."""

    dictionaries: tuple[bytes, bytes]
    calibration: tuple[float, float, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted`` and ``size_difference`` for each input row.

        ``score`` is the estimated probability of label 1, which is predicted at 0.5 or above. ``size_difference``
        is the bytes saved by the good dictionary relative to the bad one, per input byte. Only the text is used:
        null text is treated as empty (difference 0), and null ids and duplicate rows pass through.
        """

        def score_batches(batches: Batches) -> Batches:
            for chunk in split_batches_by_bytes(batches):
                features = _compute_compression_features(
                    self.dictionaries, text_bytes(chunk)
                )
                scores = _sigmoid(features @ self.calibration)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "score": scores,
                        "size_difference": features[:, 0],
                    }
                )

        scores = map_batches(
            select_texts(docs),
            score_batches,
            "doc_id long, score double, size_difference double",
        )
        return scores.selectExpr(
            "doc_id", "score", "int(score >= 0.5) AS predicted", "size_difference"
        )


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 6_000,
    max_bytes: int = 16 << 20,
    seed: int = 0,
) -> CompressionClassifier:
    """Fit a classifier on documents labeled 1 (good) or 0 (bad) in ``labels`` (``doc_id``, ``quality``).

    Training uses a class-balanced sample limited to ``max_texts`` untruncated texts and ``max_bytes``.
    Calibration uses out-of-fold features and weights the classes to match the full label distribution.
    Invalid or null labels, and labels with no matching document, are ignored. If either class has fewer than two
    distinct texts, every document gets the same score: the fraction of good labels, smoothed towards 0.5.
    """
    texts = docs.select(doc_id().alias("doc_id"), text_or_empty().alias("text"))
    labels = labels.select(
        doc_id().alias("doc_id"), F.col("quality").cast("int").alias("label")
    )
    labels = labels.filter(F.col("label").isin(BAD, GOOD)).join(
        texts.select("doc_id"), "doc_id", "semi"
    )
    label_counts, sample = count_labels(labels), {}
    if label_counts:
        sampled_labels = sample_balanced(
            labels, F.xxhash64(F.lit(seed), "doc_id"), label_counts, max_texts
        )
        sample = sample_texts(
            texts.join(F.broadcast(sampled_labels), "doc_id"),
            max_texts,
            max_bytes,
            seed,
        )

    by_class = [sample.get(label, []) for label in (BAD, GOOD)]
    if min(map(len, by_class)) < 2:
        prior_odds = (label_counts.get(GOOD, 0) + 1) / (label_counts.get(BAD, 0) + 1)
        return CompressionClassifier((b"", b""), (0.0, 0.0, math.log(prior_odds)))

    features, targets = [], []
    for fold in range(CALIBRATION_FOLDS):
        train = [
            [text for i, text in enumerate(examples) if i % CALIBRATION_FOLDS != fold]
            for examples in by_class
        ]
        dictionaries = [_build_dictionary(examples) for examples in train]
        for label, examples in enumerate(by_class):
            features.append(
                _compute_compression_features(
                    dictionaries, examples[fold::CALIBRATION_FOLDS]
                )
            )
            targets += [label] * len(features[-1])
    weights = np.array(
        [label_counts[label] / len(by_class[label]) for label in targets]
    )
    calibration = _fit_platt_scaling(
        np.concatenate(features), np.array(targets), weights / weights.mean()
    )
    return CompressionClassifier(
        tuple(map(_build_dictionary, by_class)), tuple(calibration.tolist())
    )
