"""Bounded sampling of labelled texts for training small classifiers."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 1_000

# The hash filter is probabilistic, so oversample slightly before applying the limit.
_OVERSAMPLING_FACTOR = 1.25


def count_labels(df: DataFrame) -> dict[Any, int]:
    """Return the row count for each label, sorted by label. The ``label`` column must not contain nulls."""
    counts = df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} distinct labels")
    return dict(sorted(map(tuple, counts)))


def sample_balanced(
    df: DataFrame, hash_col: Column, counts: Mapping[Any, int], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, roughly balanced by ``label``, using the 64-bit hash ``hash_col``."""
    count_map = F.create_map(
        *[F.lit(x) for label, n in counts.items() for x in (label, float(n))]
    )
    expected_rank = (
        F.shiftrightunsigned(hash_col, 11) / 2.0**53 * count_map[F.col("label")]
    )
    candidates_df = df.filter(
        expected_rank < _OVERSAMPLING_FACTOR * max_rows / len(counts)
    )
    return candidates_df.distinct().orderBy(expected_rank, "label").limit(max_rows)


def sample_texts(
    df: DataFrame, max_texts: int, max_bytes: int, seed: int
) -> dict[Any, list[bytes]]:
    """Sample distinct, untruncated texts by label, splitting ``max_texts`` and ``max_bytes`` evenly across labels.

    Rows with a null ``label``, or a null or empty ``text``, are skipped. The sample depends only on the texts
    and the seed, not on partitioning or row order.
    """
    df = df.filter(F.col("label").isNotNull()).select(
        "label", "text", F.xxhash64(F.lit(seed), "text").alias("draw")
    )
    counts = count_labels(df)
    if not counts:
        return {}

    sizes_df = df.select(
        "label", "draw", F.octet_length("text").alias("n_bytes")
    ).filter("n_bytes > 0")
    remaining_bytes = dict.fromkeys(counts, max_bytes // len(counts))
    selected = []
    for label, text_hash, n_bytes in sample_balanced(
        sizes_df, F.col("draw"), counts, max_texts
    ).collect():
        if n_bytes <= remaining_bytes[label]:
            remaining_bytes[label] -= n_bytes
            selected.append((label, text_hash))
    if not selected:
        return {}

    selected_df = df.filter(
        f"draw IN ({', '.join(f'{text_hash}L' for _, text_hash in selected)})"
    )
    texts_by_hash = dict(
        selected_df.select("draw", F.col("text").cast("binary")).distinct().collect()
    )
    sample: dict[Any, list[bytes]] = {}
    for label, text_hash in sorted(selected):
        sample.setdefault(label, []).append(bytes(texts_by_hash[text_hash]))
    return sample
