"""Predefined corpus processing jobs, each taking a Spark session and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Output files are written to the shared scratch directory.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takeup.llm import warc
from takeup.llm.decontamination import find_contamination
from takeup.llm.language_id import fit_language_identifier
from takeup.llm.language_model import train_kneser_ney
from takeup.llm.line_dedup import dedup_lines
from takeup.llm.mixing import MixtureLevel, MixtureConfig, plan_mixture
from takeup.llm.near_dedup import MinHashIndex, near_duplicate_components
from takeup.llm.quality_classifier import fit_compression_classifier
from takeup.llm.quality_rules import BASE_RULES, RATIOS, apply_rules
from takeup.llm.token_files import read_token_files, write_token_files
from takeup.sources.scratch import scratch_folder
from takeup.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Target 60% of the corpus word count, with at most two epochs per source. Unlisted sources are general web text.
MIXTURE = MixtureConfig(
    levels=(
        MixtureLevel(
            "source",
            weights={"curated": 3, "news": 2, "other": 5},
            groups={
                "curated": ("src1", "src2", "src3"),
                "news": ("src4", "src5", "src6", "src7"),
            },
        ),
        MixtureLevel(
            "lang", weights={"en": 11, "de": 3, "fr": 3, "es": 3}, default_weight=0.5
        ),
        MixtureLevel("source", weights={"src1": 2}),
    ),
    corpus_share=0.6,
    max_epochs=2,
    seed=42,
)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return a boolean column that is true for documents in the fold held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with the compression classifier, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    classifier = fit_compression_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "size_difference"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents according to ``MIXTURE``, returning one row per copy with its epoch and sort key."""
    selection = plan_mixture(
        read_table(spark, data_dir, "documents"), MIXTURE
    ).selection()
    level_columns = [
        F.col("path")[depth].alias(name)
        for depth, name in enumerate(("domain", "lang", "source"))
    ]
    return selection.select("doc_id", *level_columns, "n_tokens", "epoch", "draw")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a recurrent network, holding out a third of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    predictions = fit_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def write_and_list_tokens(
    docs: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's ``start``, ``n_tokens`` and token id checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output_dir, tokenizer_path, END_OF_DOCUMENT, by_word=True)
    tokenized_docs = read_token_files(docs.sparkSession, output_dir, as_bytes=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return an index of their offsets."""
    return write_and_list_tokens(
        read_table(spark, data_dir, "documents"), scratch_folder(spark, "tokens")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 10-gram overlap with the benchmark and the items it matches."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "bigint(size(spans)) AS n_spans",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log10 probability and perplexity under a trigram model, holding out a seventh of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(7, 2)
    model = train_kneser_ney(
        docs.filter(~held_out), scratch_folder(spark, "language-model")
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back each page's metadata."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_dir, payloads=False)
    )
    return warc.list_pages(captures).drop("payload")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with at least 80% word overlap with an earlier line, and report the removed line numbers."""
    return dedup_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "array_join(removed_lines, ',') AS removed_lines",
        "text",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 0.85 Jaccard similarity on five-word shingles, and flag one to keep per cluster."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), MinHashIndex(threshold=0.85)
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and failed rules. ``base_failed`` flags those too short or too repetitive."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    return apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *RATIOS,
    )
