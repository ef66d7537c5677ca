"""Corpus pipeline: quality filtering, near-deduplication, benchmark decontamination, source mixing and tokenization.

Run it with ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``. DATA_DIR contains ``documents.parquet`` and
``benchmark.parquet``. OUTPUT_DIR must be on storage shared by all executors. Each stage's output and the token
files are written to a subfolder named after the application.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from takeup.llm.decontamination import decontaminate
from takeup.llm.mixing import plan_mixture
from takeup.llm.near_dedup import drop_near_duplicates
from takeup.llm.quality_rules import filter_by_rules
from takeup.llm.queries import MIXTURE, write_and_list_tokens
from takeup.session import build_session
from takeup.sources.scratch import CHECKPOINT_DIR, scratch_folder
from takeup.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules. Documents with null or empty text are dropped."""
    return filter_by_rules(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by 80% or more, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to match the target source weights. Upsampled documents appear once per epoch."""
    return plan_mixture(docs, MIXTURE).documents()


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token ids to flat files and return each row's location in those files."""
    return write_and_list_tokens(docs, scratch_folder(spark, "tokens"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read.

    See each stage's operator for how it handles nulls, duplicate rows, extra columns and empty input.
    """
    docs = read_table(spark, data_dir, "documents")
    output_dir = scratch_folder(spark, "corpus")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        result_df = stage(spark, docs, data_dir)
        path = f"{output_dir}/{stage_number}-{name}"
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline", {CHECKPOINT_DIR: args.output_dir})
    run(spark, args.data_dir).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
