"""Read text files as numbered lines and assemble CSV records, splitting large files across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takeup.functions.csv_fields import has_open_quote
from takeup.operators.joins import LookupTable
from takeup.operators.ranking import running_totals
from takeup.sources import files
from takeup.sources.scratch import materialize, materialize_with_metrics

# By default the text source also splits lines on a bare carriage return, which may be part of a field.
LF_READ_OPTIONS = {"lineSep": "\n"}

# A quoted field that stays open for more lines than this is treated as malformed.
MAX_RECORD_LINES = 100_000


class MalformedCsvError(ValueError):
    """A CSV file cannot be parsed without losing or misaligning values."""


def with_file_position(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with their file path and input split offset."""
    return text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add per-file line numbers to the output of :func:`with_file_position`, without sorting or shuffling it.

    A task reads a split in order, so its line ids are consecutive. One pass finds each split's first id and
    line count, which give the offset from id to line number. The ids are materialized because a second scan
    may split the files differently after the cluster loses or gains an executor.
    """
    lines = materialize(text_df.withColumn("line_id", F.monotonically_increasing_id()))
    splits = lines.groupBy("file_path", "split_start").agg(
        F.min("line_id").alias("first_id"), F.count("*").alias("n")
    )
    running_count = F.sum("n").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = splits.select(
        "file_path",
        "split_start",
        (running_count - F.expr("n + first_id - 1")).alias("shift"),
    )
    numbered = LookupTable.of(offsets).attach(lines, ["file_path", "split_start"])
    return numbered.selectExpr(
        "file_path AS file_name", "line_id + shift AS line_no", "line_text"
    )


def read_lines(
    spark: SparkSession, paths: Sequence[str], description: str
) -> DataFrame:
    """Read files, directories or globs as ``file_name`` (full path), ``line_no`` and ``line_text``. All must exist."""
    validated_paths = [files.require(spark, path, description) for path in paths]
    return with_line_numbers(
        with_file_position(spark.read.text(validated_paths, **LF_READ_OPTIONS))
    )


def strip_trailing_cr(lines: DataFrame) -> DataFrame:
    """Strip the trailing carriage return left by CRLF line endings."""
    strip_expr = r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    return lines.withColumn("line_text", F.expr(strip_expr))


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines spanned by a quoted field into one record, keeping the first line number.

    Lines with an odd number of quotes alternately open and close multiline records. Only these boundary lines
    are ranked, and only the lines of multiline records are shuffled. An unclosed quote raises an error.
    """
    boundaries = lines.filter(has_open_quote("line_text")).selectExpr(
        "file_name", "-line_no AS earliness", "1L AS n"
    )
    boundaries, boundary_metrics = materialize_with_metrics(boundaries, n=F.count("*"))
    if not boundary_metrics["n"]:
        return lines

    ranked = running_totals(
        boundaries, ["file_name"], ["earliness"], ["n"], n_rows=boundary_metrics["n"]
    )
    spans = ranked.groupBy("file_name", F.expr("(cum_n + 1) div 2 AS span_no")).agg(
        F.expr("-max(earliness) AS first_no"), F.expr("-min(earliness) AS last_no")
    )
    is_unclosed = f"last_no - first_no NOT BETWEEN 1 AND {MAX_RECORD_LINES}"
    spans, span_metrics = materialize_with_metrics(
        spans,
        open=F.expr(f"min(struct(file_name, first_no)) FILTER (WHERE {is_unclosed})"),
    )
    if span_metrics["open"]:
        raise MalformedCsvError(
            "{}: a quote in or before line {} is not closed".format(
                *span_metrics["open"]
            )
        )

    span_lines = spans.selectExpr(
        "file_name", "explode(sequence(first_no, last_no)) AS line_no", "first_no"
    )
    tagged_lines = LookupTable.of(span_lines).attach(
        lines, ["file_name", "line_no"], "left"
    )
    merged_records = (
        tagged_lines.filter("first_no IS NOT NULL")
        .groupBy("file_name", "first_no")
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n')"
            )
        )
    )
    return (
        tagged_lines.filter("first_no IS NULL").drop("first_no").union(merged_records)
    )
