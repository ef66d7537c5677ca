"""I/O for CSV files with headers: lossless round trips between stages and a strict reader for external files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from takeup.functions.csv_fields import split_fields
from takeup.functions.names import quoted
from takeup.functions.values import pushdown_barrier, matches, nan_to_null, text_literal
from takeup.operators.joins import LookupTable
from takeup.sources import files
from takeup.sources.lines import (
    MalformedCsvError,
    merge_multiline_records,
    read_lines,
    strip_trailing_cr,
)

# Missing-value tokens commonly written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
)

# RFC 4180 quoting, preserving leading and trailing whitespace, line breaks and microsecond precision.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 500_000

_TYPE_WIDENING_ORDER = ("BIGINT", "DOUBLE", "STRING")
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_FLOAT_PATTERN = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

# A field is either quoted with its inner quotes doubled, or has no quote pair spanning a comma or line break.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"(?=,|\z)|(?:[^",]++|"[^",\n]*+")*+)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV folder. Null, NaN and empty strings become empty fields; other values are preserved exactly."""
    cleaned_df = df.selectExpr(
        *[f"{nan_to_null(df, name)} AS {quoted(name)}" for name in df.columns]
    )
    cleaned_df.write.options(
        **_DIALECT, emptyValue="", lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read :func:`write_csv` output, preserving strings such as ``NA`` and failing on malformed rows."""
    reader = spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    return reader.csv(files.require(spark, path, "CSV folder"))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read external CSV files that share the same header.

    Missing-value tokens become null before type inference, so one ``NA`` does not widen a numeric column to
    string. Without a schema, each column gets the narrowest of bigint, double and string that holds all
    its values. With a schema, columns are selected by name and values that fail to cast become null.

    Files of any size are split across tasks, even with multiline fields. Empty lines are skipped and
    short records are padded with nulls. An unclosed quote, a record with too many fields or a mismatched
    header raises :class:`MalformedCsvError` with the error's location. To quarantine malformed lines and
    continue, load the files as extracts.
    """
    records_df = strip_trailing_cr(
        merge_multiline_records(read_lines(spark, [path], "CSV input"))
    ).filter("line_text != ''")
    headers = LookupTable.of(
        records_df.groupBy("file_name").agg(
            F.expr("min(struct(line_no, line_text)) AS header")
        )
    )
    columns = _resolve_common_header(headers.table, path)
    data_df = headers.attach(records_df, ["file_name"]).filter(
        "line_no > header.line_no"
    )
    parsed_df = data_df.select(
        "*", pushdown_barrier(F.expr(split_fields("line_text"))).alias("fields")
    )

    # Validate quoting: two stray quotes would merge all the fields and lines between them into one field.
    error_expr = f"""CASE WHEN contains(line_text, '"') AND NOT {matches("line_text", _VALID_QUOTING_PATTERN)}
                     THEN 'has a quote that is not closed within its field'
                     WHEN size(fields) > {len(columns)} THEN 'has more fields than the header' END"""
    tokens = ", ".join(text_literal(token) for token in ("", *missing_tokens))
    field_exprs = [
        f"IF(get(fields, {i}) IN ({tokens}), NULL, get(fields, {i}))"
        for i in range(len(columns))
    ]
    first_error, *type_indices = (
        parsed_df.selectExpr("*", f"{error_expr} AS fault")
        .selectExpr(
            "min(struct(file_name, line_no, fault)) FILTER (WHERE fault IS NOT NULL)",
            *map(_width, [] if schema else field_exprs),
        )
        .first()
    )
    if first_error:
        raise MalformedCsvError("{}: line {} {}".format(*first_error))

    inferred_types = {
        name: "DOUBLE" if i is None else _TYPE_WIDENING_ORDER[i]
        for name, i in zip(columns, type_indices)
    }
    types = (
        {f.name: f.dataType.simpleString() for f in schema}
        if schema
        else inferred_types
    )
    string_df = parsed_df.selectExpr(*field_exprs).toDF(*columns)
    return string_df.selectExpr(
        *[
            f"try_cast({quoted(c)} AS {dtype}) AS {quoted(c)}"
            for c, dtype in types.items()
        ]
    )


def _resolve_common_header(headers_df: DataFrame, path: str) -> list[str]:
    """Validate and return the column names shared by all files. Unnamed columns become ``_c<index>``."""
    header_fields = F.expr(split_fields("header.line_text"))
    distinct_headers = (
        headers_df.groupBy(header_fields.alias("names"))
        .agg(F.min("file_name").alias("file_name"))
        .take(2)
    )
    if not distinct_headers:
        raise MalformedCsvError(f"{path} has no header")
    if len(distinct_headers) > 1:
        raise MalformedCsvError(
            f"{distinct_headers[0].file_name} and {distinct_headers[1].file_name} have different headers"
        )
    columns = [
        name or f"_c{index}" for index, name in enumerate(distinct_headers[0].names)
    ]
    if len({name.lower() for name in columns}) < len(columns) or any(
        "\r" in name for name in columns
    ):
        raise MalformedCsvError(
            f"{distinct_headers[0].file_name}: the header repeats a name or does not end in a line feed"
        )
    return columns


def _width(text: str) -> str:
    """Build a SQL aggregate for the index in ``_TYPE_WIDENING_ORDER`` of the narrowest type that holds all values."""
    return f"""max(CASE WHEN {matches(text, _INTEGER_PATTERN)} AND try_cast({text} AS BIGINT) IS NOT NULL THEN 0
                        WHEN {matches(text, _FLOAT_PATTERN)} THEN 1
                        WHEN {text} IS NOT NULL THEN 2 END)"""
