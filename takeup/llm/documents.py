"""Column expressions and DataFrame helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takeup.functions.names import quoted
from takeup.operators.joins import LookupTable

WHITE_SPACE = " \t\n\v\f\r"

# Sentinel that makes documents with a null ID sort last.
MAX_DOC_ID = 2**63 - 1


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_key() -> Column:
    """Return a composite key that identifies and orders documents even when IDs are null or duplicated."""
    return F.struct(
        F.coalesce(doc_id(), F.lit(MAX_DOC_ID)).alias("id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Literal replacements are twice as fast as a regex."""
    for char in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def has_word(text: Column) -> Column:
    """Return whether the text contains any character other than ASCII whitespace."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the optimiser moves or inlines the expression."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra columns, with at least one partition per core."""
    texts_df = docs.select(
        doc_id().alias("doc_id"), text_or_empty().alias("text"), *extra_cols
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        texts_df
        if texts_df.rdd.getNumPartitions() >= parallelism
        else texts_df.repartition(parallelism)
    )


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with intermediate columns."""
    return F.struct(*map(quoted, docs.columns)).alias("row")


def join_doc_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and left join ``results_df`` on ``key``."""
    return LookupTable.of(results_df).attach(
        docs.select(row_struct(docs), doc_key().alias("key")), ["key"], "left"
    )
