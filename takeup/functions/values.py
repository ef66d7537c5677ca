"""Expressions for missing-value handling, numeric parsing and literals.

Most of these return SQL strings. They are applied to every column of tables with hundreds of columns, and
parsing one expression takes far fewer JVM calls than building the equivalent tree of ``Column`` objects.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from takeup.functions.names import find_field, quoted, require_field

# An optional sign, digits and an optional fractional part. Leading and trailing spaces are allowed.
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
# Like DECIMAL_PATTERN, but the fractional part must be all zeros.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+(?:\.0+)? *\z"


def matches(expr: str, pattern: str) -> str:
    """Return SQL that tests a string against a regular expression."""
    return f"({expr} RLIKE r'{pattern}')"


def parse_double(expr: str) -> str:
    """Return SQL that parses a plain decimal string as a double. Other values (``12,500``, ``NaN``) become null."""
    return f"IF({matches(expr, DECIMAL_PATTERN)}, try_cast({expr} AS DOUBLE), NULL)"


def parse_long(expr: str) -> str:
    """Return SQL that losslessly parses a string as a bigint. ``41.0`` is 41; fractions and overflows become null."""
    return f"IF({matches(expr, INTEGER_PATTERN)}, try_cast(substring_index({expr}, '.', 1) AS BIGINT), NULL)"


def nan_to_null(df: DataFrame, name: str) -> str:
    """Return SQL that replaces NaN with null, preserving the column's type."""
    if isinstance(require_field(df, name).dataType, (DoubleType, FloatType)):
        return f"nanvl({quoted(name)}, NULL)"
    return quoted(name)


def as_double(df: DataFrame, name: str, if_absent: str | None = None) -> str:
    """Return SQL that casts a column to double, parsing strings and replacing NaN with null.

    If the column is missing, use the SQL value ``if_absent`` when given, otherwise raise ``MissingColumnError``.
    """
    if if_absent is not None and find_field(df, name) is None:
        return f"CAST({if_absent} AS DOUBLE)"
    if isinstance(require_field(df, name).dataType, StringType):
        return parse_double(quoted(name))
    return f"CAST({nan_to_null(df, name)} AS DOUBLE)"


def log_amount(amount: str) -> str:
    """Return SQL for ln(1 + amount), treating a null or negative amount as 0."""
    return f"log1p(greatest(0D, {amount}))"


def double_literal(value: float | None) -> str:
    """Return SQL for a double constant, without loss of precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def text_literal(value: str) -> str:
    """Return a SQL string literal, escaping quotes, backslashes and variable substitution markers."""
    return "'" + re.sub(r"(['\\{])", r"\\\1", value) + "'"


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal of any length, sent to the JVM as a single JSON string."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def pushdown_barrier(expr: Column) -> Column:
    """Wrap a ``select`` expression in a generator to block predicate pushdown, without changing its value.

    Downstream filters then read the computed column. Without the generator, predicate pushdown would
    inline the whole expression at every reference to it.
    """
    return F.explode(F.array(expr))
