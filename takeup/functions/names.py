"""Helpers for resolving, quoting and truncating column names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType, StructField


class MissingColumnError(LookupError):
    """Raised when a DataFrame is missing a required column."""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names with spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def find_field(df: DataFrame, name: str) -> StructField | None:
    """Return the schema field with this name, or None. Matching is case-insensitive, as in Spark."""
    lower_name = name.lower()
    return next(
        (field for field in df.schema if field.name.lower() == lower_name), None
    )


def require_field(df: DataFrame, name: str) -> StructField:
    """Like :func:`find_field`, but raise :class:`MissingColumnError` if the column is missing."""
    field = find_field(df, name)
    if field is None:
        raise MissingColumnError(f"the table has no column {name!r}")
    return field


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that exist in the DataFrame, using the schema's casing."""
    return [field.name for name in names if (field := find_field(df, name))]


def columns_except(df: DataFrame, *excluded: str, of_type: type = object) -> list[str]:
    """Return the column names not in ``excluded``, in schema order and optionally filtered by type."""
    excluded_lower = {name.lower() for name in excluded}
    return [
        f.name
        for f in df.schema
        if f.name.lower() not in excluded_lower and isinstance(f.dataType, of_type)
    ]


def numeric_columns(df: DataFrame, *excluded: str) -> list[str]:
    """Return the numeric column names in schema order."""
    return columns_except(df, *excluded, of_type=NumericType)


def shared_numeric_columns(
    left_df: DataFrame, right_df: DataFrame, *excluded: str
) -> list[str]:
    """Return the columns that are numeric in both DataFrames, in the schema order of ``left_df``."""
    right_cols = {name.lower() for name in numeric_columns(right_df)}
    return [
        name
        for name in numeric_columns(left_df, *excluded)
        if name.lower() in right_cols
    ]


def text_columns(df: DataFrame, *excluded: str) -> list[str]:
    """Return the string column names in schema order."""
    return columns_except(df, *excluded, of_type=StringType)


def shorten_names(target_names: Mapping[str, str], max_length: int) -> dict[str, str]:
    """Truncate each source column's target name to ``max_length``. Raise ``ValueError`` on a name collision."""
    truncated = {source: name[:max_length] for source, name in target_names.items()}
    source_by_name: dict[str, str] = {}
    for source, name in truncated.items():
        first_source = source_by_name.setdefault(name.lower(), source)
        if first_source != source:
            raise ValueError(
                f"columns {first_source!r} and {source!r} would both be named {name!r}"
            )
    return truncated
