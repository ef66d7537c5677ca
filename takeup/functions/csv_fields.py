"""SQL expressions for parsing a line of a CSV extract into fields."""

from __future__ import annotations

from takeup.functions.values import text_literal

# Tokens that upstream sources use for missing values.
EXTRACT_MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Match up to the next unquoted comma. Possessive quantifiers avoid backtracking on long fields.
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'


def count_occurrences(line: str, character: str) -> str:
    """Return SQL that counts the occurrences of an ASCII character in a line."""
    return f"(octet_length({line}) - octet_length(replace({line}, {text_literal(character)})))"


def has_open_quote(line: str) -> str:
    """Return SQL that checks whether a line has an odd number of double quotes."""
    return f"""(pmod({count_occurrences(line, '"')}, 2) = 1)"""


def split_fields(line: str) -> str:
    """Return SQL that splits a line into fields, stripping enclosing quotes and unescaping doubled quotes."""
    is_quoted = (
        """length(field) > 1 AND startswith(field, '"') AND endswith(field, '"')"""
    )
    unquoted = f"""IF({is_quoted}, replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    quote_aware_split = f"transform(regexp_extract_all(concat({line}, ','), r'{_FIELD_PATTERN}'), field -> {unquoted})"
    return f"""IF(contains({line}, '"') AND NOT {has_open_quote(line)}, {quote_aware_split}, split({line}, ','))"""


def field_value(field: str) -> str:
    """Return SQL for a field's value, converting missing-value tokens to null."""
    return f"IF({field} IN ({', '.join(map(text_literal, EXTRACT_MISSING_TOKENS))}), NULL, {field})"
