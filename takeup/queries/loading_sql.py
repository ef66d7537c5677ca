"""DuckDB reference SQL for the loading queries."""

from __future__ import annotations

from takeup.queries.shared_sql import (
    FEED_COLUMNS,
    OOT_COLUMNS,
    TRAIN_COLUMNS,
    TRAIN_TEXT_COLUMNS,
    as_text,
    parse_double,
    unpivot_sql,
)
from takeup.sources.extracts import CUSTOMER_EXTRACT

_MISSING_TOKENS = "('', 'NA', 'N/A', 'NaN', 'NULL', 'null')"


def _field_sql(name: str) -> str:
    field = f"fields[list_position([lower(name) FOR name IN header], '{name}')]"
    return f"CASE WHEN {field} NOT IN {_MISSING_TOKENS} THEN {field} END"


def typed_field_sql(name: str) -> str:
    """Return SQL that casts a parsed field to its declared type."""
    integer_sql = rf"regexp_extract({name}, '^ *([+-]?[0-9]+)(\.0+)? *$', 1)"
    return {
        "bigint": f"try_cast({integer_sql} AS BIGINT)",
        "double": parse_double(name),
        "string": name,
    }[CUSTOMER_EXTRACT[name]]


WITH_PARSED_LINES = f"""
    WITH split AS (
        SELECT *, mod(length(line_text) - length(replace(line_text, '"', '')), 2) = 1 AS has_open_quote,
               [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1)] AS fields
        FROM extract_lines WHERE line_text <> ''),
    headers AS (
        SELECT file_name, min(line_no) AS header_no, arg_min(fields, line_no) AS header FROM split GROUP BY file_name),
    lines AS (
        SELECT *, has_open_quote OR len(fields) > len(header) AS is_rejected,
               {", ".join(f"{_field_sql(name)} AS {name}" for name in CUSTOMER_EXTRACT)}
        FROM split JOIN headers USING (file_name) WHERE line_no > header_no)"""

FAULTY_LINES = f"""{WITH_PARSED_LINES}
    SELECT file_name, line_no,
           CASE WHEN has_open_quote THEN 'open_quote'
                WHEN len(fields) > len(header) THEN 'too_many_fields'
                WHEN len(fields) < len(header) THEN 'too_few_fields'
                WHEN {" OR ".join(f"({name} IS NOT NULL AND {typed_field_sql(name)} IS NULL)" for name in CUSTOMER_EXTRACT)}
                THEN 'bad_number' END AS reason,
           is_rejected, line_text
    FROM lines WHERE reason IS NOT NULL"""

EXTRACT_SCHEMAS = f"""{WITH_PARSED_LINES},
    names AS (
        SELECT file_name, generate_subscripts(header, 1) AS column_no, unnest(header) AS column_name FROM headers),
    cells AS (
        SELECT names.*, line_no, CASE WHEN fields[column_no] NOT IN {_MISSING_TOKENS} THEN fields[column_no] END AS value
        FROM names LEFT JOIN (FROM lines WHERE NOT is_rejected) USING (file_name))
    SELECT file_name, column_no::INT AS column_no, column_name,
           CASE WHEN bool_and(regexp_full_match(value, ' *[+-]?[0-9]{{1,18}} *')) THEN 'bigint'
                WHEN count({parse_double("value")}) = count(value) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(value) AS n_values, count(line_no) - count(value) AS n_missing
    FROM cells GROUP BY ALL"""


def _csv_round_trip_sql(name: str) -> str:
    return (
        f"nullif({name}, '')"
        if name in TRAIN_TEXT_COLUMNS
        else f"CASE WHEN NOT isnan({name}) THEN {name} END"
    )


TRAIN_AFTER_CSV = f"SELECT {', '.join(f'{_csv_round_trip_sql(name)} AS {name}' for name in TRAIN_COLUMNS)} FROM offers_train"


def _column_profile_sql(table: str, columns: list[str]) -> str:
    return f"""(
        SELECT column_name, column_type, count(*) FILTER (column_no IS NOT NULL AND value IS NULL) AS n_missing
        FROM (DESCRIBE {table})
        LEFT JOIN {unpivot_sql(table, {name: as_text(name) for name in columns})} USING (column_name)
        GROUP BY ALL)"""


SCHEMA_CHANGES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name,
               CASE WHEN batch.column_type IS NULL THEN 'absent'
                    WHEN train.column_type IS NULL THEN 'extra'
                    WHEN train.column_type <> batch.column_type THEN 'type_changed'
                    ELSE 'same' END AS status,
               train.n_missing AS train_missing, batch.n_missing AS batch_missing
        FROM {_column_profile_sql("offers_train", TRAIN_COLUMNS)} train
        FULL JOIN {_column_profile_sql(table, columns)} batch USING (column_name)"""
    for table, columns in (("offers_oot", OOT_COLUMNS), ("offers_feed", FEED_COLUMNS))
)
