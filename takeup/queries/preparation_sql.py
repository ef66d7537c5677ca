"""DuckDB reference SQL for the preparation queries."""

from __future__ import annotations

from takeup.queries.shared_sql import (
    OOT_COLUMNS,
    SHARED_NUMERIC_COLUMNS,
    TRAIN_COLUMNS,
    TRAIN_TEXT_COLUMNS,
    WIDE_FEATURES,
    correlations,
    as_double,
    parse_double,
    unpivot_sql,
    unpivot_numeric_sql,
    with_derived_columns,
)

_BANDS = ["salary_band_flag", "vintage_bucket"]
_DERIVED = ["debt_to_income_ratio", "no_salary_flag", *_BANDS]
_CANDIDATE_COLUMNS = TRAIN_COLUMNS[1:-1] + _DERIVED
_TEXT_COLUMNS = TRAIN_TEXT_COLUMNS + _BANDS


def _log_transform_sql(amount: str) -> str:
    return f"ln(1 + greatest(coalesce({amount}, 0), 0))"


DERIVED_COLUMNS = f"SELECT dummy_id, {', '.join(_DERIVED)} FROM {with_derived_columns('offers_train')}"

NUMERIC_TEXT = f"""
    SELECT column_name, count(value) AS n_values, count({parse_double("value")}) AS n_numeric,
           2 * n_numeric > n_values AS is_converted, IF(is_converted, n_values - n_numeric, 0) AS n_lost,
           CASE WHEN is_converted THEN avg({parse_double("value")}) END AS mean_value
    FROM {unpivot_sql("offers_train", {name: name for name in TRAIN_TEXT_COLUMNS})} GROUP BY column_name"""

LOG_TRANSFORMED_AMOUNTS = f"""
    SELECT dummy_id,
           {_log_transform_sql(as_double("final_salary"))} AS log_final_salary,
           {_log_transform_sql(as_double("total_emi_amt"))} AS log_total_emi_amt,
           {_log_transform_sql(as_double("offer_amt"))} AS log_offer_amt,
           {_log_transform_sql(as_double("sanctioned_credit_limit_on_active_cards"))} AS log_sanctioned_credit_limit_on,
           {_log_transform_sql(as_double("avg_balance_amt"))} AS log_avg_balance_amt,
           {_log_transform_sql(as_double("investment_value"))} AS log_investment_value
    FROM offers_train"""


def _as_number(name: str) -> str:
    return parse_double(name) if name in _TEXT_COLUMNS else as_double(name)


def _unpivot_candidate_columns(table: str, columns: list[str]) -> str:
    """Return SQL that unpivots the candidate columns, with a numeric and a string field for each value."""

    def build_value_expr(name: str) -> str:
        if name not in columns + _DERIVED:
            return "{'as_number': 0::DOUBLE, 'as_text': '0'}"
        return f"{{'as_number': {_as_number(name)}, 'as_text': {name if name in _TEXT_COLUMNS else 'NULL::VARCHAR'}}}"

    unpivoted = unpivot_sql(
        with_derived_columns(table),
        {name: build_value_expr(name) for name in _CANDIDATE_COLUMNS},
        "dummy_id",
    )
    return f"(SELECT dummy_id, column_no, column_name AS source_column, value.* FROM {unpivoted})"


_DECISIONS = f"""
    WITH facts AS (
        SELECT column_no, source_column,
               source_column NOT IN {tuple(_TEXT_COLUMNS)} OR 2 * count(as_number) > count(as_text) AS is_numeric,
               IF(is_numeric, count(DISTINCT as_number), count(DISTINCT as_text)) AS n_distinct,
               2 * IF(is_numeric, count(as_number), count(as_text)) < count(*) AS is_sparse
        FROM {_unpivot_candidate_columns("offers_train", TRAIN_COLUMNS)}
        WHERE source_column <> 'vintage'
           OR (SELECT coalesce({as_double("corr(vintage, vintage_days)")}, 0) <= 0.9 FROM offers_train)
        GROUP BY column_no, source_column),
    followers AS (
        SELECT col_b FROM {correlations(with_derived_columns("offers_train"), {name: _as_number(name) for name in _CANDIDATE_COLUMNS})}
        WHERE abs(correlation) > 0.95 AND col_a IN (SELECT source_column FROM facts WHERE is_numeric)),
    flags AS (
        SELECT *, n_distinct <= 1 AS is_constant, is_numeric AND source_column IN (FROM followers) AS is_correlated
        FROM facts),
    verdicts AS (
        SELECT *, NOT (is_constant OR is_sparse OR is_correlated) AS is_kept,
               is_kept AND is_numeric AND n_distinct > 5
                   AND regexp_matches(lower(left(source_column, 30)), 'amt|salary|invest|emi|credit') AS is_logged
        FROM flags),
    decisions AS MATERIALIZED (
        SELECT *, CASE WHEN is_kept THEN left(IF(is_logged, 'log_', '') || source_column, 30) END AS final_name,
               CASE WHEN is_kept THEN row_number() OVER (PARTITION BY is_kept ORDER BY is_logged, column_no)::INT END
                   AS final_position
        FROM verdicts)"""

PREPARATION_DECISIONS = f"""{_DECISIONS}
    SELECT source_column, is_constant, is_sparse, is_correlated, is_logged, final_name, final_position FROM decisions"""


def _prepared_features_sql(table: str, columns: list[str]) -> str:
    return f"""(
        SELECT dummy_id, final_name AS column_name, final_position,
               CASE WHEN is_logged THEN {_log_transform_sql("as_number")} WHEN is_numeric THEN as_number END AS num_value,
               CASE WHEN NOT is_numeric THEN as_text END AS text_value
        FROM {_unpivot_candidate_columns(table, columns)} JOIN decisions USING (source_column) WHERE is_kept)"""


PREPARED_OOT = f"{_DECISIONS} SELECT * EXCLUDE (final_position) FROM {_prepared_features_sql('offers_oot', OOT_COLUMNS)}"

PREPARED_DATASETS = _DECISIONS + " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, column_name, final_position::INT AS column_no, count(*) AS n_rows,
           count(*) - count(num_value) - count(nullif(text_value, '')) AS n_missing,
           min(num_value) AS min_value, max(num_value) AS max_value, avg(num_value) AS mean_value
    FROM (FROM {_prepared_features_sql(f"offers_{dataset}", columns)}
          UNION ALL
          SELECT dummy_id, 'response', (SELECT count(final_name) + 1 FROM decisions), response, NULL
          FROM offers_{dataset})
    GROUP BY ALL"""
    for dataset, columns in (("train", TRAIN_COLUMNS), ("oot", OOT_COLUMNS))
)

RUN_SHAPES = f"""{_DECISIONS},
    features AS (FROM decisions WHERE is_kept AND source_column NOT IN {tuple(_BANDS)})
    SELECT dataset, n_rows, (SELECT count(*) FROM features)::INT AS n_features,
           (SELECT count(*) FROM features WHERE is_numeric)::INT AS n_numeric,
           (SELECT count(*) FROM features WHERE NOT is_numeric)::INT AS n_text
    FROM (SELECT 'Train' AS dataset, count(*) - (count(*) + 4) // 5 AS n_rows FROM offers_train WHERE response IN (0, 1)
          UNION ALL SELECT 'Validation', (count(*) + 4) // 5 FROM offers_train WHERE response IN (0, 1)
          UNION ALL SELECT 'OOT', count(*) FROM offers_oot WHERE response IN (0, 1))"""

WIDE_SELECTION = f"""
    SELECT column_name, is_constant, is_sparse, correlated_with,
           NOT is_constant AND NOT is_sparse AND correlated_with IS NULL AS is_kept
    FROM (SELECT column_name, count(DISTINCT value) <= 1 AS is_constant, 2 * count(value) < count(*) AS is_sparse
          FROM {unpivot_numeric_sql("offers_wide", WIDE_FEATURES)} GROUP BY column_name)
    LEFT JOIN (SELECT col_b AS column_name, arg_min(col_a, no_a) AS correlated_with
               FROM {correlations("offers_wide", {name: as_double(name) for name in WIDE_FEATURES})}
               WHERE abs(correlation) > 0.95 GROUP BY col_b) USING (column_name)"""

CLASS_WEIGHTS = """
    WITH classes AS (
        SELECT response, count(*) AS n_rows, sum(count(*)) OVER () AS n, (n + 4) // 5 AS places
        FROM offers_train WHERE response IN (0, 1) GROUP BY response),
    quotas AS (
        SELECT *, places * n_rows // n
                  + (row_number() OVER (ORDER BY mod(places * n_rows, n) DESC, response)
                     <= places - sum(places * n_rows // n) OVER ())::INT AS held_out
        FROM classes)
    SELECT response, n_rows, (n_rows - held_out)::BIGINT AS n_train, held_out::BIGINT AS n_validation,
           (n - places) / nullif(n_train * count(*) FILTER (n_rows > held_out) OVER (), 0) AS weight
    FROM quotas"""


def _train_aggregate_sql(aggregate: str, name: str) -> str:
    return f"(SELECT {aggregate}({as_double(name)}) FROM offers_train)"


def _impute_median_sql(name: str) -> str:
    return f"coalesce({as_double(name)}, {_train_aggregate_sql('median', name)}, 0) AS {name}"


def _standardize_sql(name: str) -> str:
    divisor = f"coalesce(nullif({_train_aggregate_sql('stddev_pop', name)}, 0), 1)"
    return f"({as_double(name)} - {_train_aggregate_sql('avg', name)}) / {divisor} AS {name}"


def _category_code_sql(name: str) -> str:
    return f"""coalesce(
        (SELECT code FROM (SELECT {name} AS value, row_number() OVER (ORDER BY count(*) DESC, {name}) - 1 AS code
                           FROM offers_train WHERE {name} IS NOT NULL GROUP BY {name})
         WHERE value = offers_oot.{name}),
        (SELECT count(DISTINCT {name}) FROM offers_train))::INT AS {name}_index"""


MEDIAN_IMPUTED_OOT = f"SELECT dummy_id, {', '.join(map(_impute_median_sql, SHARED_NUMERIC_COLUMNS))} FROM offers_oot"

STANDARDIZED_OOT = f"SELECT dummy_id, {', '.join(map(_standardize_sql, SHARED_NUMERIC_COLUMNS))} FROM offers_oot"

CATEGORY_CODES = f"""
    SELECT dummy_id, {", ".join(map(_category_code_sql, ("branch_code", "occupation", "channel", "city_tier")))} FROM offers_oot"""
