"""DuckDB SQL equivalents of the scoring queries."""

from __future__ import annotations

from takeup.queries.shared_sql import (
    ELIGIBILITY_PREDICATE,
    FEED_COLUMNS,
    OOT_COLUMNS,
    ROUNDED_METRICS,
    TRAIN_TEXT_COLUMNS,
    measures,
    as_double,
    parse_double,
    with_derived_columns,
)


def model_terms_sql(
    table: str, columns: list[str], text_columns: list[str], passthrough_columns: str
) -> str:
    """Build a subquery with one row per input row and model term, with the term's ``value`` before imputation."""
    source_columns = [
        name
        for name in columns
        if name not in ("batch_date", "extracted_at", "response")
    ]
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {parse_double(name) if name in text_columns else as_double(name)}"
        for name in [*source_columns, "debt_to_income_ratio", "no_salary_flag"]
    )
    return f"""(
        SELECT row_no, {passthrough_columns}, term.*, CASE term.source_column WHEN 'intercept' THEN 1 {when_clauses} ELSE 0 END AS x,
               IF(term.take_log, ln(1 + greatest(coalesce(x, 0), 0)), x) AS value
        FROM (SELECT *, unnest((SELECT list(saved_model) FROM saved_model)) AS term
              FROM (SELECT *, coalesce({ELIGIBILITY_PREDICATE}, false) AS is_eligible, row_number() OVER () AS row_no
                    FROM {with_derived_columns(table)})))"""


def predictions_sql(terms_sql: str, passthrough_columns: str) -> str:
    """Build a subquery that aggregates :func:`model_terms_sql` output into a probability and class per input row."""
    return f"""(
        SELECT {passthrough_columns},
               1 / (1 + exp(-sum(weight * coalesce(value, fill_value) ORDER BY feature_no))) AS predicted_proba,
               (predicted_proba >= 0.5)::INT AS predicted_class
        FROM {terms_sql} GROUP BY row_no, {passthrough_columns})"""


_FEED_KEYS = "dummy_id, batch_date, extracted_at, branch_code, is_eligible"
_FEED_TERMS = model_terms_sql(
    "offers_feed", FEED_COLUMNS, [*TRAIN_TEXT_COLUMNS, "bureau_score"], _FEED_KEYS
)
_OOT_KEYS = "dummy_id, response"
_SCORED_OOT = predictions_sql(
    model_terms_sql("offers_oot", OOT_COLUMNS, TRAIN_TEXT_COLUMNS, _OOT_KEYS), _OOT_KEYS
)

SCORED_FEED = predictions_sql(_FEED_TERMS, _FEED_KEYS)

_CURRENT_ROWS = f"""(
    FROM {SCORED_FEED}
    QUALIFY row_number() OVER (
        PARTITION BY dummy_id
        ORDER BY extracted_at DESC NULLS LAST, batch_date DESC, predicted_proba DESC, is_eligible DESC) = 1)"""

ALIGNED_FEED = f"""
    SELECT dummy_id, batch_date, feature_no, feature_name, value
    FROM {_FEED_TERMS} WHERE source_column <> 'intercept'"""

FEED_SCORES = (
    f"SELECT dummy_id, batch_date, predicted_proba, predicted_class FROM {SCORED_FEED}"
)

SCORE_REASONS = f"""
    WITH contributions AS (
        SELECT *, coalesce(value, fill_value) AS filled,
               weight * (filled - avg(filled) OVER (PARTITION BY feature_no)) AS contribution,
               1 / (1 + exp(-sum(weight * filled) OVER (PARTITION BY row_no))) AS predicted_proba
        FROM {_FEED_TERMS})
    SELECT dummy_id, batch_date, predicted_proba,
           row_number() OVER (PARTITION BY row_no ORDER BY contribution DESC, feature_no)::INT AS reason_no,
           feature_name, contribution
    FROM contributions WHERE contribution > 1e-9 QUALIFY reason_no <= 3"""

_LABELLED_OOT = f"(SELECT *, 1 AS batch, predicted_proba AS score FROM {_SCORED_OOT} WHERE response IN (0, 1))"

OOT_BATCH_METRICS = f"""
    SELECT (SELECT count(*) FROM offers_oot) AS n_scored, n_rows, tp, fp, fn, tn, {ROUNDED_METRICS}
    FROM {measures(_LABELLED_OOT, "batch")}"""

DELIVERY_TOTALS = f"""
    SELECT batch_date, count(*) AS n_rows, count(DISTINCT dummy_id) AS n_customers,
           sum(predicted_class)::BIGINT AS n_predicted, avg(predicted_proba) AS avg_proba
    FROM {SCORED_FEED} GROUP BY batch_date"""

CURRENT_SCORES = f"SELECT dummy_id, batch_date, extracted_at, predicted_proba, predicted_class FROM {_CURRENT_ROWS}"

CURRENT_SCORES_WITH_RESPONSES = f"""
    SELECT dummy_id, predicted_proba, predicted_class, response, reported_at
    FROM {_CURRENT_ROWS}
    LEFT JOIN (FROM offer_outcomes WHERE response IN (0, 1)
               QUALIFY row_number() OVER (
                   PARTITION BY dummy_id ORDER BY reported_at DESC NULLS LAST, response DESC) = 1)
    USING (dummy_id)"""

TARGET_LIST = f"""
    SELECT dummy_id, row_number() OVER (ORDER BY predicted_proba DESC, dummy_id) AS rank_no, predicted_proba
    FROM {_CURRENT_ROWS} WHERE is_eligible QUALIFY rank_no <= count(*) OVER () // 10"""
