"""DuckDB SQL equivalents of the profiling queries."""

from __future__ import annotations

from takeup.queries.shared_sql import (
    ELIGIBILITY_PREDICATE,
    SHARED_NUMERIC_COLUMNS,
    TRAIN_COLUMNS,
    TRAIN_NUMERIC_COLUMNS,
    WIDE_FEATURES,
    as_text,
    correlations,
    round_half_up,
    measures,
    as_double,
    unpivot_sql,
    unpivot_numeric_sql,
    with_deciles,
    with_derived_columns,
)

_TOTAL_ROW_COUNT = "(SELECT count(*) FROM offers_train)"
_PCT = round_half_up("100 * count(*)", _TOTAL_ROW_COUNT, 2)
_RESPONSE_RATE = round_half_up("sum(response)", "count(response)", 6)
_HIGH_FOIR = f"{as_double('foir')} > 70"


def _diagnostic_check_sql(
    name: str,
    metrics: dict[str, str],
    source: str = "offers_train",
    item: str | None = None,
) -> str:
    return f"""
        SELECT '{name}' AS check_name, item, unnest({list(metrics)}) AS measure, unnest(figures) AS value
        FROM (SELECT {f"coalesce({item}::VARCHAR, 'null')" if item else "'all'"} AS item,
                     [{", ".join(f"({expr})::DOUBLE" for expr in metrics.values())}] AS figures
              FROM {source} {f"GROUP BY {item}" if item else ""})"""


DIAGNOSTICS = " UNION ALL ".join(
    [
        _diagnostic_check_sql(
            "target", {"cnt": "count(*)", "pct": _PCT}, item="response"
        ),
        _diagnostic_check_sql(
            "filter",
            {"rows_kept": "count(*)", "pct_kept": _PCT},
            f"offers_train WHERE {ELIGIBILITY_PREDICATE}",
        ),
        _diagnostic_check_sql("missing", {"total_rows": "count(*)"}),
        _diagnostic_check_sql(
            "missing",
            {"miss": "count(*) - count(value)"},
            unpivot_sql(
                "offers_train", {name: as_text(name) for name in TRAIN_COLUMNS[1:-1]}
            ),
            "column_name",
        ),
        _diagnostic_check_sql(
            "vintage",
            {
                "min_v": "min(vintage)",
                "max_v": "max(vintage)",
                "min_d": "min(vintage_days)",
                "max_d": "max(vintage_days)",
            },
        ),
        _diagnostic_check_sql(
            "summary",
            {
                "avg_offer": f"round(avg({as_double('offer_amt')}), 2)",
                "avg_irr": f"round(avg({as_double('final_irr')}), 4)",
                "avg_foir": f"round(avg({as_double('foir')}), 4)",
                "avg_salary": f"round(avg({as_double('final_salary')}), 2)",
            },
        ),
        _diagnostic_check_sql(
            "segment",
            {"cnt": "count(*)", "pct": _PCT, "response_rate": _RESPONSE_RATE},
            item="ntb_tag",
        ),
        _diagnostic_check_sql(
            "high_foir",
            {"cnt": "count(*)", "response_rate": _RESPONSE_RATE},
            f"offers_train WHERE {_HIGH_FOIR}",
        ),
    ]
)

ELIGIBLE_CUSTOMERS = f"""
    SELECT dummy_id, branch_code, age, offer_amt, final_irr, response FROM offers_train WHERE {ELIGIBILITY_PREDICATE}"""

MISSING_VALUES = f"""
    SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
           100 * n_missing / n_rows AS missing_pct, 2 * n_missing > n_rows AS is_sparse
    FROM {unpivot_numeric_sql("offers_wide", WIDE_FEATURES)} GROUP BY column_name"""

NUMERIC_SUMMARY = f"""
    SELECT column_name, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
           avg(value) AS mean_value, stddev_pop(value) AS std_value
    FROM {unpivot_numeric_sql("offers_train", [*TRAIN_NUMERIC_COLUMNS, "response"])} GROUP BY column_name"""

DISTINCT_COUNTS = f"""
    SELECT column_name, count(DISTINCT value) AS n_distinct, n_distinct <= 1 AS is_constant
    FROM {unpivot_sql("offers_train", {name: as_text(name) for name in TRAIN_COLUMNS})} GROUP BY column_name"""

_SEGMENTS = {
    name: f"{name}::VARCHAR"
    for name in ("ntb_tag", "occupation", "channel", "city_tier", "branch_code")
}

SEGMENT_PROFILE = f"""
    SELECT column_name AS segment_column, value AS segment_value, count(*) AS cnt, {_PCT} AS pct,
           {_RESPONSE_RATE} AS response_rate
    FROM {unpivot_sql("offers_train", _SEGMENTS, "response")} GROUP BY column_name, value"""

BAND_RESPONSE_GRID = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, salary_band_flag, vintage_bucket, count(*) AS cnt,
               100 * count(*) / sum(count(*)) OVER () AS pct, avg(response) AS response_rate,
               count(*) FILTER ({_HIGH_FOIR}) AS high_foir_cnt,
               avg(response) FILTER ({_HIGH_FOIR}) AS response_rate_high_foir
        FROM {with_derived_columns(f"offers_{dataset}")} GROUP BY salary_band_flag, vintage_bucket"""
    for dataset in ("train", "oot")
)

TENURE_CORRELATION = f"""
    SELECT count(*) AS n_pairs, {as_double("corr(vintage, vintage_days)")} AS correlation,
           coalesce(correlation > 0.9, false) AS drop_vintage
    FROM offers_train WHERE vintage + vintage_days IS NOT NULL"""

TRAIN_CORRELATIONS = f"""
    SELECT col_a, col_b, n_pairs, abs(correlation) AS abs_corr
    FROM {correlations("offers_train", {name: as_double(name) for name in TRAIN_NUMERIC_COLUMNS})}"""

WIDE_CORRELATIONS = f"""
    SELECT col_a, col_b, n_pairs, abs(correlation) AS abs_corr
    FROM {correlations("offers_wide", {name: as_double(name) for name in WIDE_FEATURES})}"""

DRIFT = f"""
    WITH train AS (
        SELECT column_name, 100 * avg((value IS NULL)::INT) AS train_missing_pct, avg(value) AS train_mean,
               stddev_pop(value) AS deviation, min(value) AS lowest, max(value) AS highest
        FROM {unpivot_numeric_sql("offers_train", [*SHARED_NUMERIC_COLUMNS, "response"])} GROUP BY column_name)
    SELECT column_name, train_missing_pct, 100 * avg((value IS NULL)::INT) AS oot_missing_pct,
           train_mean, avg(value) AS oot_mean, (avg(value) - train_mean) / nullif(deviation, 0) AS mean_shift,
           count(*) FILTER (value NOT BETWEEN lowest AND highest) AS n_outside
    FROM {unpivot_numeric_sql("offers_oot", [*SHARED_NUMERIC_COLUMNS, "response"])} JOIN train USING (column_name)
    GROUP BY column_name, train_missing_pct, train_mean, deviation"""

_FEATURES_AS_SCORES = f"""(
    SELECT dummy_id, response, column_name, value AS score
    FROM {unpivot_numeric_sql("offers_train", TRAIN_NUMERIC_COLUMNS, "dummy_id, response")}
    WHERE response IN (0, 1) AND value IS NOT NULL)"""

FEATURE_SEPARATION = f"""
    SELECT column_name, coalesce(n_rows, 0) AS n_rows, auc, ks
    FROM (SELECT unnest({TRAIN_NUMERIC_COLUMNS}) AS column_name)
    LEFT JOIN {measures(_FEATURES_AS_SCORES, "column_name")} USING (column_name)"""

FEATURE_DECILES = f"""
    SELECT column_name, decile, count(*) AS cnt, min(score) AS min_value, max(score) AS max_value,
           sum(response)::BIGINT AS responders, avg(response) AS response_rate
    FROM {with_deciles(_FEATURES_AS_SCORES, "column_name")} GROUP BY ALL"""
