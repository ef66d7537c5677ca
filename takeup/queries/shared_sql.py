"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

TRAIN_TEXT_COLUMNS = """
    branch_code occupation channel city_tier dependants declared_rent_amt product_code agent_note
""".split()

TRAIN_COLUMNS = """
    dummy_id branch_code age ntb_tag occupation channel city_tier dependants vintage vintage_days final_salary
    total_emi_amt foir offer_amt final_irr offer_tenor_months processing_fee_amt bureau_score enquiries_6m
    live_loan_count max_days_past_due months_since_last_personal_loan_closure credit_card_count
    sanctioned_credit_limit_on_active_cards card_utilisation_pct card_headroom_pct avg_balance_amt
    investment_value declared_rent_amt home_loan_amt property_value txn_count_3m txn_count_6m txn_count_12m
    remittance_count_12m app_logins_30d premium_segment consent_flag product_code legacy_risk_grade agent_note
    response
""".split()

TRAIN_NUMERIC_COLUMNS = [
    name for name in TRAIN_COLUMNS[1:-1] if name not in TRAIN_TEXT_COLUMNS
]
OOT_COLUMNS = [name for name in TRAIN_COLUMNS if name != "remittance_count_12m"] + [
    "wallet_user_flag"
]
SHARED_NUMERIC_COLUMNS = [name for name in TRAIN_NUMERIC_COLUMNS if name in OOT_COLUMNS]
FEED_COLUMNS = [
    *[
        name
        for name in OOT_COLUMNS
        if name not in ("response", "investment_value", "legacy_risk_grade")
    ],
    "batch_date",
    "extracted_at",
]

_WIDE_MEASURES = """
    balance_amt salary_credit_amt card_spend_amt emi_paid_amt invest_amt utilisation_pct txn_count login_count
    bounce_count days_past_due lien_flag statement_ymd
""".split()
WIDE_FEATURES = [
    f"{measure}_m{month:02d}" for measure in _WIDE_MEASURES for month in range(1, 13)
]

ELIGIBILITY_PREDICATE = """
    age BETWEEN 18 AND 80 AND offer_amt > 0 AND final_irr BETWEEN 0 AND 50
    AND NOT isnan(offer_amt) AND NOT isnan(final_irr)"""


def as_double(column: str) -> str:
    """Cast a numeric column to double, converting NaN to null."""
    return f"(CASE WHEN NOT isnan({column}::DOUBLE) THEN {column}::DOUBLE END)"


def parse_double(column: str) -> str:
    """Parse a string column as double. Values that are not plain decimal numbers become null."""
    return rf"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN try_cast({column} AS DOUBLE) END"


def round_half_up(numerator: str, denominator: str, decimals: int) -> str:
    """Round a ratio of non-negative integers half up, using exact integer arithmetic."""
    scale = 10**decimals
    divisor = f"nullif(2 * ({denominator}), 0)"
    return f"((2 * {scale} * ({numerator})::HUGEINT + ({denominator})) // {divisor})::DOUBLE / {scale}"


def round_half_even(numerator: str, denominator: str, decimals: int) -> str:
    """Round a ratio of non-negative integers half to even, using exact integer arithmetic."""
    scale = 10**decimals
    divisor = f"nullif(2 * ({denominator})::HUGEINT, 0)"
    dividend = f"(2 * {scale} * ({numerator})::HUGEINT + ({denominator}))"
    return f"({dividend} // {divisor} - (mod({dividend}, 2 * {divisor}) = {divisor})::INT)::DOUBLE / {scale}"


def unpivot_sql(
    table: str, exprs: dict[str, str], passthrough_columns: str = ""
) -> str:
    """Unpivot named expressions into rows of ``passthrough_columns``, ``column_no``, ``column_name`` and ``value``."""
    return f"""(
        SELECT {passthrough_columns and passthrough_columns + ","} unnest(range(1, {len(exprs) + 1})) AS column_no,
               unnest({list(exprs)}) AS column_name, unnest([{", ".join(exprs.values())}]) AS value
        FROM {table})"""


def unpivot_numeric_sql(
    table: str, columns: list[str], passthrough_columns: str = ""
) -> str:
    """Unpivot numeric columns as doubles with :func:`unpivot_sql`."""
    return unpivot_sql(
        table, {name: as_double(name) for name in columns}, passthrough_columns
    )


def as_text(column: str) -> str:
    """Cast a column of any type to a canonical string so that equal values match, converting NaN to null."""
    normalized_double = f"({as_double(f'try_cast({column}::VARCHAR AS DOUBLE)')} + 0.0::DOUBLE)::VARCHAR"
    return f"CASE WHEN typeof({column}) = 'DOUBLE' THEN {normalized_double} ELSE {column}::VARCHAR END"


def correlations(table: str, exprs: dict[str, str]) -> str:
    """Compute ``n_pairs`` and the signed ``correlation`` for each pair of named expressions."""
    return f"""(
        WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {table}),
        cells AS MATERIALIZED (
            SELECT * REPLACE (value - min(value) OVER (PARTITION BY column_no) AS value)
            FROM {unpivot_sql("numbered", exprs, "row_no")})
        SELECT a.column_no AS no_a, a.column_name AS col_a, b.column_name AS col_b,
               count(a.value + b.value) AS n_pairs,
               CASE WHEN min(a.value + 0 * b.value) < max(a.value + 0 * b.value)
                     AND min(b.value + 0 * a.value) < max(b.value + 0 * a.value)
                    THEN corr(a.value, b.value) END AS correlation
        FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.column_no < b.column_no
        GROUP BY ALL)"""


def with_derived_columns(table: str) -> str:
    """Add the debt-to-income ratio, no-salary flag, salary band and tenure bucket columns."""
    salary = as_double("final_salary")
    instalments = as_double("total_emi_amt")
    return f"""(
        SELECT *,
               CASE WHEN {salary} > 0 THEN round(({instalments} / {salary})::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE
                    ELSE -1 END AS debt_to_income_ratio,
               CASE WHEN {salary} <= 0 THEN 1 ELSE 0 END AS no_salary_flag,
               CASE WHEN {salary} < 30000 THEN 'LOW'
                    WHEN {salary} <= 60000 THEN 'MID'
                    WHEN {salary} BETWEEN 60001 AND 120000 THEN 'UPPER'
                    ELSE 'HIGH' END AS salary_band_flag,
               CASE WHEN vintage_days < 180 THEN 'NEW' WHEN vintage_days <= 720 THEN 'ESTABLISHED'
                    ELSE 'MATURE' END AS vintage_bucket
        FROM {table})"""


def curve(scores: str, group_keys: str) -> str:
    """Count rows and responders per group and score, with cumulative counts by descending score and group totals."""
    return f"""(
        SELECT *, sum(n) OVER best_first AS cum_n, sum(pos) OVER best_first AS cum_pos,
               sum(n) OVER everyone AS total_n, sum(pos) OVER everyone AS total_pos
        FROM (SELECT {group_keys}, score, count(*) AS n, sum(response) AS pos FROM {scores} GROUP BY ALL)
        WINDOW everyone AS (PARTITION BY {group_keys}), best_first AS (PARTITION BY {group_keys} ORDER BY score DESC))"""


def measures(scores: str, group_keys: str) -> str:
    """Compute each group's unrounded AUC, KS and lift, and the integer counts that all metrics derive from."""
    return f"""(
        SELECT *, half_wins / nullif(2 * pairs, 0) AS auc, gap / nullif(pairs, 0) AS ks,
               top_pos * n_rows / nullif((n_rows // 10) * responders, 0) AS lift_top10
        FROM (
            SELECT {group_keys}, count(*) AS n_rows, sum(response)::BIGINT AS responders, avg(score) AS avg_score,
                   sum(response) * sum(1 - response) AS pairs,
                   sum((1 - response) * (2 * cum_pos - tied_pos)) AS half_wins,
                   max(abs(cum_pos * total_neg - cum_neg * total_pos)) AS gap,
                   count(*) FILTER (response = 1 AND rank_no <= (total_pos + total_neg) // 10) AS top_pos,
                   count(*) FILTER (response = 1 AND score >= 0.5) AS tp,
                   count(*) FILTER (response = 0 AND score >= 0.5) AS fp,
                   count(*) FILTER (response = 1 AND score < 0.5) AS fn,
                   count(*) FILTER (response = 0 AND score < 0.5) AS tn
            FROM (
                SELECT *, sum(response) OVER best_first AS cum_pos, sum(1 - response) OVER best_first AS cum_neg,
                       sum(response) OVER everyone AS total_pos, sum(1 - response) OVER everyone AS total_neg,
                       sum(response) OVER (PARTITION BY {group_keys}, score) AS tied_pos,
                       row_number() OVER (PARTITION BY {group_keys} ORDER BY score DESC, dummy_id, response) AS rank_no
                FROM {scores}
                WINDOW everyone AS (PARTITION BY {group_keys}), best_first AS (PARTITION BY {group_keys} ORDER BY score DESC))
            GROUP BY {group_keys}))"""


ROUNDED_METRICS = f"""
    {round_half_even("half_wins", "2 * pairs", 4)} AS auc,
    {round_half_even("tp + tn", "n_rows", 4)} AS accuracy,
    coalesce({round_half_even("tp", "tp + fp", 4)}, 0) AS "precision",
    coalesce({round_half_even("tp", "tp + fn", 4)}, 0) AS recall,
    coalesce({round_half_even("2 * tp", "2 * tp + fp + fn", 4)}, 0) AS f1,
    {round_half_even("gap", "pairs", 4)} AS ks,
    {round_half_even("top_pos * n_rows", "(n_rows // 10) * responders", 2)} AS lift_top10"""


def decile_edges(scores: str, group_keys: str) -> str:
    """Compute each group's eleven decile boundaries as a sorted, deduplicated ``edges`` list."""
    lower = "sorted[i * last_place // 10 + 1]"
    upper = "sorted[(i * last_place + 9) // 10 + 1]"
    return f"""(
        SELECT {group_keys}, list_sort(list_distinct(
                   [{lower} + ({upper} - {lower}) * (mod(i * last_place, 10) / 10) FOR i IN range(11)])) AS edges
        FROM (SELECT {group_keys}, list(score ORDER BY score) AS sorted, count(*) - 1 AS last_place
              FROM {scores} GROUP BY ALL))"""


def with_deciles(scores: str, group_keys: str) -> str:
    """Assign each row a score ``decile`` within its group."""
    return f"""(
        SELECT * EXCLUDE (edges), (10 - len([edge FOR edge IN edges[2:] IF edge < score]))::INT AS decile
        FROM {scores} JOIN {decile_edges(scores, group_keys)} USING ({group_keys}))"""
