"""DuckDB reference SQL for the evaluation queries."""

from __future__ import annotations

from takeup.queries.shared_sql import (
    ROUNDED_METRICS,
    curve,
    decile_edges,
    measures,
    as_double,
    with_deciles,
)

_KEYS = "model_name, dataset"
_SCORED = "(FROM score_log WHERE NOT isnan(score))"
LABELLED = "(FROM score_log WHERE NOT isnan(score) AND response IN (0, 1))"

CONFUSION_MATRIX = f"""
    SELECT {_KEYS}, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted, unnest([tn, fp, fn, tp]) AS n
    FROM {measures(LABELLED, _KEYS)}"""

THRESHOLD_SWEEP = f"""
    SELECT {_KEYS}, threshold_pct::INT AS threshold_pct,
           count(*) FILTER (response = 1 AND score >= threshold_pct / 100) AS tp,
           count(*) FILTER (response = 0 AND score >= threshold_pct / 100) AS fp,
           count(*) FILTER (response = 1 AND score < threshold_pct / 100) AS fn,
           count(*) FILTER (response = 0 AND score < threshold_pct / 100) AS tn,
           (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (SELECT *, unnest(range(5, 100, 5)) AS threshold_pct FROM {LABELLED})
    GROUP BY {_KEYS}, threshold_pct"""

CAPTURE_CURVES = f"""
    SELECT {_KEYS}, score, n AS cnt, cum_n::BIGINT AS cum_rows, cum_pos / nullif(total_pos, 0) AS cum_event,
           (cum_n - cum_pos) / nullif(total_n - total_pos, 0) AS cum_non_event
    FROM {curve(LABELLED, _KEYS)}"""

ROC_AUC = f"SELECT {_KEYS}, responders, n_rows - responders AS non_responders, auc FROM {measures(LABELLED, _KEYS)}"

KS_STATISTIC = f"""
    SELECT {_KEYS}, gap / nullif(pairs, 0) AS ks, CASE WHEN pairs > 0 THEN score END AS ks_score,
           CASE WHEN pairs > 0 THEN cum_n::BIGINT END AS rows_at_or_above
    FROM (SELECT *, abs(cum_pos * (total_n - total_pos) - (cum_n - cum_pos) * total_pos) AS gap,
                 total_pos * (total_n - total_pos) AS pairs
          FROM {curve(LABELLED, _KEYS)})
    QUALIFY row_number() OVER (PARTITION BY {_KEYS} ORDER BY gap DESC, score DESC) = 1"""

TOP_TENTH = f"""
    SELECT {_KEYS}, row_number() OVER (PARTITION BY {_KEYS} ORDER BY score DESC, dummy_id, response) AS rank_no,
           dummy_id, score, response
    FROM {LABELLED} QUALIFY rank_no <= count(*) OVER (PARTITION BY {_KEYS}) // 10"""

METRICS_SUMMARY = (
    f"SELECT {_KEYS}, n_rows, {ROUNDED_METRICS} FROM {measures(LABELLED, _KEYS)}"
)

METRICS_BY_BRANCH = f"""
    SELECT {_KEYS}, branch_code, n_rows, responders, auc, ks, lift_top10
    FROM {measures(LABELLED, f"{_KEYS}, branch_code")}"""

_BY_MONTH = (
    f"(SELECT *, date_trunc('month', scored_at)::DATE AS month_start FROM {LABELLED})"
)

METRICS_BY_MONTH = f"""
    SELECT model_name, month_start, n_rows, responders / n_rows AS response_rate, avg_score, auc, ks
    FROM {measures(_BY_MONTH, "model_name, month_start")}"""

DECILE_ASSIGNMENT = (
    f"SELECT dummy_id, {_KEYS}, score, decile FROM {with_deciles(_SCORED, _KEYS)}"
)

DECILE_TABLE = f"""
    SELECT *, (sum(responders) OVER (everyone ORDER BY decile))::BIGINT AS cumulative_responders,
           cumulative_responders / nullif(sum(responders) OVER everyone, 0) AS cumulative_rate,
           response_rate / nullif(avg(response_rate) OVER everyone, 0) AS lift
    FROM (SELECT {_KEYS}, decile, count(*) AS cnt, sum(response)::BIGINT AS responders, avg(score) AS avg_score,
                 avg(response) AS response_rate
          FROM {with_deciles(LABELLED, _KEYS)} GROUP BY ALL)
    WINDOW everyone AS (PARTITION BY {_KEYS})"""

OOT_IN_VALIDATION_DECILES = f"""
    SELECT model_name, decile, validation_cnt, oot_cnt,
           validation_cnt / nullif(sum(validation_cnt) OVER (PARTITION BY model_name), 0) AS validation_share,
           oot_cnt / nullif(sum(oot_cnt) OVER (PARTITION BY model_name), 0) AS oot_share, validation_rate, oot_rate
    FROM (SELECT model_name, (10 - len([edge FOR edge IN edges[2:-2] IF edge < score]))::INT AS decile,
                 count(*) FILTER (dataset = 'Validation') AS validation_cnt,
                 count(*) FILTER (dataset = 'OOT') AS oot_cnt,
                 avg(response) FILTER (dataset = 'Validation') AS validation_rate,
                 avg(response) FILTER (dataset = 'OOT') AS oot_rate
          FROM {LABELLED}
          JOIN {decile_edges(f"(FROM {LABELLED} WHERE dataset = 'Validation')", "model_name")} USING (model_name)
          WHERE dataset IN ('Validation', 'OOT') GROUP BY ALL)"""

SCORE_STABILITY = f"""
    WITH bands AS (
        SELECT model_name, len([edge FOR edge IN edges[2:-2] IF edge < score]) AS band,
               count(*) FILTER (dataset = 'Validation') AS v_cnt, count(*) FILTER (dataset = 'OOT') AS o_cnt
        FROM {_SCORED}
        JOIN {decile_edges(f"(FROM {_SCORED} WHERE dataset = 'Validation')", "model_name")} USING (model_name)
        WHERE dataset IN ('Validation', 'OOT') GROUP BY ALL)
    SELECT model_name, sum(v_cnt)::BIGINT AS validation_rows, sum(o_cnt)::BIGINT AS oot_rows,
           count(*)::INT AS n_deciles, CASE WHEN oot_rows > 0 THEN sum((o - v) * ln(o / v)) END AS psi
    FROM (SELECT *, greatest(v_cnt / sum(v_cnt) OVER model, 1e-4) AS v,
                 greatest(o_cnt / nullif(sum(o_cnt) OVER model, 0), 1e-4) AS o
          FROM bands WINDOW model AS (PARTITION BY model_name))
    GROUP BY model_name"""

SCORE_CALIBRATION = f"""
    SELECT {_KEYS}, band_no::INT AS band_no, count(*) FILTER (band = band_no) AS cnt,
           count(*) FILTER (band = band_no AND response = 1) AS responders,
           avg(score) FILTER (band = band_no) AS avg_score, responders / nullif(cnt, 0) AS response_rate,
           avg_score - response_rate AS gap
    FROM (SELECT *, 1 + len([cut FOR cut IN range(1, 10) IF cut / 10 <= score]) AS band,
                 unnest(range(1, 11)) AS band_no
          FROM {LABELLED})
    GROUP BY {_KEYS}, band_no"""

LEADERBOARD = f"""
    SELECT model_name, row_number() OVER (ORDER BY validation_auc DESC NULLS LAST, model_name)::INT AS rank_no,
           validation_auc, oot_auc, rank_no = 1 AS is_champion
    FROM (SELECT model_name, auc AS validation_auc FROM ({METRICS_SUMMARY}) WHERE dataset = 'Validation')
    LEFT JOIN (SELECT model_name, auc AS oot_auc FROM ({METRICS_SUMMARY}) WHERE dataset = 'OOT') USING (model_name)"""

MODEL_AGREEMENT = f"""
    WITH best AS (SELECT dataset, dummy_id, model_name, max(score) AS score FROM {_SCORED} GROUP BY ALL)
    SELECT dataset, a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_customers,
           {as_double("corr(a.score, b.score)")} AS correlation,
           count(*) FILTER (a.score >= 0.5 AND b.score >= 0.5) AS n_both,
           count(*) FILTER (a.score >= 0.5 AND b.score < 0.5) AS n_only_a,
           count(*) FILTER (a.score < 0.5 AND b.score >= 0.5) AS n_only_b
    FROM best a JOIN best b USING (dataset, dummy_id) WHERE a.model_name < b.model_name GROUP BY ALL"""


def _unpivot_report_table(table: str, label: str, columns: str, source: str) -> str:
    names = columns.split()
    return f"""
        SELECT '{table}' AS report_table, ({label})::VARCHAR AS row_label, unnest({names}) AS measure,
               unnest([{", ".join(f'"{name}"::DOUBLE' for name in names)}]) AS value
        FROM {source}"""


def _filter_to_champion(source: str, dataset: str) -> str:
    return f"{source} SEMI JOIN champion USING (model_name) WHERE dataset = '{dataset}'"


_SUMMARY_COLUMNS = "n_rows auc accuracy precision recall f1 ks lift_top10"
_DECILE_COLUMNS = (
    "cnt responders avg_score response_rate cumulative_responders cumulative_rate lift"
)
_CONFUSION_CELL_LABEL = "concat(actual, predicted)"

REPORT_CELLS = f"""
    WITH summary AS ({METRICS_SUMMARY}), deciles AS ({DECILE_TABLE}), confusion AS ({CONFUSION_MATRIX}),
    champion AS (FROM ({LEADERBOARD}) WHERE is_champion),
    sizes AS (
        SELECT model_name, sum(n_rows) FILTER (dataset = 'Validation') AS validation_rows,
               coalesce(sum(n_rows) FILTER (dataset = 'OOT'), 0) AS oot_rows
        FROM summary SEMI JOIN champion USING (model_name) GROUP BY model_name)""" + " UNION ALL ".join(
    [
        _unpivot_report_table(
            "validation_summary",
            "model_name",
            _SUMMARY_COLUMNS,
            "summary WHERE dataset = 'Validation'",
        ),
        _unpivot_report_table(
            "oot_summary",
            "model_name",
            _SUMMARY_COLUMNS,
            _filter_to_champion("summary", "OOT"),
        ),
        _unpivot_report_table(
            "decile_validation",
            "decile",
            _DECILE_COLUMNS,
            _filter_to_champion("deciles", "Validation"),
        ),
        _unpivot_report_table(
            "decile_oot",
            "decile",
            _DECILE_COLUMNS,
            _filter_to_champion("deciles", "OOT"),
        ),
        _unpivot_report_table(
            "confusion_validation",
            _CONFUSION_CELL_LABEL,
            "n",
            _filter_to_champion("confusion", "Validation"),
        ),
        _unpivot_report_table(
            "confusion_oot",
            _CONFUSION_CELL_LABEL,
            "n",
            _filter_to_champion("confusion", "OOT"),
        ),
        _unpivot_report_table(
            "run_metadata", "model_name", "validation_rows oot_rows", "sizes"
        ),
    ]
)
