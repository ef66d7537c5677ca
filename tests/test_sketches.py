"""Tests that sketch estimates stay within their error bounds, including on skewed and heavily tied data."""

import numpy as np
import pytest

from takeup.operators import evaluation, sketches
from takeup.queries import evaluation as evaluation_queries
from takeup.queries import profiling as profiling_queries
from takeup.sources.tables import read_table

DISTRIBUTIONS = {
    "even": "u",
    "crowded near zero": "pow(u, 40) * 1e-12",
    "crowded mid range": "0.5D + u * 1e-11",
    "three values": "floor(u * 3) / 4",
    "a third tied": "IF(u BETWEEN 0.4 AND 0.73, 0.5D, u)",
    "constant": "0.5D",
}


@pytest.fixture(scope="module")
def scores(spark):
    map_entries_sql = ", ".join(
        f"'{name}', DOUBLE({sql})" for name, sql in DISTRIBUTIONS.items()
    )
    random_df = spark.range(60_000, numPartitions=7).selectExpr(
        "id", "rand(1) AS u", "rand(2) AS v"
    )
    scores_df = random_df.selectExpr(
        "id",
        "BIGINT(v < u * u / 2) AS label",
        f"explode(map({map_entries_sql})) AS (shape, score)",
    )
    size_suffix_sql = (
        "CASE WHEN id < 2 THEN ', tiny' WHEN id < 25 THEN ', small' ELSE ', large' END"
    )
    return scores_df.selectExpr(
        f"concat(shape, {size_suffix_sql}) AS k", "score", "label"
    )


def test_approx_auc_and_ks_are_within_tolerance(scores):
    exact_metrics = {
        row.k: row
        for row in evaluation.compute_separation_metrics(
            evaluation.score_curve(scores, ["k"]), ["k"]
        ).collect()
    }
    estimates = sketches.approx_separation(
        sketches.class_quantiles(scores, ["k"]), ["k"]
    ).collect()
    assert len(estimates) == len(exact_metrics)
    assert any(row.auc is None for row in estimates)
    for row in estimates:
        expected = exact_metrics[row.k]
        assert row[1:] == pytest.approx(
            (expected.n_rows, expected.responders, expected.auc, expected.ks), abs=0.002
        )


def _assert_rank(values, estimate, quantile):
    assert estimate in values
    assert np.sum(values < estimate) <= (quantile + 0.001) * len(values) + 1
    assert np.sum(values <= estimate) >= (quantile - 0.001) * len(values) - 1


def _assert_edges(edges_df, scores_df, keys):
    score_groups = scores_df.toPandas().dropna(subset="score").groupby(keys).score
    edge_groups = edges_df.toPandas().sort_values("edge_no").groupby(keys)
    assert edge_groups.ngroups == score_groups.ngroups
    for key, edges_pdf in edge_groups:
        values = score_groups.get_group(key).to_numpy()
        assert list(edges_pdf.edge_no) == list(range(11)) and set(edges_pdf.n_rows) == {
            len(values)
        }
        assert edges_pdf.edge.is_monotonic_increasing and (
            edges_pdf.edge.min(),
            edges_pdf.edge.max(),
        ) == (values.min(), values.max())
        for edge_no, edge in enumerate(edges_pdf.edge):
            _assert_rank(values, edge, edge_no / 10)


def test_approx_decile_edges_are_within_tolerance(scores):
    _assert_edges(sketches.approx_decile_edges(scores, ["k"]), scores, ["k"])


def test_approx_distinct_counts_are_exact_for_low_cardinality(spark):
    expected_by_expr = {
        "id": 300_000,
        "id % 6": 6,
        "id % 5 + 9007199254740992": 5,
        "IF(id % 2 = 0, 0D, -0D)": 1,
        "IF(id % 2 = 0, DOUBLE('NaN'), NULL)": 0,
        "elt(INT(id % 4) + 1, '', ' ', 'a', 'A')": 4,
    }
    df = spark.range(300_000).selectExpr(*expected_by_expr).toDF(*"abcdef")
    estimates = [
        n for _, n in sorted(sketches.approx_distinct_counts(df, df.columns).collect())
    ]
    assert estimates == [
        pytest.approx(300_000, rel=0.05),
        *list(expected_by_expr.values())[1:],
    ]


def test_approx_distinct_counts_are_exact_up_to_threshold(spark):
    cardinalities = [30, 31, 32, 33, 40, 65, 5_000]
    df = spark.range(5_000, numPartitions=5).selectExpr(
        *[f"id % {n} AS c{n}" for n in cardinalities]
    )
    estimates = dict(
        sketches.approx_distinct_counts(df, df.columns, exact_up_to=32).collect()
    )
    assert [min(estimates[f"c{n}"], 32) for n in cardinalities] == [
        min(n, 32) for n in cardinalities
    ]


def test_approx_medians_on_wide_table(spark, data_dir):
    wide_pdf = read_table(spark, data_dir, "offers_wide").toPandas()
    rows = profiling_queries.approx_feature_medians(spark, data_dir).collect()
    assert len(rows) == len(wide_pdf.columns) - 2
    for name, n_values, estimate in rows:
        values = wide_pdf[name].dropna().to_numpy()
        assert n_values == len(values) and (estimate is None) == (n_values == 0)
        if n_values:
            _assert_rank(values, estimate, 0.5)


def test_approx_distinct_counts_on_training_tables(spark, data_dir):
    exact_counts = {
        name: read_table(spark, data_dir, name).toPandas().nunique()
        for name in ("offers_train", "offers_wide")
    }
    rows = profiling_queries.approx_distinct_counts(spark, data_dir).collect()
    assert len(rows) == sum(map(len, exact_counts.values()))
    for row in rows:
        n_distinct = exact_counts[row.table_name][row.column_name]
        assert row[2:] == (
            pytest.approx(n_distinct, rel=0.05),
            n_distinct <= 1,
            n_distinct > 5,
        )


def test_approx_deciles_auc_and_ks_on_score_log(spark, data_dir):
    keys = evaluation_queries.KEYS
    score_log_df = read_table(spark, data_dir, "score_log")
    _assert_edges(
        evaluation_queries.approx_decile_edges(spark, data_dir), score_log_df, keys
    )
    estimates, exact_metrics = (
        query(spark, data_dir)
        .orderBy(*keys)
        .select(*keys, "n_rows", "auc", "ks")
        .collect()
        for query in (
            evaluation_queries.approx_auc_ks,
            evaluation_queries.metrics_summary,
        )
    )
    assert estimates == [pytest.approx(tuple(row), abs=0.002) for row in exact_metrics]
