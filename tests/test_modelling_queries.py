"""Tests for the modelling queries with full training settings, evaluated on held-out data."""

import functools
from collections import Counter

import pytest

from takeup.operators.classifiers import standard_candidates
from takeup.operators.preparation import Preparation
from takeup.queries import modelling
from takeup.session import run_concurrently
from takeup.sources.tables import read_table
from tests import brute_force

slow = pytest.mark.slow

QUERIES_WITH_ENSEMBLES = [
    modelling.random_forest_scores,
    modelling.boosted_depth_scores,
    modelling.boosted_leaf_scores,
    modelling.boosting_auc_by_round,
    modelling.train_and_report,
    modelling.champion_deciles,
    modelling.prepare_train_score,
    modelling.champion_feature_importance,
]


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    """Return the results of the tree ensemble queries, run concurrently to overlap their many short Spark jobs."""
    results = run_concurrently(
        spark,
        [functools.partial(query, spark, data_dir) for query in QUERIES_WITH_ENSEMBLES],
    )
    return dict(zip(QUERIES_WITH_ENSEMBLES, results))


def _auc(rows):
    return brute_force.auc(
        [(row.dummy_id, row.predicted_proba, row.response) for row in rows]
    )


def _count_labelled_rows(spark, data_dir, table_name):
    return read_table(spark, data_dir, table_name).where("response IN (0, 1)").count()


@pytest.mark.parametrize(
    ("query", "least_auc"),
    [
        (modelling.logistic_scores, 0.77),
        (modelling.decision_tree_scores, 0.63),
        pytest.param(modelling.random_forest_scores, 0.77, marks=slow),
        pytest.param(modelling.boosted_depth_scores, 0.76, marks=slow),
        pytest.param(modelling.boosted_leaf_scores, 0.78, marks=slow),
        pytest.param(modelling.prepare_train_score, 0.76, marks=slow),
    ],
)
def test_scores_all_out_of_time_rows_and_meets_min_auc(
    spark, data_dir, request, query, least_auc
):
    result_df = (
        request.getfixturevalue("trained")[query]
        if query in QUERIES_WITH_ENSEMBLES
        else query(spark, data_dir)
    )
    rows = result_df.collect()
    oot_df = read_table(spark, data_dir, "offers_oot").select("dummy_id", "response")
    assert Counter(row[:2] for row in rows) == Counter(oot_df.collect())
    assert all(
        0 <= row.predicted_proba <= 1
        and row.predicted_class == (row.predicted_proba >= 0.5)
        for row in rows
    )
    assert _auc(rows) >= least_auc


def test_odds_ratios_match_newtons_method(spark, data_dir):
    train_df = read_table(spark, data_dir, "offers_train")
    preparation = Preparation().fit(train_df)
    expected = brute_force.odds_ratios(
        preparation.transform(train_df).toPandas(), preparation.numeric_features()
    )
    assert dict(
        modelling.logistic_odds_ratios(spark, data_dir).collect()
    ) == pytest.approx(expected, rel=1e-10)


def test_single_class_input_returns_no_odds_ratios(spark, tiny_data_dir, tmp_path):
    non_responders_df = read_table(spark, tiny_data_dir, "offers_train").where(
        "response = 0"
    )
    non_responders_df.write.parquet(str(tmp_path / "offers_train.parquet"))
    assert modelling.logistic_odds_ratios(spark, str(tmp_path)).collect() == []
    assert modelling.category_effects(spark, str(tmp_path)).collect() == []


def test_reloaded_model_produces_identical_scores(spark, tiny_data_dir):
    rows = modelling.model_save_reload(spark, tiny_data_dir).collect()
    assert len(rows) == read_table(spark, tiny_data_dir, "offers_feed").count()
    assert all(0 <= row.proba_before == row.proba_after <= 1 for row in rows)
    assert {row.predicted_class for row in rows} == {0, 1}


def test_wide_table_model_meets_min_validation_auc(spark, large_data_dir):
    rows = modelling.wide_select_and_train(spark, large_data_dir).collect()
    held_out = [row for row in rows if row.subset == "validation"]
    assert (
        len(rows) == _count_labelled_rows(spark, large_data_dir, "offers_wide")
        and len(held_out) == (len(rows) + 4) // 5
    )
    assert _auc(held_out) >= 0.78


def test_analyst_candidate_with_highest_auc_is_champion(spark, data_dir):
    rows = modelling.user_candidate_comparison(spark, data_dir).collect()
    assert {row.model_name for row in rows} == {
        candidate.name for candidate in modelling.ANALYST_CANDIDATES
    }
    assert [row.auc for row in rows if row.is_champion] == [
        max(row.auc for row in rows)
    ]
    assert min(row.auc for row in rows) > 0.65


@slow
def test_training_job_reports_all_candidates_and_champion(spark, data_dir, trained):
    rows = {
        row.model_name: row for row in trained[modelling.train_and_report].collect()
    }
    names = [candidate.name for candidate in standard_candidates()]
    champion = max(names, key=lambda name: rows[name].auc)
    n_validation = (_count_labelled_rows(spark, data_dir, "offers_train") + 4) // 5
    assert {
        name: (row.dataset, row.champion, row.n_rows) for name, row in rows.items()
    } == {
        **dict.fromkeys(names, ("Validation", champion, n_validation)),
        "champion": (
            "OOT",
            champion,
            _count_labelled_rows(spark, data_dir, "offers_oot"),
        ),
    }
    assert (
        min(row.auc for row in rows.values()) >= 0.63
        and min(rows[champion].auc, rows["champion"].auc) >= 0.76
    )


@slow
def test_champion_concentrates_responders_in_top_decile(trained):
    result_pdf = trained[modelling.champion_deciles].toPandas()
    assert set(result_pdf.champion) == {
        trained[modelling.train_and_report].first().champion
    }
    deciles_by_dataset = dict(list(result_pdf.sort_values("decile").groupby("dataset")))
    assert set(deciles_by_dataset) == {"Validation", "OOT"}
    for deciles in deciles_by_dataset.values():
        assert set(deciles.total_rows) == {deciles.cnt.sum()}
        assert set(deciles.total_responders) == {deciles.responders.sum()}
        assert (
            deciles.avg_score.is_monotonic_decreasing
            and deciles.cumulative_rate.iloc[-1] == 1
        )
        assert deciles.lift.iloc[0] >= 3


@slow
def test_champion_is_reproducible_across_runs(trained):
    report_row = trained[modelling.train_and_report].where("dataset = 'OOT'").first()
    scored_rows = trained[modelling.prepare_train_score].collect()
    assert {row.champion for row in scored_rows} == {report_row.champion}
    assert _auc(scored_rows) == pytest.approx(report_row.auc, abs=0.0001)


@slow
def test_boosting_improves_auc_and_train_auc_exceeds_validation(
    spark, data_dir, trained
):
    rows = sorted(trained[modelling.boosting_auc_by_round].collect())
    first, last = rows[0], rows[-1]
    assert [row.round_no for row in rows] == list(range(1, 101))
    assert {row.n_train + row.n_validation for row in rows} == {
        _count_labelled_rows(spark, data_dir, "offers_train")
    }
    assert (
        first.train_auc < last.train_auc and first.validation_auc < last.validation_auc
    )
    assert 0.76 <= last.validation_auc < last.train_auc


@slow
def test_champion_feature_importance_ranks_predictive_features_highly(trained):
    rows = {
        row.feature_name: row
        for row in trained[modelling.champion_feature_importance].collect()
    }
    report_row = (
        trained[modelling.train_and_report].where("model_name = champion").first()
    )
    assert {row[1:3] for row in rows.values()} == {
        (report_row.champion, report_row.n_rows)
    }
    assert rows["branch_code"].base_auc == pytest.approx(report_row.auc, abs=0.0001)
    assert sorted(row.rank_no for row in rows.values()) == list(range(1, len(rows) + 1))
    assert (
        rows["enquiries_6m"].rank_no <= 3
        and 0.03 <= rows["enquiries_6m"].importance <= 0.2
    )
    assert max(rows["app_logins_30d"].rank_no, rows["final_irr"].rank_no) <= 10
    assert abs(rows["offer_tenor_months"].importance) <= 0.01
