"""Tests for evaluation metrics and deciles against hand-computed and brute-force results."""

import math
import random
from collections import Counter

import pytest

from takeup.operators import comparison, deciles, evaluation
from takeup.plans.report import write_score_log_report
from tests import brute_force

UNTIED_ROWS = [(i, (21 - i) / 32, int(i in (1, 2, 5, 9, 14))) for i in range(1, 21)]
TIED_ROWS = [
    (i, 0.75 if i <= 2 else 0.5 if i <= 4 else 0.25, int(i in (1, 3, 5)))
    for i in range(1, 11)
]


def _generate_random_groups():
    rng = random.Random(3)
    groups = {
        "untied": UNTIED_ROWS,
        "tied": TIED_ROWS,
        "constant": [(i // 3, 0.3, i % 2) for i in range(45)],
        "one class": [(i, i / 20, 0) for i in range(15)],
        "one row": [(1, 0.5, 1)],
        "neighbouring doubles": [(1, 0.3, 0), (2, math.nextafter(0.3, 1), 1)],
        None: [(1, 0.9, i % 2) for i in range(31)] + [(2, 0.0, 0), (3, -0.0, 1)],
    }
    for size in (3, 9, 10, 11, 21, 57, 101, 400):
        for levels in (2, 7, 10**6):
            scores = [int(rng.random() ** 2 * levels) / levels for _ in range(size)]
            groups[f"{size}/{levels}"] = [
                (rng.randrange(size), s, int(rng.random() < 0.2 + s / 2))
                for s in scores
            ]
    return groups


GROUPS = _generate_random_groups()


@pytest.fixture(params=["one range", "many ranges"])
def scores(request, spark):
    if request.param == "many ranges":
        request.getfixturevalue("many_ranges")
    invalid_rows = [
        ("tied", 1, None, 1),
        ("tied", 1, float("nan"), 1),
        ("tied", 1, 0.9, None),
        ("tied", 1, 0.9, 2),
    ]
    rows = [
        (name, *row) for name, group_rows in GROUPS.items() for row in group_rows
    ] + invalid_rows
    df = spark.createDataFrame(
        rows, "k string, dummy_id long, score double, response long"
    )
    return evaluation.labelled_scores(df, ["k"])


def test_deciles_match_brute_force(scores):
    expected = Counter()
    for name, rows in GROUPS.items():
        decile_by_score = brute_force.deciles([score for _, score, _ in rows])
        expected.update((name, score, decile_by_score[score]) for _, score, _ in rows)
    assert (
        Counter(
            deciles.with_deciles(scores, ["k"]).select("k", "score", "decile").collect()
        )
        == expected
    )


def _table(spark, rows):
    return evaluation.labelled_scores(
        spark.createDataFrame(rows, "dummy_id long, score double, response long")
    )


def test_metrics_match_hand_computed_values(spark):
    assert evaluation.round_metrics(
        evaluation.metrics(_table(spark, UNTIED_ROWS), [])
    ).first().asDict() == {
        **{"n_rows": 20, "responders": 5, "tp": 3, "fp": 2, "fn": 2, "tn": 13},
        **{
            "auc": 0.7867,
            "accuracy": 0.8,
            "precision": 0.6,
            "recall": 0.6,
            "f1": 0.6,
            "ks": 0.4667,
            "lift_top10": 4,
        },
    }


def test_no_predicted_positives_yields_zero_rates_and_full_confusion_matrix(spark):
    scores_df = _table(spark, [(1, 0.1, 1), (2, 0.2, 0)])
    assert evaluation.confusion_matrix(scores_df, []).collect() == [
        (0, 0, 1),
        (0, 1, 0),
        (1, 0, 1),
        (1, 1, 0),
    ]
    assert evaluation.metrics(scores_df, []).select(
        "precision", "recall", "f1", "lift_top10"
    ).first() == (0, 0, 0, None)


def test_metrics_handle_empty_input(spark):
    assert evaluation.metrics(_table(spark, []), []).first() == (
        0,
        0,
        0,
        0,
        0,
        0,
        None,
        None,
        0,
        0,
        0,
        None,
        None,
    )


def test_thresholds_are_inclusive(spark):
    sweep_df = evaluation.threshold_sweep(
        _table(spark, [(1, 0.15, 1), (2, 0.35, 0), (3, 0.01, 0)]), []
    )
    counts_by_threshold = {
        row.threshold_pct: (row.tp, row.fp) for row in sweep_df.collect()
    }
    assert len(counts_by_threshold) == 19
    assert [counts_by_threshold[pct] for pct in (5, 15, 20, 35, 40)] == [
        (1, 1),
        (1, 1),
        (0, 1),
        (0, 1),
        (0, 0),
    ]


def test_metrics_round_half_to_even(spark):
    assert evaluation.round_metrics(
        spark.sql("SELECT 0.03125D AS auc, 2.375D AS lift_top10")
    ).first() == (0.0312, 2.38)


def test_large_counts_do_not_overflow(spark):
    t = 10**12
    curve_df = spark.createDataFrame(
        [
            (0.9, 4 * t, 3 * t, 4 * t, 3 * t, 8 * t, 4 * t),
            (0.1, 4 * t, t, 8 * t, 4 * t, 8 * t, 4 * t),
        ],
        "score double, n long, pos long, cum_n long, cum_pos long, total_n long, total_pos long",
    )
    assert evaluation.compute_separation_metrics(curve_df, []).select(
        "auc", "ks"
    ).first() == pytest.approx((0.75, 0.5))
    assert evaluation.compute_ks_statistic(curve_df, []).first() == pytest.approx(
        (0.5, 0.9, 4 * t)
    )


def test_leaderboard_ranks_by_rounded_validation_auc_then_name(spark):
    aucs = [("b", "V", 0.80004), ("a", "V", 0.79996), ("0", "V", None)]
    aucs += [("a", "O", 0.5), ("b", "O", 0.9), ("z", "O", 1.0)]
    leaderboard_df = evaluation.build_leaderboard(
        spark.createDataFrame(aucs, "m string, d string, auc double"),
        "m",
        "d",
        "V",
        "O",
    )
    assert leaderboard_df.collect() == [
        ("a", 1, 0.8, 0.5, True),
        ("b", 2, 0.8, 0.9, False),
        ("0", 3, None, None, False),
    ]


def test_scores_outside_baseline_range_map_to_outer_deciles(spark):
    current_df = _table(spark, [(1, 0.0, 0), (2, 1.0, 1), (3, 1.0, 0)])
    counts_df = comparison.counts_in_baseline_deciles(
        _table(spark, UNTIED_ROWS), current_df, []
    )
    stats_by_decile = {row.decile: row[1:] for row in counts_df.collect()}
    assert stats_by_decile[1] == pytest.approx((2, 2, 0.1, 2 / 3, 1.0, 0.5))
    assert stats_by_decile[2] == (2, 0, 0.1, 0.0, 0.0, None)
    assert stats_by_decile[10] == pytest.approx((2, 1, 0.1, 1 / 3, 0.0, 0.0))


def test_report_uses_unique_directory_and_omits_tables_without_data(spark, tmp_path):
    schema = (
        "model_name string, dataset string, dummy_id long, score double, response long"
    )
    log_rows = [
        (model, "Validation", *row)
        for model, rows in (("a", TIED_ROWS), ("b", UNTIED_ROWS))
        for row in rows
    ]
    log_df = spark.createDataFrame(log_rows, schema)
    first, second = (write_score_log_report(log_df, str(tmp_path)) for _ in range(2))
    assert first.folder != second.folder
    assert first.table_names() == [
        "validation_summary",
        "decile_validation",
        "confusion_validation",
        "run_metadata",
    ]
    assert [row.model_name for row in first.table("validation_summary").collect()] == [
        "b",
        "a",
    ]
    assert (
        first.metadata().items()
        >= {"champion": "b", "validation_rows": 20, "oot_rows": 0}.items()
    )
    assert (
        write_score_log_report(log_df.replace("Validation", "OOT"), str(tmp_path))
        is None
    )
