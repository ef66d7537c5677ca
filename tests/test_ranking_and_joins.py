"""Tests for ranking and join operators that mitigate data skew from large groups and hot keys."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from takeup.operators import intervals, joins, ranking
from takeup.operators.copies import COPY_NO, number_copies
from takeup.operators.evaluation import score_curve
from takeup.operators.ranking import running_totals, top_fraction
from takeup.session import session_conf


@pytest.mark.parametrize("tie_type", ["long", "string"])
def test_running_totals_match_sorted_scan(spark, many_ranges, tie_type):
    rng = random.Random(1)
    tiebreakers = [None, *(i if tie_type == "long" else f"é{i}" for i in range(200))]
    values = [0.5, 0.5, 0.5, 0.25, -3.0, float("inf"), float("-inf")]
    keys = {
        (
            rng.choice(["a", "b", None]),
            rng.choice([*values, rng.random()]),
            rng.choice(tiebreakers),
        )
        for _ in range(900)
    }
    sorted_keys = sorted(
        keys, key=lambda key: (str(key[0]), -key[1], key[2] is not None, key[2])
    )
    rows = [(*key, rng.randrange(5)) for key in sorted_keys]

    group_totals, expected = Counter(), []
    for row in rows:
        group_totals[row[0]] += row[3]
        expected.append((*row, group_totals[row[0]]))
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), f"k string, v double, tie {tie_type}, n long"
    )
    actual = running_totals(df, ["k"], ["v", "tie"], ["n"]).collect()
    assert Counter(actual) == Counter((*row, group_totals[row[0]]) for row in expected)


def test_heavily_tied_scores_are_split_into_ranges(spark):
    df = spark.range(90_000).selectExpr("IF(id < 30000, 0.9D, rand(1)) AS score", "id")
    bucketed_df = ranking._with_range_id(
        df, [], ["score", "id"], df.sample(0.01, seed=0)
    )
    assert (
        bucketed_df.groupBy(ranking.RANGE).count().agg(F.max("count")).first()[0]
        < 5_000
    )


def test_only_large_groups_are_split_into_ranges(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id < 30000, NULL, id div 100) AS k", "rand(1) AS score"
    )
    bucketed_df = ranking._with_range_id(df, ["k"], ["score"], df.sample(0.01, seed=0))
    range_counts_df = bucketed_df.groupBy("k", ranking.RANGE).count()
    assert range_counts_df.filter("k IS NOT NULL").count() == 600
    assert range_counts_df.agg(F.max("count")).first()[0] < 5_000


def test_top_fraction_handles_empty_input(spark):
    assert (
        top_fraction(
            spark.createDataFrame([], "score double, id long"), [], ["score", "id"]
        ).count()
        == 0
    )


def test_duplicate_rows_are_numbered_across_partitions(spark):
    numbered_df = number_copies(
        spark.range(3_000).selectExpr("IF(id < 2950, NULL, id div 2) AS v")
    )
    rows = numbered_df.select("v", COPY_NO, F.spark_partition_id()).collect()
    assert sorted(copy_no for v, copy_no, _ in rows if v is None) == list(
        range(1, 2_951)
    )
    assert sorted((v, copy_no) for v, copy_no, _ in rows if v) == [
        (v, copy_no) for v in range(1475, 1500) for copy_no in (1, 2)
    ]
    assert max(Counter(partition_id for _, _, partition_id in rows).values()) <= 500


def test_join_salts_hot_keys_on_either_side(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    left = spark.range(300, numPartitions=8).selectExpr(
        "IF(id < 100, 0, id) AS k", "id < 100 AS a"
    )
    right = spark.range(300, numPartitions=8).selectExpr(
        "IF(id < 40, 0, IF(id < 150, 200, id)) AS k", "id AS b"
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_conf(spark, conf):
        rows = (
            joins.join_many_to_many(left, right, 0, "k")
            .select("*", F.spark_partition_id())
            .collect()
        )
    assert Counter(row[:3] for row in rows) == Counter(left.join(right, "k").collect())
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 3


@pytest.mark.parametrize(
    ("kind", "few_starts"), [("timestamp_ntz", True), ("timestamp", False)]
)
def test_interval_join_matches_events_within_inclusive_bounds(spark, kind, few_starts):
    rng = random.Random(0)
    window = timedelta(days=30)
    epsilon = timedelta(microseconds=1)
    timestamps = [datetime(1969, 12, 1) + rng.random() * 3 * window for _ in range(120)]
    starts = [(0 if i < 90 else i % 5 + 1, ts) for i, ts in enumerate(timestamps)] * 2
    offsets = (-epsilon, timedelta(), window, window + epsilon)
    events = [(key, ts + offset) for key, ts in starts[::3] for offset in offsets]
    dfs = spark.createDataFrame(starts, f"k long, a {kind}"), spark.createDataFrame(
        events, f"k long, b {kind}"
    )
    pairs = (
        intervals.join_within_window(*dfs, "k", ("a", "b"), window, few_starts)
        .select("k", "a", "b")
        .collect()
    )
    expected = [
        (key, a, b)
        for key, a in starts
        for event_key, b in events
        if key == event_key and a <= b <= a + window
    ]
    assert Counter(pairs) == Counter(expected)


def test_unmatched_hot_key_produces_no_candidate_pairs(spark):
    def make_hot_key_df(time_col, offset_seconds):
        ts_expr = f"TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id + {offset_seconds}) AS {time_col}"
        return spark.range(2_000).selectExpr("1 AS k", ts_expr)

    buckets_df = intervals._bucket_windows(
        make_hot_key_df("a", 2_000), "k", "a", timedelta(days=30)
    )
    assert buckets_df.count() < 2_000 * 45
    assert buckets_df.join(
        intervals._bucket_events(make_hot_key_df("b", 0), "k", "b", timedelta(days=30)),
        "_cell",
    ).isEmpty()
