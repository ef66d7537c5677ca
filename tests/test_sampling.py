"""Tests for stratified splitting and class weights."""

import math
from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from takeup import DEFAULTS
from takeup.operators import sampling
from takeup.queries import preparation
from takeup.sources.tables import read_table


@settings(database=None)
@given(st.dictionaries(st.sampled_from([0, 1]), st.integers(1, 10**13), min_size=1))
def test_validation_quotas_sum_to_target_and_are_proportional(class_counts):
    quotas = sampling.validation_quotas(class_counts, 0.2)
    total = sum(class_counts.values())
    n_validation = (total + 4) // 5
    assert sum(quotas.values()) == n_validation
    assert all(
        abs(quotas[label] * total - n_validation * count) < total
        for label, count in class_counts.items()
    )


def test_quota_remainder_tie_goes_to_class_zero():
    assert sampling.validation_quotas({0: 2, 1: 2}, 0.2) == {0: 1, 1: 0}
    assert sampling.validation_quotas({}, 0.2) == {}


def test_weights_balance_non_empty_classes():
    assert sampling.balanced_weights({0: 6, 1: 2}) == {0: 8 / 12, 1: 2}
    assert sampling.balanced_weights({0: 6, 1: 0}) == {0: 1}


def _collect_split(df, split_settings=DEFAULTS):
    return Counter(
        sampling.stratified_split(df, split_settings)
        .drop(sampling.RANDOM_KEY)
        .collect()
    )


@pytest.mark.parametrize("together", [10_000, 100])
def test_split_is_exact_deterministic_and_unbiased_for_duplicates(
    spark, monkeypatch, together
):
    monkeypatch.setattr(sampling, "MAX_ROWS_TOGETHER", together)
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 5)
    df = spark.range(9_003).selectExpr(
        "IF(id < 3000, 0, id) AS dummy_id",
        "CASE WHEN id > 9000 THEN NULL WHEN id > 8000 THEN 1 ELSE 0 END AS response",
    )
    split_counts = _collect_split(df)
    assert Counter(row[:2] for row in split_counts.elements()) == Counter(
        df.dropna().collect()
    )
    assert Counter(
        row[1] for row in split_counts.elements() if row[2] == "validation"
    ) == {0: 1_601, 1: 200}
    assert abs(split_counts[0, 0, "validation"] - 600) < 5 * math.sqrt(3_000 * 0.16)
    assert _collect_split(df.repartition(3)) == split_counts
    assert _collect_split(df, replace(DEFAULTS, seed=7)) != split_counts


def test_split_balances_partitions_under_key_skew_and_ignores_features(spark):
    key_exprs = "IF(id < 15000, 0, id div 2) AS dummy_id", "INT(id % 7 = 0) AS response"
    skewed_df = spark.range(45_000).selectExpr(*key_exprs, "id % 5000 AS x")
    split_df = sampling.stratified_split(skewed_df).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = dict(split_df.groupBy("task").count().collect())
    assert max(partition_sizes.values()) < 1.3 * 45_000 / len(partition_sizes)
    assert len(partition_sizes) == math.isqrt(45_000 // sampling.MIN_ROWS_PER_TASK)
    assert Counter(
        split_df.select("dummy_id", "response", "subset").collect()
    ) == _collect_split(skewed_df.drop("x"))


@pytest.mark.parametrize(("n_rows", "held_out"), [(0, 0), (1, 1), (5, 1), (6, 2)])
def test_split_handles_small_single_class_input(spark, n_rows, held_out):
    split_counts = _collect_split(
        spark.range(n_rows).selectExpr("1 AS dummy_id", "1 AS response")
    )
    assert (split_counts[1, 1, "validation"], split_counts[1, 1, "train"]) == (
        held_out,
        n_rows - held_out,
    )


def test_training_table_split_matches_class_weight_counts(spark, data_dir):
    split_rows = preparation.stratified_split(spark, data_dir).collect()
    labelled_df = read_table(spark, data_dir, "offers_train").filter(
        "response IN (0, 1)"
    )
    assert Counter(row[:2] for row in split_rows) == Counter(
        labelled_df.select("dummy_id", "response").collect()
    )
    subset_counts = Counter(row[1:] for row in split_rows)
    for row in preparation.balanced_class_weights(spark, data_dir).collect():
        assert (
            subset_counts[row.response, "train"],
            subset_counts[row.response, "validation"],
        ) == (row.n_train, row.n_validation)
