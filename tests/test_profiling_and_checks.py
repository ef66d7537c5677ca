"""Tests for column profiling, medians and data quality checks on edge-case inputs."""

import numpy as np
import pytest

from takeup.operators import medians, profiling
from takeup.queries.profiling import user_sql_checks
from takeup.sources.tables import read_table


def test_distinct_counts_preserve_integer_precision_and_unicode_forms(spark):
    rows = [
        (2**53, 0.0, "é", None),
        (2**53 + 1, -0.0, "é", None),
        (None, float("nan"), "", None),
        (2**53, None, None, None),
    ]
    df = spark.createDataFrame(rows, "n long, x double, t string, void double")
    assert dict(profiling.distinct_counts(df, df.columns).collect()) == {
        "n": 2,
        "x": 1,
        "t": 3,
        "void": 0,
    }


def test_constant_column_has_exactly_zero_stddev(spark):
    df = spark.range(1_000, numPartitions=7).selectExpr(
        "0.1D AS value", "DOUBLE(NULL) AS void"
    )
    assert sorted(profiling.numeric_summary(df, df.columns).collect()) == [
        ("value", 1_000, 0.1, 0.1, 0.1, 0.0),
        ("void", 0, None, None, None, None),
    ]


def test_profiles_list_columns_for_empty_input(spark):
    df = spark.createDataFrame([], "x double")
    assert profiling.missing_counts(df, ["x"]).collect() == [("x", 0, 0)]
    assert profiling.distinct_counts(df, ["x"]).collect() == [("x", 0)]
    assert profiling.compute_drift(df, df, ["x"]).collect() == [
        ("x", None, None, None, None, None, 0)
    ]


def test_string_column_is_converted_only_if_majority_numeric(spark):
    df = spark.createDataFrame(
        [("1", "1"), (" 2", "2"), ("x", ""), (None, "NA")], "most string, half string"
    )
    assert sorted(profiling.text_profile(df, df.columns).collect()) == [
        ("half", 4, 2, False, False, 0, None),
        ("most", 3, 2, False, True, 1, 1.5),
    ]


@pytest.mark.parametrize(
    ("sample_rows", "margin"),
    [(10**6, 0.1), (500, 0.1), (500, 0.0)],
    ids=["unsampled", "interval hit", "interval missed"],
)
def test_medians_are_exact(spark, monkeypatch, sample_rows, margin):
    monkeypatch.setattr(medians, "SAMPLE_ROWS", sample_rows)
    monkeypatch.setattr(medians, "MARGIN", margin)
    df = spark.range(10_000, numPartitions=4).selectExpr(
        "randn(1) AS smooth",
        "IF(id % 3 = 0, DOUBLE('NaN'), id * id) AS patchy",
        "IF(id < 5000, 1, 4) AS split_in_half",
        "IF(id = 77, 5, NULL) AS rare",
        "DOUBLE(NULL) AS void",
    )
    expected = np.nan_to_num(df.toPandas().median().to_numpy())
    assert list(medians.exact_medians(df, df.columns).values()) == pytest.approx(
        expected, rel=1e-15
    )


def test_user_sql_checks_match_pandas(spark, data_dir):
    results = user_sql_checks(spark, data_dir).collect()
    id_counts = (
        read_table(spark, data_dir, "offers_train")
        .select("dummy_id")
        .toPandas()
        .value_counts()
    )
    expected = f'{{"customers":{(id_counts > 1).sum()},"surplus_rows":{(id_counts - 1).sum()}}}'
    assert [
        row.result for row in results if row.check_name == "repeated_customers"
    ] == [expected]
    assert [row.check_name for row in results if row.status == "failed"] == [
        "remittances_out_of_time"
    ]
