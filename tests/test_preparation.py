"""Tests for fitting and applying feature preparation, and for feature encoding."""

import json
import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from takeup import Settings
from takeup.operators import encoding
from takeup.operators.encoding import CategoryCodes, FeatureEncoder
from takeup.operators.preparation import Preparation
from takeup.operators.selection import evaluate_columns
from takeup.queries import preparation as queries
from takeup.sources.tables import read_table

LONG_NAME = "TOTAL_CREDIT_LIMIT_ACROSS_ALL_CARDS"


def test_correlation_filter_compares_against_already_dropped_columns(spark):
    columns = {
        "a": [1, 2, 3, 4, 5, 6, 7, 8],
        "b": [1.5, 1.5, 2.5, 4.5, 5.5, 5.5, 6.5, 8.5],
        "c": [2, 1, 2, 5, 6, 5, 6, 9],
        "half": [3, 1, 1, 3, None, None, None, None],
        "sparse": [1, 5, 2, None, None, None, None, None],
        "v": [1, 5, 2, 9, 0, 7, 1, 3],
        "k": [1] * 8,
    }
    rows = [
        [None if value is None else float(value) for value in row]
        for row in zip(*columns.values())
    ]
    results = evaluate_columns(
        spark.createDataFrame(rows, list(columns)), list(columns)
    )
    assert [
        (r.name, r.is_constant, r.is_sparse, r.correlated_with, r.is_kept)
        for r in results
    ] == [
        ("a", False, False, None, True),
        ("b", False, False, "a", False),
        ("c", False, False, "b", False),
        ("half", False, False, None, True),
        ("sparse", False, True, "c", False),
        ("v", False, False, "sparse", False),
        ("k", True, False, None, False),
    ]


@pytest.mark.parametrize(
    ("months", "judged"),
    [
        ("id div 30", {"vintage_days": None}),
        ("-id", {"vintage": None, "vintage_days": "vintage"}),
    ],
)
def test_drops_tenure_in_months_only_when_positively_correlated(spark, months, judged):
    df = spark.range(300).selectExpr(f"{months} AS vintage", "id AS vintage_days")
    assert {
        r.name: r.correlated_with for r in evaluate_columns(df, df.columns)
    } == judged


def test_numeric_text_setting_forces_conversion(spark):
    df = spark.range(10).selectExpr("IF(id < 5, STRING(id), 'none') AS kids")
    assert not evaluate_columns(df, ["kids"])[0].is_converted
    assert evaluate_columns(df, ["kids"], Settings(numeric_text=("KIDS",)))[
        0
    ].is_converted


@pytest.fixture(scope="module")
def training(spark):
    return spark.range(200).selectExpr(
        "id AS DUMMY_ID",
        "pmod(hash(id, 1), 90000) AS FINAL_SALARY",
        f"pmod(hash(id, 2), 1000) AS {LONG_NAME}",
        "pmod(hash(id, 3), 5) AS PREMIUM_TIER",
        "IF(id % 10 = 0, '4+', STRING(pmod(hash(id, 4), 4))) AS `no. of kids`",
        "elt(INT(id % 3) + 1, 'sms', 'app', '7') AS CHANNEL",
        "id % 7 = 0 AS is_staff",
        "id % 2 AS echo_of_label",
        "id % 2 AS Response",
    )


@pytest.fixture(scope="module")
def preparation(training):
    return Preparation().fit(training)


def test_log_features_come_last_and_keys_and_label_pass_through(training, preparation):
    assert preparation.transform(training).columns == [
        *[
            "DUMMY_ID",
            "PREMIUM_TIER",
            "no. of kids",
            "CHANNEL",
            "is_staff",
            "echo_of_label",
            "salary_band_flag",
        ],
        *["log_FINAL_SALARY", "log_TOTAL_CREDIT_LIMIT_ACROSS_", "Response"],
    ]
    assert preparation.text_features() == ["CHANNEL", "is_staff"]
    assert preparation.decisions()["converted"] == ["no. of kids"]


def test_transform_aligns_mismatched_row_to_training_schema(spark, preparation):
    df = spark.sql(
        "SELECT 'fax' AS channel, ' 99 ' AS final_salary, 1 AS surplus, 'none' AS `NO. OF KIDS`, "
        "DOUBLE('NaN') AS premium_tier, 5 AS dummy_id"
    )
    assert preparation.transform(df).first() == (
        5,
        None,
        None,
        "fax",
        "0",
        0,
        "LOW",
        pytest.approx(math.log(100)),
        0,
    )


def test_fit_raises_on_output_column_name_collision(training):
    colliding_name = LONG_NAME.replace("CARDS", "LOANS")
    with pytest.raises(ValueError, match=f"{LONG_NAME}.*{colliding_name}"):
        Preparation().fit(
            training.withColumn(colliding_name, F.expr("pmod(hash(DUMMY_ID, 9), 1000)"))
        )


def test_standardize_only_centres_constant_column_and_nulls_empty_column(spark):
    train_df = spark.createDataFrame(
        [(1.0, 3.0, None), (5.0, 3.0, None)], "x double, k double, void double"
    )
    test_df = spark.sql("SELECT 7 AS x, 5 AS k, 1 AS void")
    assert encoding.standardize(
        test_df, encoding.column_scales(train_df, train_df.columns)
    ).first() == (2, 2, None)


@pytest.mark.parametrize("mode", ["many_ranges", "no_broadcast"])
def test_category_codes_are_ordered_by_frequency_then_code_point(
    spark, request, tmp_path, mode
):
    request.getfixturevalue(mode)
    rare = sorted(["", "Z", "a ", "é", "￿", "🙂", *map(str, range(60))])
    train_df = spark.createDataFrame(
        [(value,) for value in [*rare[::-1], "b", "b", None, None, None]], "c string"
    )
    CategoryCodes.fit(train_df, ["c"], str(tmp_path / "codes"))
    test_df = spark.createDataFrame(
        [(value,) for value in ["b", *rare, "unseen", None]], "c string"
    )
    codes = dict(
        CategoryCodes.load(spark, str(tmp_path / "codes")).transform(test_df).collect()
    )
    assert codes == {
        value: code for code, value in enumerate(["b", *rare, "unseen"])
    } | {None: len(rare) + 1}


def test_encoder_imputes_nulls_and_handles_unseen_categories(spark):
    train_df = spark.createDataFrame(
        [(1.0, "a", "p"), (3.0, "a", "q"), (None, "b'", "r"), (2.0, None, "s")],
        "x double, kind string, note string",
    )
    test_df = spark.createDataFrame(
        [(None, "b'", "z"), (4.0, "new", "p"), (2.0, None, "s")], train_df.schema
    )
    tree_encoder = FeatureEncoder(["x"], ["kind", "note"]).fit(train_df)
    linear_encoder = tree_encoder.for_linear_models()

    def collect_vectors(encoder):
        return [
            row[0]
            for row in encoder.transform(test_df)
            .select(vector_to_array(F.col(encoding.FEATURES)))
            .collect()
        ]

    assert tree_encoder.feature_names() == ["x", "kind", "note"]
    assert collect_vectors(tree_encoder) == [[2, 1, 4], [4, 2, 0], [2, 2, 3]]
    assert linear_encoder.feature_names() == [
        "x",
        "kind=a",
        "kind=b'",
        "note=p",
        "note=q",
        "note=r",
        "note=s",
    ]
    expected = [
        [0, 0, 1, 0, 0, 0, 0],
        [math.sqrt(8), 0, 0, 1, 0, 0, 0],
        [0, 0, 0, 0, 0, 0, 1],
    ]
    np.testing.assert_allclose(collect_vectors(linear_encoder), expected)


def test_encoder_accepts_any_cardinality_up_to_limit(spark, monkeypatch):
    train_df = spark.range(300).selectExpr(
        "IF(id = 0, '', STRING(id)) AS branch", "STRING(NULL) AS void"
    )
    encoder = FeatureEncoder([], ["void", "branch"]).fit(train_df).for_linear_models()
    indices = [
        row[0].indices.tolist()
        for row in encoder.transform(train_df).select(encoding.FEATURES).collect()
    ]
    assert encoder.input_columns() == ["void", "branch"] and sorted(indices) == [
        [index] for index in range(300)
    ]
    monkeypatch.setattr(encoding, "MAX_MODEL_CATEGORIES", 299)
    with pytest.raises(ValueError, match="'branch' has too many values"):
        FeatureEncoder([], ["void", "branch"]).fit(train_df)


def test_null_counts_and_feature_vectors_match_pandas(spark, tiny_data_dir):
    train_df, oot_df = (
        read_table(spark, tiny_data_dir, name)
        for name in ("offers_train", "offers_oot")
    )
    fitted = Preparation().fit(train_df)
    train_pdf = fitted.transform(train_df.where("response IN (0, 1)")).toPandas()
    oot_pdf = fitted.transform(oot_df).toPandas()
    numeric_cols = fitted.numeric_features()
    text_cols = fitted.text_features()

    null_counts = [
        (name, len(train_pdf), n)
        for name, n in train_pdf[numeric_cols + text_cols].isna().sum().items()
        if n
    ]
    assert queries.features_with_nulls(spark, tiny_data_dir).collect() == null_counts

    medians = train_pdf[numeric_cols].median()
    imputed_pdf = train_pdf[numeric_cols].fillna(medians)
    expected = (
        oot_pdf[numeric_cols].fillna(medians) - imputed_pdf.mean()
    ) / imputed_pdf.std(ddof=0)
    for name in text_cols:
        counts = train_pdf[name].value_counts()
        for value in sorted(counts.index, key=lambda value: (-counts[value], value)):
            expected[f"{name}={value}"] = (oot_pdf[name] == value).astype(float)
    vectors = np.zeros(expected.shape)
    rows = queries.feature_vectors(spark, tiny_data_dir).collect()
    for vector, (_, indices, values) in zip(vectors, rows, strict=True):
        vector[indices] = values
    np.testing.assert_allclose(vectors, expected.to_numpy(), atol=1e-9)
