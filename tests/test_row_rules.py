"""Tests for derived columns, number parsing, eligibility and column name shortening."""

import math
from dataclasses import replace

import pytest

from takeup import DEFAULTS
from takeup.functions.lending import with_derived_columns, with_log_amounts
from takeup.functions.names import MissingColumnError, shorten_names
from takeup.functions.values import (
    double_literal,
    as_double,
    parse_double,
    parse_long,
    text_literal,
)

NAN = float("nan")

DERIVED_CASES = [
    ((None, 1000.0, None), (-1, 0, "HIGH", "MATURE")),
    ((NAN, 1000.0, -1), (-1, 0, "HIGH", "NEW")),
    ((-5.0, 1000.0, 0), (-1, 1, "LOW", "NEW")),
    ((0.0, 1000.0, 179), (-1, 1, "LOW", "NEW")),
    ((29999.0, None, 180), (None, 0, "LOW", "ESTABLISHED")),
    ((29999.0, NAN, 180), (None, 0, "LOW", "ESTABLISHED")),
    ((20000.0, 2469.0, 1), (0.1235, 0, "LOW", "NEW")),
    ((30000.0, 10000.0, 720), (0.3333, 0, "MID", "ESTABLISHED")),
    ((60000.0, 15000.0, 721), (0.25, 0, "MID", "MATURE")),
    ((60000.5, 0.0, 1), (0, 0, "HIGH", "NEW")),
    ((60001.0, 0.0, 1), (0, 0, "UPPER", "NEW")),
    ((120000.0, 180000.0, 1), (1.5, 0, "UPPER", "NEW")),
    ((120001.0, 0.0, 1), (0, 0, "HIGH", "NEW")),
]


def test_derived_columns_handle_boundary_values(spark):
    schema = "FINAL_SALARY double, TOTAL_EMI_AMT double, VINTAGE_DAYS long"
    derived_df = with_derived_columns(
        spark.createDataFrame([inputs for inputs, _ in DERIVED_CASES], schema)
    )
    assert [row[3:] for row in derived_df.collect()] == [
        expected for _, expected in DERIVED_CASES
    ]
    reapplied_df = with_derived_columns(derived_df)
    assert reapplied_df.columns == derived_df.columns
    assert [row[3:] for row in reapplied_df.collect()] == [
        expected for _, expected in DERIVED_CASES
    ]


def test_integer_amounts_divide_without_truncation(spark):
    df = spark.sql("SELECT 50000 AS final_salary, 15000 AS total_emi_amt")
    assert with_derived_columns(df).first().debt_to_income_ratio == 0.3


def test_debt_to_income_rounding_matches_spark_round(spark):
    amounts_df = spark.range(-100_000, 100_000).selectExpr(
        "id * IF(id % 7 = 0, 1e9, 1) AS total_emi_amt",
        "4000D * (1 + pmod(id, 11)) AS final_salary",
    )
    derived_df = with_derived_columns(amounts_df)
    assert derived_df.filter(
        "STRING(debt_to_income_ratio) != STRING(round(total_emi_amt / final_salary, 4))"
    ).isEmpty()


def test_column_names_and_thresholds_are_configurable(spark):
    settings = replace(
        DEFAULTS, salary="net pay", mid_salaries=(10, 20), upper_salaries=(21, 30)
    )
    assert (
        with_derived_columns(spark.sql("SELECT 25 AS `net pay`"), settings)
        .first()
        .salary_band_flag
        == "UPPER"
    )


def test_number_parsing_accepts_only_plain_decimal_strings(spark):
    expected = {
        " 41 ": (41.0, 41),
        "+41.0": (41.0, 41),
        "-0.25": (-0.25, None),
        "9007199254740993": (9007199254740992.0, 9007199254740993),
        "9223372036854775808": (2.0**63, None),
        **dict.fromkeys(
            [
                "",
                " ",
                "4+",
                "12,500",
                "NaN",
                "1e3",
                ".5",
                "5.",
                "7\n",
                "\t7",
                "٣",
                "1d",
            ],
            (None, None),
        ),
    }
    strings_df = spark.createDataFrame([(text,) for text in expected], "t string")
    assert {
        row[0]: row[1:]
        for row in strings_df.selectExpr(
            "t", parse_double("t"), parse_long("t")
        ).collect()
    } == expected


def test_literals_round_trip_through_sql_parser(spark):
    strings = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "two\nlines",
        "100%_",
        "बाद में 🙂",
        "",
    ]
    doubles = [0.1, -1e-320, 1.7976931348623157e308, None]
    literals = [*map(text_literal, strings), *map(double_literal, doubles)]
    assert list(spark.range(1).selectExpr(*literals).first()) == strings + doubles


def test_missing_column_raises_unless_default_is_given(spark):
    df = spark.range(1)
    assert df.selectExpr(as_double(df, "age", if_absent="0")).first()[0] == 0
    with pytest.raises(MissingColumnError, match="age"):
        as_double(df, "age")


def test_log_transform_treats_missing_and_negative_amounts_as_zero(spark):
    amounts_df = spark.createDataFrame(
        [(None, 1), (NAN, 2), (-9.0, 3), (math.e - 1, 4)], "fee double, id int"
    )
    log_amounts_df = with_log_amounts(amounts_df, ["fee"])
    assert log_amounts_df.columns == ["id", "log_fee"]
    assert [row.log_fee for row in log_amounts_df.collect()] == pytest.approx(
        [0, 0, 0, 1]
    )


def test_shortened_name_collision_error_lists_both_columns(spark):
    first_col = "credit_limit_on_active_cards_domestic"
    second_col = "credit_limit_on_active_cards_foreign"
    assert shorten_names({first_col: first_col}, 30) == {
        first_col: "credit_limit_on_active_cards_d"
    }
    with pytest.raises(ValueError, match=f"{first_col}.*{second_col}"):
        with_log_amounts(
            spark.sql(f"SELECT 1 AS {first_col}, 2 AS {second_col}"),
            [first_col, second_col],
        )
