"""Exploratory profiling of the customer tables before model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takeup.functions.lending import is_eligible
from takeup.functions.names import (
    columns_except,
    numeric_columns,
    shared_numeric_columns,
)
from takeup.operators import correlation, profiling, sketches
from takeup.operators.deciles import decile_bands
from takeup.operators.diagnostics import run_checks, run_sql_checks, standard_checks
from takeup.operators.evaluation import compute_separation_metrics
from takeup.operators.profiling import COLUMN_NO, column_name
from takeup.settings import DEFAULTS
from takeup.sources.tables import read_table

ID, LABEL = DEFAULTS.id_column, DEFAULTS.label

SEGMENT_COLUMNS = ("ntb_tag", "occupation", "channel", "city_tier", "branch_code")
TENURE_SAMPLE_ROWS = 30_000

# Analyst-defined checks to run before training. The last one fails if the out-of-time table lacks its column.
ANALYST_CHECKS = {
    "repeated_customers": """
        SELECT count(*) AS customers, coalesce(sum(n - 1), 0) AS surplus_rows
        FROM (SELECT count(*) AS n FROM offers_train GROUP BY dummy_id HAVING n > 1)""",
    "conflicting_responses": """
        SELECT dummy_id FROM offers_train GROUP BY dummy_id HAVING min(response) < max(response)""",
    "customers_in_both_samples": """
        SELECT count(*) AS customers
        FROM (SELECT DISTINCT dummy_id FROM offers_train)
        JOIN (SELECT DISTINCT dummy_id FROM offers_oot) USING (dummy_id)""",
    "channels_unseen_in_training": """
        SELECT channel, count(*) AS n_rows
        FROM (SELECT channel, true AS is_train FROM offers_train UNION ALL SELECT channel, false FROM offers_oot)
        GROUP BY channel HAVING NOT bool_or(is_train)""",
    "remittances_out_of_time": "SELECT avg(remittance_count_12m) AS mean FROM offers_oot",
}


def run_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven standard diagnostics on the raw training table and return one row per metric."""
    train_df = read_table(spark, data_dir, "offers_train")
    return run_checks(train_df, standard_checks(train_df)).findings


def user_sql_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyst-defined SQL checks. A failed check is reported with its error, and the rest still run."""
    for name in ("offers_train", "offers_oot"):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return run_sql_checks(spark, ANALYST_CHECKS)


def eligible_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows that meet the eligibility rules for age, offer amount and interest rate."""
    train_df = read_table(spark, data_dir, "offers_train")
    return train_df.filter(is_eligible(train_df)).select(
        ID, "branch_code", "age", "offer_amt", "final_irr", LABEL
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per feature in the wide table and flag columns that are too sparse to use."""
    wide_df = read_table(spark, data_dir, "offers_wide")
    return profiling.missing_counts(
        wide_df, columns_except(wide_df, ID, LABEL)
    ).withColumns(
        {
            "missing_pct": F.expr("try_divide(100D * n_missing, n_rows)"),
            "is_sparse": F.col("n_missing")
            > DEFAULTS.max_missing_share * F.col("n_rows"),
        }
    )


def numeric_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and standard deviation of each numeric training column to spot invalid values."""
    train_df = read_table(spark, data_dir, "offers_train")
    return profiling.numeric_summary(train_df, numeric_columns(train_df, ID))


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each training column and flag constant columns."""
    train_df = read_table(spark, data_dir, "offers_train")
    return profiling.distinct_counts(train_df, train_df.columns).selectExpr(
        "*", "n_distinct <= 1 AS is_constant"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinalities in both training tables without shuffling their rows. Small counts are exact."""

    def estimate_cardinality(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        return sketches.approx_distinct_counts(df, df.columns).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    counts_df = estimate_cardinality("offers_train").union(
        estimate_cardinality("offers_wide")
    )
    return counts_df.selectExpr(
        "*", "approx_distinct <= 1 AS is_constant", "approx_distinct > 5 AS over_five"
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each feature in the wide table for imputation, to a rank error of 0.1%."""
    wide_df = read_table(spark, data_dir, "offers_wide")
    return sketches.approx_medians(wide_df, columns_except(wide_df, ID, LABEL))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count and response rate by new-to-bank tag, occupation, channel, city tier and branch."""
    return profiling.segment_profile(
        read_table(spark, data_dir, "offers_train"), SEGMENT_COLUMNS
    )


def band_response_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count and response rate by salary band and tenure bucket for training and out-of-time data."""
    train_df, oot_df = (
        read_table(spark, data_dir, f"offers_{name}").withColumn("dataset", F.lit(name))
        for name in ("train", "oot")
    )
    return profiling.band_response_grid(
        train_df.unionByName(oot_df, allowMissingColumns=True), ["dataset"]
    )


def _is_tenure_redundant() -> Column:
    return F.coalesce(
        F.col("correlation") > DEFAULTS.max_tenure_correlation, F.lit(False)
    )


def vintage_pair_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether tenure in months is redundant with tenure in days, using their correlation over all rows."""
    train_df = read_table(spark, data_dir, "offers_train")
    corr_df = correlation.pair_correlation(
        train_df, DEFAULTS.tenure_months, DEFAULTS.tenure_days
    )
    return corr_df.withColumn("drop_vintage", _is_tenure_redundant())


def sampled_vintage_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tenure redundancy check on a reproducible random sample of at most 30,000 rows."""
    train_df = read_table(spark, data_dir, "offers_train")
    corr_df = correlation.sampled_pair_correlation(
        train_df,
        DEFAULTS.tenure_months,
        DEFAULTS.tenure_days,
        TENURE_SAMPLE_ROWS,
        DEFAULTS.seed,
    )
    return corr_df.withColumn("drop_vintage", _is_tenure_redundant())


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute pairwise correlations of the numeric training features."""
    train_df = read_table(spark, data_dir, "offers_train")
    return correlation.correlation_matrix(
        train_df, numeric_columns(train_df, ID, LABEL)
    )


def wide_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute pairwise correlations of the wide table's features, which contain missing values."""
    wide_df = read_table(spark, data_dir, "offers_wide")
    return correlation.correlation_matrix(wide_df, columns_except(wide_df, ID, LABEL))


def train_oot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in missing rates, means and ranges from the training table to the out-of-time table."""
    train_df = read_table(spark, data_dir, "offers_train")
    oot_df = read_table(spark, data_dir, "offers_oot")
    return profiling.compute_drift(
        train_df, oot_df, shared_numeric_columns(train_df, oot_df, ID)
    )


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute univariate AUC and KS for each numeric feature to find strong predictors and target leakage."""
    train_df = read_table(spark, data_dir, "offers_train")
    columns = numeric_columns(train_df, ID, LABEL)
    curves_df = profiling.pad_missing_columns(
        profiling.feature_score_curves(train_df, columns, LABEL), columns
    )
    return compute_separation_metrics(curves_df, [COLUMN_NO]).select(
        column_name(columns), "n_rows", "auc", "ks"
    )


def feature_decile_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response rate by decile of each numeric feature to show its relationship with the label."""
    train_df = read_table(spark, data_dir, "offers_train")
    columns = numeric_columns(train_df, ID, LABEL)
    deciles_df = decile_bands(
        profiling.feature_score_curves(train_df, columns, LABEL), [COLUMN_NO]
    )
    rate = F.expr("responders / cnt AS response_rate")
    return deciles_df.select(
        column_name(columns),
        "decile",
        "cnt",
        "min_value",
        "max_value",
        "responders",
        rate,
    )
