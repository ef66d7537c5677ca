"""Feature engineering, selection, imputation and encoding, and the train/validation split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takeup.functions.classification import has_label
from takeup.functions.lending import (
    BAND_COLUMNS,
    with_derived_columns,
    with_log_amounts,
)
from takeup.functions.names import (
    columns_except,
    quoted,
    shared_numeric_columns,
    text_columns,
)
from takeup.operators import encoding, profiling, sampling
from takeup.operators.medians import exact_medians
from takeup.operators.preparation import Preparation
from takeup.operators.selection import dropped_columns_by_reason, evaluate_columns
from takeup.plans.prepare import (
    STAGE,
    load_preparation,
    read_prepared,
    run_preparation,
    save_preparation,
)
from takeup.plans.train import describe_run
from takeup.plans.workspace import Workspace
from takeup.session import run_concurrently
from takeup.settings import DEFAULTS
from takeup.sources import files
from takeup.sources.scratch import scratch_folder
from takeup.sources.tables import literal_table, read_table, store_table, table_path

ID, LABEL = DEFAULTS.id_column, DEFAULTS.label

MONEY_COLUMNS = (
    "final_salary",
    "total_emi_amt",
    "offer_amt",
    "sanctioned_credit_limit_on_active_cards",
    "avg_balance_amt",
    "investment_value",
)
CATEGORY_COLUMNS = ("branch_code", "occupation", "channel", "city_tier")


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each training row's debt-to-income ratio, no-salary flag, salary band and tenure bucket."""
    derived_df = with_derived_columns(read_table(spark, data_dir, "offers_train"))
    return derived_df.select(
        ID, "debt_to_income_ratio", "no_salary_flag", *BAND_COLUMNS
    )


def coerce_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which string columns in the training table hold numbers, and how many values casting would lose."""
    train_df = read_table(spark, data_dir, "offers_train")
    return profiling.text_profile(train_df, text_columns(train_df)).drop("is_constant")


def monetary_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the long-tailed monetary columns of the training table."""
    return with_log_amounts(
        read_table(spark, data_dir, "offers_train").select(ID, *MONEY_COLUMNS),
        MONEY_COLUMNS,
    )


def fit_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the preparation model, and report which columns it keeps, drops or log-transforms."""
    preparation = Preparation().fit(read_table(spark, data_dir, "offers_train"))
    save_preparation(spark, preparation, scratch_folder(spark, "preparation"))
    output_by_source = {
        d.name: (name, position)
        for position, (name, d) in enumerate(preparation.kept().items(), 1)
    }
    return literal_table(
        spark,
        [
            (
                d.name,
                d.is_constant,
                d.is_sparse,
                d.correlated_with is not None,
                d.is_logged,
                *output_by_source.get(d.name, ()),
            )
            for d in preparation.verdicts()
        ],
        "source_column string, is_constant boolean, is_sparse boolean, is_correlated boolean, is_logged boolean, "
        "final_name string, final_position int",
    )


def wide_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table without constant, sparse or highly correlated columns, and report the drop reasons."""
    wide_df = read_table(spark, data_dir, "offers_wide")
    output_dir = scratch_folder(spark, "selection")
    decisions = evaluate_columns(wide_df, columns_except(wide_df, ID, LABEL))
    store_table(
        wide_df.drop(*[d.name for d in decisions if not d.is_kept]),
        "offers_wide_pruned",
        output_dir,
    )
    files.write_json(
        spark, f"{output_dir}/drop_lists.json", dropped_columns_by_reason(decisions)
    )
    return literal_table(
        spark,
        [
            (d.name, d.is_constant, d.is_sparse, d.correlated_with, d.is_kept)
            for d in decisions
        ],
        "column_name string, is_constant boolean, is_sparse boolean, correlated_with string, is_kept boolean",
    )


def apply_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved preparation model to the out-of-time table, write it, and return its features unpivoted."""
    output_dir = scratch_folder(spark, "preparation")
    save_preparation(
        spark,
        Preparation().fit(read_table(spark, data_dir, "offers_train")),
        output_dir,
    )
    preparation = load_preparation(spark, output_dir)
    oot_df = read_table(spark, data_dir, "offers_oot")
    prepared_df = store_table(
        preparation.transform(oot_df), "offers_oot_prepared", output_dir
    )

    selected_columns = preparation.kept()
    if not selected_columns:
        return literal_table(
            spark,
            [],
            f"{ID} bigint, column_name string, num_value double, text_value string",
        )
    value_exprs = [
        (
            f"named_struct('num_value', {quoted(name)}, 'text_value', STRING(NULL))"
            if decision.is_numeric
            else f"named_struct('num_value', DOUBLE(NULL), 'text_value', {quoted(name)})"
        )
        for name, decision in selected_columns.items()
    ]
    return profiling.unpivot_columns(prepared_df, value_exprs, ID).select(
        ID, profiling.column_name(list(selected_columns)), "value.*"
    )


def prepare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job and profile every column of its training and out-of-time outputs."""
    workspace = Workspace(spark, scratch_folder(spark, "workspace"))
    run_preparation(
        workspace,
        table_path(data_dir, "offers_train"),
        table_path(data_dir, "offers_oot"),
    )

    def profile_dataset(dataset: str) -> DataFrame:
        prepared_df = read_prepared(spark, workspace.last_run(STAGE), dataset)
        return profiling.describe_columns(
            prepared_df, columns_except(prepared_df, ID)
        ).select(F.lit(dataset).alias("dataset"), "*")

    return profile_dataset("train").union(profile_dataset("oot"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled training rows 80/20 into 'train' and 'validation', stratified by class as in the training job."""
    return sampling.stratified_split(
        read_table(spark, data_dir, "offers_train").select(ID, LABEL)
    ).drop(sampling.RANDOM_KEY)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's train and validation row counts and its balanced weight in the train subset."""
    class_counts = sampling.class_sizes(
        read_table(spark, data_dir, "offers_train"), LABEL
    )
    validation_counts = sampling.validation_quotas(
        class_counts, DEFAULTS.validation_share
    )
    train_counts = {
        label: n_rows - validation_counts[label]
        for label, n_rows in class_counts.items()
    }
    weights = sampling.balanced_weights(train_counts)
    return literal_table(
        spark,
        [
            (
                label,
                n_rows,
                train_counts[label],
                validation_counts[label],
                weights.get(label),
            )
            for label, n_rows in class_counts.items()
        ],
        "response bigint, n_rows bigint, n_train bigint, n_validation bigint, weight double",
    )


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the exact training medians and use them to impute missing numeric values in the out-of-time data."""
    train_df = read_table(spark, data_dir, "offers_train")
    oot_df = read_table(spark, data_dir, "offers_oot")
    medians = exact_medians(
        train_df, shared_numeric_columns(train_df, oot_df, ID, LABEL)
    )
    files.write_json(
        spark, f"{scratch_folder(spark, 'encoding')}/medians.json", medians
    )
    return encoding.fill_missing(oot_df.select(ID, *medians), medians)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training means and standard deviations and use them to standardise out-of-time numeric features."""
    train_df = read_table(spark, data_dir, "offers_train")
    oot_df = read_table(spark, data_dir, "offers_oot")
    scales = encoding.column_scales(
        train_df, shared_numeric_columns(train_df, oot_df, ID, LABEL)
    )
    files.write_json(spark, f"{scratch_folder(spark, 'encoding')}/scales.json", scales)
    return encoding.standardize(oot_df.select(ID, *scales), scales)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save category indices fitted on the training data, and encode the out-of-time rows without dropping any."""
    train_df = read_table(spark, data_dir, "offers_train")
    oot_df = read_table(spark, data_dir, "offers_oot")
    encoder = encoding.CategoryCodes.fit(
        train_df, CATEGORY_COLUMNS, scratch_folder(spark, "categories")
    )
    return encoder.transform(oot_df.select(ID, *CATEGORY_COLUMNS)).drop(
        *CATEGORY_COLUMNS
    )


def features_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prepared features that still contain nulls in the labelled training rows and will be imputed."""
    train_df = read_table(spark, data_dir, "offers_train")
    preparation = Preparation().fit(train_df)
    return preparation.gaps(preparation.transform(train_df.filter(has_label(LABEL))))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the logistic model's out-of-time feature vectors: prepared, imputed, standardised and one-hot encoded.

    Each branch adds a dimension, so vectors are returned in sparse form as indices (``slots``) and ``values``.
    """
    train_df = read_table(spark, data_dir, "offers_train")
    oot_df = read_table(spark, data_dir, "offers_oot")
    preparation = Preparation().fit(train_df)
    labelled_df = preparation.transform(train_df.filter(has_label(LABEL)))
    encoder = encoding.FeatureEncoder(
        preparation.numeric_features(), preparation.text_features()
    ).fit(labelled_df)
    encoded_df = encoder.for_linear_models().transform(preparation.transform(oot_df))
    vectors_df = encoded_df.select(
        ID, F.unwrap_udt(encoding.FEATURES).alias("vector")
    ).select(ID, "vector.*")
    return vectors_df.selectExpr(
        ID, "coalesce(indices, sequence(0, size(values) - 1)) AS slots", "values"
    )


def run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the expected shapes of a run's training, validation and out-of-time feature matrices."""
    train_df = read_table(spark, data_dir, "offers_train")
    oot_df = read_table(spark, data_dir, "offers_oot")
    preparation, class_counts, n_oot = run_concurrently(
        spark,
        [
            lambda: Preparation().fit(train_df),
            lambda: sampling.class_sizes(train_df, LABEL),
            oot_df.filter(has_label(LABEL)).count,
        ],
    )
    n_validation = sum(
        sampling.validation_quotas(class_counts, DEFAULTS.validation_share).values()
    )
    row_counts = {
        "Train": sum(class_counts.values()) - n_validation,
        "Validation": n_validation,
        "OOT": n_oot,
    }
    files.write_json(
        spark,
        f"{scratch_folder(spark, 'run')}/metadata.json",
        describe_run(preparation, row_counts),
    )

    n_numeric = len(preparation.numeric_features())
    n_text = len(preparation.text_features())
    return literal_table(
        spark,
        [
            (dataset, n_rows, n_numeric + n_text, n_numeric, n_text)
            for dataset, n_rows in row_counts.items()
        ],
        "dataset string, n_rows bigint, n_features int, n_numeric int, n_text int",
    )
