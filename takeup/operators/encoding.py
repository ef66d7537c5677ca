"""Feature imputation, scaling, categorical encoding and vector assembly, fitted on the training data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from takeup.functions.names import quoted
from takeup.functions.values import double_literal, as_double
from takeup.operators.joins import LookupTable, estimate_size_bytes
from takeup.operators.medians import exact_medians
from takeup.operators.profiling import (
    COLUMN_NO,
    column_name,
    numeric_summary,
    unpivot_columns,
)
from takeup.operators.ranking import running_totals
from takeup.operators.stages import JsonModel
from takeup.session import run_concurrently
from takeup.sources import files
from takeup.sources.scratch import materialize_with_metrics

FEATURES = "features"

# Models hold all categories in memory. Exceeding this limit raises an error; categories are never dropped.
MAX_MODEL_CATEGORIES = 1_000_000


def _fill_missing_sql(df: DataFrame, name: str, fill: float) -> str:
    return f"coalesce({as_double(df, name)}, {double_literal(fill)})"


def _replace_columns(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in values.items()})


def fill_missing(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Cast the columns in ``fill_values`` to double, replacing null and NaN with each column's fill value."""
    return _replace_columns(
        df,
        {name: _fill_missing_sql(df, name, fill) for name, fill in fill_values.items()},
    )


def column_scales(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str, float | None]]:
    """Return each column's ``mean`` and population standard ``deviation``. Both are None if all values are missing."""
    summaries = {row.column_name: row for row in numeric_summary(df, columns).collect()}
    return {
        name: {
            "mean": summaries[name].mean_value,
            "deviation": summaries[name].std_value,
        }
        for name in columns
    }


def _standardize_sql(value: str, scale: Mapping[str, float | None]) -> str:
    return f"({value} - {double_literal(scale['mean'])}) / {double_literal(scale['deviation'] or 1)}"


def standardize(
    df: DataFrame, scales: Mapping[str, Mapping[str, float | None]]
) -> DataFrame:
    """Centre and scale the columns in ``scales``. Columns fitted with zero variance are only centred."""
    return _replace_columns(
        df,
        {
            name: _standardize_sql(as_double(df, name), scale)
            for name, scale in scales.items()
        },
    )


def _category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = unpivot_columns(
        df, [f"STRING({quoted(name)})" for name in columns]
    ).filter("value IS NOT NULL")
    return unpivoted_df.groupBy(COLUMN_NO, "value").agg(F.count("*").alias("frequency"))


@dataclass(frozen=True)
class CategoryCodes:
    """Zero-based codes for categorical values, ordered by descending frequency with ties in code point order.

    The codes are persisted as a table because columns such as the branch have unbounded cardinality.
    """

    codes: LookupTable
    sizes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], path: str) -> CategoryCodes:
        """Fit the codes on training data and save them to a new directory at ``path``."""
        counts_df, observed_metrics = materialize_with_metrics(
            _category_counts(df, columns).select(
                column_name(columns), "value", "frequency"
            ),
            n_bytes=estimate_size_bytes(),
            **{
                f"size_{i}": F.count_if(F.col("column_name") == name)
                for i, name in enumerate(columns)
            },
        )
        cardinalities = {
            name: observed_metrics[f"size_{i}"] for i, name in enumerate(columns)
        }
        categories_df = counts_df.selectExpr("*", "1L AS n")
        ranked_df = running_totals(
            categories_df,
            ["column_name"],
            ["frequency", "value"],
            ["n"],
            n_rows=sum(cardinalities.values()),
        )
        ranked_df.selectExpr(
            "column_name", "value", "INT(cum_n - 1) AS code"
        ).write.parquet(f"{path}/codes")
        files.write_json(
            df.sparkSession,
            f"{path}/sizes.json",
            {"columns": cardinalities, "n_bytes": observed_metrics["n_bytes"]},
        )
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryCodes:
        """Load the codes saved at ``path``."""
        metadata = files.read_json(spark, f"{path}/sizes.json")
        codes_df = spark.read.schema(
            "column_name string, value string, code int"
        ).parquet(f"{path}/codes")
        return cls(LookupTable(codes_df, metadata["n_bytes"]), metadata["columns"])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_index`` for each column. Null and unseen values share the first unused code."""
        for name, size in self.sizes.items():
            codes_df = self.codes.table.filter(F.col("column_name") == name)
            code_lookup = LookupTable(
                codes_df.selectExpr("value AS _value", "code AS _code"),
                self.codes.n_bytes,
            )
            joined_df = code_lookup.attach(
                df.selectExpr("*", f"STRING({quoted(name)}) AS _value"),
                ["_value"],
                "left",
            )
            df = joined_df.withColumn(
                f"{name}_index", F.coalesce("_code", F.lit(size))
            ).drop("_value", "_code")
        return df


def category_lists(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect the distinct values of each categorical column, most frequent first."""
    counts = _category_counts(df, columns).limit(MAX_MODEL_CATEGORIES + 1).collect()
    categories: dict[str, list[str]] = {name: [] for name in columns}
    for row in sorted(counts, key=lambda row: (-row.frequency, row.value)):
        categories[columns[row[COLUMN_NO]]].append(row.value)
    if len(counts) > MAX_MODEL_CATEGORIES:
        max_cardinality_col = max(categories, key=lambda name: len(categories[name]))
        raise ValueError(
            f"{max_cardinality_col!r} has too many values to be a category; list it in the setting 'free_text'"
        )
    return categories


def _scale_after_imputation(summary: Row, n_rows: int, fill: float) -> dict[str, float]:
    """Derive a column's mean and standard deviation after imputation from the summary of its non-missing values."""
    if not summary.n_values:
        return {"mean": fill, "deviation": 0.0}
    observed_share = summary.n_values / n_rows
    fill_offset = fill - summary.mean_value
    variance = (
        observed_share * summary.std_value**2
        + observed_share * (1 - observed_share) * fill_offset**2
    )
    return {
        "mean": summary.mean_value + (1 - observed_share) * fill_offset,
        "deviation": math.sqrt(variance),
    }


def _with_size_metadata(vector: Column, size: int) -> Column:
    return vector.alias(FEATURES, metadata={"ml_attr": {"num_attrs": size}})


class FeatureEncoderModel(JsonModel):
    """Adds the ``FEATURES`` vector to prepared rows, handling missing values and unseen categories.

    The default encoding targets tree models: numeric features are unscaled and categories are indexed by
    frequency, with null and unseen values last. Trees treat the index as continuous, so they accept any cardinality.
    """

    def for_linear_models(self) -> FeatureEncoderModel:
        """Return a copy that standardises numeric features and one-hot encodes categorical features.

        Null and unseen categories are encoded as all zeros.
        """
        return FeatureEncoderModel(**{**self.getOrDefault(self.state), "linear": True})

    def categories(self) -> dict[str, list[str]]:
        """Return the values of each categorical feature, most frequent first."""
        return {
            feature["name"]: feature["values"] for feature in self.learned("categories")
        }

    def input_columns(self) -> list[str]:
        """Return the prepared columns used to build the feature vector."""
        return [
            *(feature["name"] for feature in self.learned("numbers")),
            *self.categories(),
        ]

    def feature_names(self) -> list[str]:
        """Return the feature names in vector order."""
        if not self.learned("linear"):
            return self.input_columns()
        one_hot_names = [
            f"{name}={value}"
            for name, values in self.categories().items()
            for value in values
        ]
        return [feature["name"] for feature in self.learned("numbers")] + one_hot_names

    def with_parts(self, dataset: DataFrame) -> DataFrame:
        """Add the arrays ``_numbers`` (imputed, and standardised for linear models) and ``_ranks`` (category indices)."""
        numeric_exprs = [
            _fill_missing_sql(dataset, feature["name"], feature["fill"])
            for feature in self.learned("numbers")
        ]
        if self.learned("linear"):
            numeric_exprs = list(
                map(_standardize_sql, numeric_exprs, self.learned("numbers"))
            )
        indexed_df = dataset
        index_exprs = ["0D"] * len(self.categories())
        for i, (name, values) in enumerate(self.categories().items()):
            if values:
                index_exprs[i], string_col = f"_rank_{i}", F.col(quoted(name)).cast(
                    "string"
                )
                indexer = StringIndexerModel.from_labels(
                    values, "_text", index_exprs[i], handleInvalid="keep"
                )
                indexed_df = indexer.transform(
                    indexed_df.withColumn("_text", string_col)
                )
        return indexed_df.selectExpr(
            *map(quoted, dataset.columns),
            f"CAST(array({', '.join(numeric_exprs)}) AS ARRAY<DOUBLE>) AS _numbers",
            f"CAST(array({', '.join(index_exprs)}) AS ARRAY<DOUBLE>) AS _ranks",
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        arrays_df = self.with_parts(dataset)
        original_cols = [quoted(name) for name in dataset.columns]
        size = len(self.feature_names())
        if not self.learned("linear"):
            return arrays_df.select(
                *original_cols,
                _with_size_metadata(
                    array_to_vector(F.concat("_numbers", "_ranks")), size
                ),
            )

        category_specs = {
            f"_code_{i}": (i, len(values))
            for i, values in enumerate(self.categories().values())
            if values
        }
        index_cols = [
            F.col("_ranks")[i].alias(
                name,
                metadata={"ml_attr": {"type": "nominal", "num_vals": n_values + 1}},
            )
            for name, (i, n_values) in category_specs.items()
        ]
        indexed_df = arrays_df.select(
            "*",
            _with_size_metadata(
                array_to_vector(F.col("_numbers")), len(self.learned("numbers"))
            ),
            *index_cols,
        )
        if not category_specs:
            return indexed_df.select(*original_cols, FEATURES)
        one_hot_cols = [f"{name}_flags" for name in category_specs]
        one_hot_df = (
            OneHotEncoder(inputCols=list(category_specs), outputCols=one_hot_cols)
            .fit(indexed_df)
            .transform(indexed_df)
        )
        assembled_df = VectorAssembler(
            inputCols=[FEATURES, *one_hot_cols], outputCol="_slots"
        ).transform(one_hot_df)
        return assembled_df.select(
            *original_cols, _with_size_metadata(F.col("_slots"), size)
        )


class FeatureEncoder(Estimator):
    """Learns the median and scale of each numeric feature, and the distinct values of each categorical feature.

    Pass ``n_rows``, the training row count, to avoid extra scans to count the data.
    """

    def __init__(
        self,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
        n_rows: int | None = None,
    ):
        super().__init__()
        self._numeric = numeric_cols
        self._text = categorical_cols
        self._n_rows = n_rows

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        if not self._numeric and not self._text:
            raise ValueError("no usable feature is left to train on")
        n_rows = dataset.count() if self._n_rows is None else self._n_rows
        medians, summaries, categories = run_concurrently(
            dataset.sparkSession,
            [
                lambda: exact_medians(dataset, self._numeric, n_rows),
                lambda: {
                    row.column_name: row
                    for row in numeric_summary(dataset, self._numeric).collect()
                },
                lambda: category_lists(dataset, self._text),
            ],
        )
        return FeatureEncoderModel(
            numbers=[
                {
                    "name": name,
                    "fill": median,
                    **_scale_after_imputation(summaries[name], n_rows, median),
                }
                for name, median in medians.items()
            ],
            categories=[
                {"name": name, "values": values} for name, values in categories.items()
            ],
            linear=False,
        )
