"""Feature preparation for raw customer rows, fitted once on training data and reapplied to any input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from takeup.functions.lending import BAND_COLUMNS, LOG_PREFIX, with_derived_columns
from takeup.functions.names import (
    columns_except,
    existing_columns,
    find_field,
    quoted,
    shorten_names,
)
from takeup.functions.values import log_amount, as_double
from takeup.operators.profiling import missing_counts
from takeup.operators.selection import (
    ColumnDecision,
    dropped_columns_by_reason,
    evaluate_columns,
)
from takeup.operators.stages import JsonModel
from takeup.settings import DEFAULTS, Settings


class PreparationModel(JsonModel):
    """Conforms any DataFrame to the training feature schema in a single projection.

    The output has the row keys, the features in training order, and the label if the input has one.
    Numeric features are doubles. Features absent from the input default to 0, and other columns are dropped.
    A row's output does not depend on the other rows in its batch.
    """

    @property
    def settings(self) -> Settings:
        """The settings used to fit this model."""
        return Settings.from_json(self.learned("settings"))

    def verdicts(self) -> list[ColumnDecision]:
        """Return the decision for each training column, in schema order."""
        return [ColumnDecision(**fields) for fields in self.learned("verdicts")]

    def kept(self) -> dict[str, ColumnDecision]:
        """Return the decisions for the selected columns, keyed by final name, in output order."""
        decisions_by_name = {decision.name: decision for decision in self.verdicts()}
        return {
            final_name: decisions_by_name[source_name]
            for source_name, final_name in self.learned("final_names")
        }

    def numeric_features(self) -> list[str]:
        """Return the final names of the numeric features."""
        return [name for name, decision in self.kept().items() if decision.is_numeric]

    def text_features(self) -> list[str]:
        """Return the final names of the text features, excluding reporting bands and free-text columns."""
        excluded = {name.lower() for name in (*BAND_COLUMNS, *self.settings.free_text)}
        return [
            name
            for name, d in self.kept().items()
            if not d.is_numeric and d.name.lower() not in excluded
        ]

    def decisions(self) -> dict[str, list[str]]:
        """Return a human-readable summary that lists column names by decision."""
        column_decisions = self.verdicts()
        return {
            **dropped_columns_by_reason(column_decisions),
            "redundant": self.learned("redundant"),
            "converted": [d.name for d in column_decisions if d.is_converted],
            "logged": [d.name for d in column_decisions if d.is_logged],
            "final_columns": list(self.kept()),
        }

    def gaps(self, prepared_df: DataFrame) -> DataFrame:
        """Return ``column_name``, ``n_rows`` and ``n_missing`` for each prepared feature with missing values."""
        return missing_counts(
            prepared_df, self.numeric_features() + self.text_features()
        ).filter("n_missing > 0")

    def prepare(
        self, customers: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Prepare features as ``transform`` does, also keeping ``passthrough_cols`` unchanged."""
        settings = self.settings
        derived_df = with_derived_columns(customers, settings)

        def build_feature_expr(decision: ColumnDecision) -> str:
            if not decision.is_numeric:
                return f"STRING({quoted(decision.name) if find_field(derived_df, decision.name) else 0})"
            amount = as_double(derived_df, decision.name, if_absent="0")
            return log_amount(amount) if decision.is_logged else amount

        return derived_df.selectExpr(
            *map(
                quoted,
                [*existing_columns(customers, settings.row_keys), *passthrough_cols],
            ),
            *[
                f"{build_feature_expr(decision)} AS {quoted(name)}"
                for name, decision in self.kept().items()
            ],
            *map(quoted, existing_columns(customers, [settings.label])),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.prepare(dataset)


class Preparation(Estimator):
    """Learns which columns to convert, drop, log-transform and rename. Row keys and the label are excluded."""

    def __init__(self, settings: Settings = DEFAULTS):
        super().__init__()
        self._settings = settings

    def _fit(self, dataset: DataFrame) -> PreparationModel:
        settings = self._settings
        derived_df = with_derived_columns(dataset, settings)
        candidates = columns_except(derived_df, *settings.row_keys, settings.label)
        decisions = evaluate_columns(derived_df, candidates, settings)

        unchanged_names = {
            d.name: d.name for d in decisions if d.is_kept and not d.is_logged
        }
        log_names = {d.name: LOG_PREFIX + d.name for d in decisions if d.is_logged}
        return PreparationModel(
            settings=asdict(settings),
            verdicts=[asdict(decision) for decision in decisions],
            redundant=sorted(
                set(candidates) - {decision.name for decision in decisions}
            ),
            final_names=list(
                shorten_names(
                    unchanged_names | log_names, settings.max_name_length
                ).items()
            ),
        )
