"""Feature selection: decide which training columns to convert to numeric, drop or log-transform."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from takeup.functions.names import existing_columns, numeric_columns, quoted
from takeup.functions.values import as_double
from takeup.operators.correlation import pairwise_correlations
from takeup.operators.profiling import text_profile
from takeup.operators.sketches import approx_distinct_counts
from takeup.session import run_concurrently
from takeup.settings import DEFAULTS, Settings


@dataclass(frozen=True)
class ColumnDecision:
    """The feature selection result for one column of the training data."""

    name: str
    is_numeric: bool
    is_converted: bool
    is_constant: bool
    is_sparse: bool
    correlated_with: str | None
    is_money: bool

    @property
    def is_kept(self) -> bool:
        return not (
            self.is_constant or self.is_sparse or self.correlated_with is not None
        )

    @property
    def is_logged(self) -> bool:
        return self.is_kept and self.is_money


def _has_money_name(name: str, settings: Settings) -> bool:
    short_name = name[: settings.max_name_length].lower()
    return any(keyword.lower() in short_name for keyword in settings.money_keywords)


def _collect_text_profiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    return {row.column_name: row for row in text_profile(df, columns).collect()}


def _find_money_columns(
    df: DataFrame, numeric: Sequence[str], settings: Settings
) -> set[str]:
    """Return the columns that match a money keyword and have too many distinct values to be categorical codes."""
    candidates = [name for name in numeric if _has_money_name(name, settings)]
    if not candidates:
        return set()
    amounts = df.selectExpr(
        *[f"{as_double(df, name)} AS {quoted(name)}" for name in candidates]
    )
    counts = approx_distinct_counts(
        amounts, candidates, exact_up_to=settings.max_code_values + 1
    )
    return {name for name, n in counts.collect() if n > settings.max_code_values}


def _find_correlated_pairs(
    df: DataFrame, columns: Sequence[str], settings: Settings
) -> dict[tuple[str, str], Row]:
    """Return the highly correlated pairs and each column's self-pair, in column order."""
    threshold = min(settings.max_correlation, settings.max_tenure_correlation)
    pairs = pairwise_correlations(df, columns).filter(
        F.expr("a = b") | (F.abs("correlation") > threshold)
    )
    return {
        (columns[pair.a], columns[pair.b]): pair for pair in sorted(pairs.collect())
    }


def evaluate_columns(
    df: DataFrame, columns: Sequence[str], settings: Settings = DEFAULTS
) -> list[ColumnDecision]:
    """Return a decision for each of ``columns``, evaluated before any column is dropped.

    Mostly numeric string columns are treated as numeric. ``correlated_with`` is the first earlier column that
    exceeds the correlation threshold, even if that column is also dropped. If tenure in months is redundant with
    tenure in days, it is omitted from the result and does not affect the other decisions.
    """
    spark = df.sparkSession
    typed_numeric = set(numeric_columns(df))
    non_numeric = [name for name in columns if name not in typed_numeric]
    n_rows, profiles = run_concurrently(
        spark, [df.count, lambda: _collect_text_profiles(df, non_numeric)]
    )
    always_numeric = typed_numeric.union(existing_columns(df, settings.numeric_text))
    numeric = [
        name
        for name in columns
        if name in always_numeric or profiles[name].is_converted
    ]
    pairs, money_columns = run_concurrently(
        spark,
        [
            lambda: _find_correlated_pairs(df, numeric, settings),
            lambda: _find_money_columns(df, numeric, settings),
        ],
    )

    tenure = tuple(existing_columns(df, (settings.tenure_months, settings.tenure_days)))
    tenure_pair = pairs.get(tenure) or pairs.get(tenure[::-1])
    redundant = (
        tenure[0]
        if tenure_pair and tenure_pair.correlation > settings.max_tenure_correlation
        else None
    )

    correlated_with: dict[str, str] = {}
    for (earlier, later), pair in pairs.items():
        if (
            earlier not in (later, redundant)
            and abs(pair.correlation) > settings.max_correlation
        ):
            correlated_with.setdefault(later, earlier)

    def build_decision(name: str) -> ColumnDecision:
        self_pair = pairs.get((name, name))
        n_values = self_pair.n_pairs if self_pair else profiles[name].n_values
        return ColumnDecision(
            name=name,
            is_numeric=self_pair is not None,
            is_converted=self_pair is not None and name in profiles,
            is_constant=(
                self_pair.correlation is None
                if self_pair
                else profiles[name].is_constant
            ),
            is_sparse=n_rows - n_values > settings.max_missing_share * n_rows,
            correlated_with=correlated_with.get(name),
            is_money=name in money_columns,
        )

    return [build_decision(name) for name in columns if name != redundant]


def dropped_columns_by_reason(
    decisions: Sequence[ColumnDecision],
) -> dict[str, list[str]]:
    """Group the dropped columns by reason. A column can appear under several reasons."""
    return {
        "constant": [d.name for d in decisions if d.is_constant],
        "sparse": [d.name for d in decisions if d.is_sparse],
        "correlated": [d.name for d in decisions if d.correlated_with is not None],
    }
