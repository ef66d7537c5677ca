"""Row-level lending rules: customer eligibility, indebtedness and derived features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from takeup.functions.names import columns_except, quoted, require_field, shorten_names
from takeup.functions.values import log_amount, as_double
from takeup.settings import DEFAULTS, Settings

LOG_PREFIX = "log_"

# Derived columns used for reporting. Models use the underlying numeric columns instead.
BAND_COLUMNS = ("salary_band_flag", "vintage_bucket")


def _as_numeric(df: DataFrame, name: str) -> Column:
    """Parse a string column as a double. Numeric columns are left uncast to allow predicate pushdown."""
    is_string = isinstance(require_field(df, name).dataType, StringType)
    return F.expr(as_double(df, name) if is_string else quoted(name))


def is_eligible(df: DataFrame, settings: Settings = DEFAULTS) -> Column:
    """Check whether age, offer amount and interest rate are within policy. False or null if any is missing."""
    amount = _as_numeric(df, settings.offer_amount)
    return (
        _as_numeric(df, settings.age).between(*settings.eligible_ages)
        & _as_numeric(df, settings.interest_rate).between(*settings.eligible_rates)
        & (amount > 0)
        & ~F.isnan(amount)
    )


def is_heavily_indebted(df: DataFrame, settings: Settings = DEFAULTS) -> Column:
    """Check whether the fixed-obligation-to-income ratio exceeds the configured threshold."""
    return (
        F.expr(as_double(df, settings.obligation_ratio))
        > settings.high_obligation_ratio
    )


def _fast_round(value: Column, decimals: int) -> Column:
    """Round like ``round``, but use its slow decimal string conversion only for values that are near a tie or huge."""
    scaled = value * 10.0**decimals
    use_fast_path = (F.abs(scaled - F.rint(scaled)) < 0.499) & (F.abs(scaled) < 1e11)
    return F.when(use_fast_path, F.rint(scaled) / 10.0**decimals + 0.0).otherwise(
        F.round(value, decimals)
    )


def debt_to_income_ratio(instalments: Column, salary: Column) -> Column:
    """Return instalments divided by salary to four decimal places, or -1 if salary is null or not positive."""
    return F.when(
        salary > 0, _fast_round(F.try_divide(instalments, salary), 4)
    ).otherwise(-1.0)


def no_salary_flag(salary: Column) -> Column:
    """Return 1 if salary is zero or negative, otherwise 0. A null salary is not flagged."""
    return F.when(salary <= 0, 1).otherwise(0)


def salary_band(salary: Column, settings: Settings = DEFAULTS) -> Column:
    """Bucket salary into LOW, MID or UPPER. All other values, including null, map to HIGH."""
    return (
        F.when(salary < settings.mid_salaries[0], "LOW")
        .when(salary.between(*settings.mid_salaries), "MID")
        .when(salary.between(*settings.upper_salaries), "UPPER")
        .otherwise("HIGH")
    )


def tenure_bucket(tenure_days: Column, settings: Settings = DEFAULTS) -> Column:
    """Bucket tenure into NEW or ESTABLISHED. All other values, including null, map to MATURE."""
    return (
        F.when(tenure_days < settings.established_days[0], "NEW")
        .when(tenure_days.between(*settings.established_days), "ESTABLISHED")
        .otherwise("MATURE")
    )


def with_derived_columns(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add or recompute the four derived columns. Missing input columns are treated as null."""
    salary, instalments, tenure_days = (
        F.expr(as_double(df, name, if_absent="NULL"))
        for name in (settings.salary, settings.instalments, settings.tenure_days)
    )
    return df.withColumns(
        {
            "debt_to_income_ratio": debt_to_income_ratio(instalments, salary),
            "no_salary_flag": no_salary_flag(salary),
            "salary_band_flag": salary_band(salary, settings),
            "vintage_bucket": tenure_bucket(tenure_days, settings),
        }
    )


def with_log_amounts(
    df: DataFrame, amount_cols: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace long-tailed amount columns with trailing ``log_<name>`` columns, and truncate all column names."""
    other_cols = columns_except(df, *amount_cols)
    aliases = shorten_names(
        {name: name for name in other_cols}
        | {name: LOG_PREFIX + name for name in amount_cols},
        settings.max_name_length,
    )
    return df.selectExpr(
        *[f"{quoted(name)} AS {quoted(aliases[name])}" for name in other_cols],
        *[
            f"{log_amount(as_double(df, name))} AS {quoted(aliases[name])}"
            for name in amount_cols
        ],
    )
