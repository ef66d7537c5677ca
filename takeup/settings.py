"""Configurable column names and business thresholds, so another lender's data needs no code changes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any


@dataclass(frozen=True)
class Settings:
    """Job configuration for a customer table. Column names are matched case-insensitively."""

    # Columns with a fixed role. All others are discovered from the data.
    id_column: str = "dummy_id"
    label: str = "response"
    age: str = "age"
    offer_amount: str = "offer_amt"
    interest_rate: str = "final_irr"
    obligation_ratio: str = "foir"
    salary: str = "final_salary"
    instalments: str = "total_emi_amt"
    tenure_months: str = "vintage"
    tenure_days: str = "vintage_days"
    segment: str = "ntb_tag"
    branch: str = "branch_code"
    delivered_on: str = "batch_date"
    extracted_at: str = "extracted_at"
    reported_at: str = "reported_at"

    # Lending rules. Ranges are inclusive.
    eligible_ages: tuple[float, float] = (18, 80)
    eligible_rates: tuple[float, float] = (0, 50)
    high_obligation_ratio: float = 70
    mid_salaries: tuple[float, float] = (30_000, 60_000)
    upper_salaries: tuple[float, float] = (60_001, 120_000)
    established_days: tuple[float, float] = (180, 720)

    # Feature selection. A column is dropped or log-transformed only when it strictly exceeds a threshold.
    max_tenure_correlation: float = 0.9
    max_correlation: float = 0.95
    max_missing_share: float = 0.5
    money_keywords: tuple[str, ...] = ("amt", "salary", "invest", "emi", "credit")
    max_code_values: int = 5
    max_name_length: int = 30

    # String columns to parse as numbers even if most of their values are non-numeric.
    numeric_text: tuple[str, ...] = ()

    # Free-text columns, such as notes, that are passed through but not used as features.
    free_text: tuple[str, ...] = ()

    # Training and scoring.
    validation_share: float = 0.2
    threshold: float = 0.5
    seed: int = 42

    @property
    def row_keys(self) -> tuple[str, ...]:
        """Customer ID, batch date and extraction time columns. They are passed through, never used as features."""
        return (self.id_column, self.delivered_on, self.extracted_at)

    @classmethod
    def from_json(cls, overrides: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON. Omitted fields keep their defaults."""
        if unknown_keys := sorted(
            set(overrides) - {field.name for field in fields(cls)}
        ):
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        return cls(
            **{
                name: tuple(v) if isinstance(v, list) else v
                for name, v in overrides.items()
            }
        )


DEFAULTS = Settings()
