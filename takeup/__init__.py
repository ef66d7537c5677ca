"""Loan-offer response modelling on Spark: load, profile, prepare, train, score and evaluate."""

from takeup.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
