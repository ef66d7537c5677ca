"""Transformations and estimators over DataFrames, independent of where the data is stored."""
