"""Readers and writers for tables, CSV files, incoming extracts and reports."""
