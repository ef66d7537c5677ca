"""Predefined analytical queries over a directory of lending tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new directory
under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as
a reference for the query results.
"""
