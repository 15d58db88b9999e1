"""Predefined queries over a directory of Parquet tables; see ``barlytics.sources.tables``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also take
an ``output_dir``, which defaults to scratch space that is deleted when the application exits.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL, which the tests use as the
reference implementation.
"""
