"""Readers and writers for raw bar files, Parquet tables, CSV sheets and updatable tables."""
