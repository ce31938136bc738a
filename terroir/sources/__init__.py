"""Readers and writers: explicit schemas, Parquet tables, CSV files and SQL views."""
