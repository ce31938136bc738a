"""Readers for the raw Parquet tables, each with its declared schema.

A tables folder holds one ``<name>.parquet`` per table. Readers are lazy:
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terroir.sources.schemas import RAW_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(tables_dir, name))


def read_export(spark: SparkSession, tables_dir: str, export: str) -> DataFrame:
    """Read review export ``a`` or ``b``."""
    if export not in ("a", "b"):
        raise ValueError(f"export must be 'a' or 'b', not {export!r}")
    return read_table(spark, tables_dir, f"review_export_{export}")


def read_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "radiation_stations")


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geocode_responses")


def read_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_codes")
