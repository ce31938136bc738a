"""SQL over named views.

``register_views`` names the raw tables and the main derived tables so that
analysts can query them with Spark SQL; ``sql_over_view`` runs one statement
over one DataFrame registered under a name. Views are session-scoped and
lazy: registering costs nothing until a statement runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terroir.sources.schemas import RAW_TABLES
from terroir.sources.tables import read_table


def sql_over_view(df: DataFrame, name: str, statement: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``statement``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(statement)


def register_views(spark: SparkSession, tables_dir: str, derived: dict[str, DataFrame] | None = None) -> list[str]:
    """Register the raw tables of ``tables_dir`` under their names, plus any
    ``derived`` DataFrames under theirs; return the registered names."""
    names = []
    for name in RAW_TABLES:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        names.append(name)
    for name, df in (derived or {}).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names
