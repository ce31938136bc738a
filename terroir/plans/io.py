"""Writing and reading the tables the jobs produce.

Outputs are Parquet folders. Writing replaces the folder's earlier contents;
Spark's commit protocol publishes a folder only when every task succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return read_output(df.sparkSession, path)


def write_sorted(df: DataFrame, path: str, order: list[str]) -> DataFrame:
    """Write ``df`` globally sorted by ``order`` (range-partitioned files,
    each sorted) and return the written table."""
    df.orderBy(*order).write.mode("overwrite").parquet(path)
    return read_output(df.sparkSession, path)
