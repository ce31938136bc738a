"""Materialising intermediate results in the shared checkpoint folder.

Both forms write to the folder named by ``spark.checkpoint.dir``, so the
result survives the loss of executors and cuts the lineage behind it.

- :func:`materialize` is a reliable checkpoint: it also fixes the contents
  and order of each partition, which numbering across partitions needs.
- :func:`materialize_table` writes a Parquet table: later reads prune to the
  columns they use and push filters into the scan, which suits wide tables
  read by several jobs.
"""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from terroir.session import ensure_checkpoint_dir, new_output_dir


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written as a reliable checkpoint and read back."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in a fresh folder and read back."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of DataFrames that nothing refers to any more.

    Spark does this when the driver collects garbage. A long job whose driver
    has memory to spare would otherwise keep the files of all its steps.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
