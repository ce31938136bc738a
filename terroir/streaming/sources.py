"""Streaming reads of review and response drops, and idempotent sinks.

A landing folder receives Parquet drops; the name of a drop tells its
feed (``review_export_a*.parquet`` for export a). Progress is kept in a
checkpoint folder, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.plans import cleaning
from terroir.sources.schemas import RAW_TABLES


def read_drops(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of every drop of ``table``, each a file or a folder of part files."""
    reader = spark.readStream.schema(RAW_TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def conformed_review_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Both exports as one stream of conformed rows with ``received_at``."""

    def one(export: str) -> DataFrame:
        raw = read_drops(spark, folder, f"review_export_{export}", max_files_per_trigger)
        return cleaning.conform_reviews(raw, export, keep=("received_at",))

    return one("a").unionByName(one("b"))


def response_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_drops(spark, folder, "geocode_responses", max_files_per_trigger)


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch's rows under
    ``path/batch_id=<id>``. A replayed batch overwrites its own folder, so
    the changelog holds every batch exactly once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}"
        )

    return write


def _finished(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete snapshots under ``path``, oldest first. Spark adds
    the ``_SUCCESS`` file once all others are in place."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch-*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().getName() for status in found or [])


def snapshot_writer(path: str, keep: int = 10) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing the full result of a complete-mode
    query to a folder of its own after every micro-batch.

    Readers (:func:`read_snapshot`) move on to a snapshot once it is complete,
    so they find a full table at any time, also after a stop in mid-write. Of
    the snapshots that this function wrote itself, the last ``keep`` stay, for
    readers that are still at an older one. A replayed batch that is complete
    already isn't written again.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"batch-{batch_id:012d}"
        if name in _finished(spark, path):
            return
        batch.write.mode("overwrite").parquet(f"{path}/{name}")
        written.append(name)
        while len(written) > keep:
            old = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{written.pop(0)}")
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)

    return write


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete snapshot under ``path``."""
    finished = _finished(spark, path)
    if not finished:
        raise FileNotFoundError(f"no complete snapshot under {path}")
    return spark.read.parquet(f"{path}/{finished[-1]}")


def latest_per_key(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Compact an update-mode changelog: for each key, the row of the last
    batch that updated it. Keys compare null-safely, as grouping does."""
    cols = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    latest = changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("_row")
    )
    return latest.select(*keys, "_row.*")
