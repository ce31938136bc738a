"""Folding daily review drops into persisted tables.

Batches are the UTC calendar days of ``received_at``. A run applies the
days not yet in the table's log, in day order, as one Spark job: the result
equals applying them one by one, because both folds below are associative
(a minimum and a sum for reviews; first day and next ids in day order for
regions). A run reads the rows of its own days and writes what they add;
only day numbers reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.functions.columns import utc_day
from terroir.operators.days import new_days, rows_of_days
from terroir.operators.numbering import dense_number
from terroir.operators.segments import SegmentedTable
from terroir.operators.stats import count_rows
from terroir.plans import cleaning
from terroir.sources.schemas import CLEAN_REVIEWS, REGION_LEVELS, REVIEW_COLUMNS

REVIEW_STATE = T.StructType(
    [*CLEAN_REVIEWS.fields, T.StructField("first_received", T.TimestampType()), T.StructField("n_copies", T.LongType())]
)
REGION_STATE = T.StructType(
    [
        T.StructField("id_region", T.LongType()),
        *[f for f in CLEAN_REVIEWS.fields if f.name in REGION_LEVELS],
        T.StructField("first_day", T.DateType()),
    ]
)


def valid_rows_by_day(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Valid conformed rows of both exports with ``received_at`` and its UTC ``day``."""

    def one(raw: DataFrame, export: str) -> DataFrame:
        return cleaning.conform_reviews(raw, export, keep=("received_at",))

    pooled = one(raw_a, "a").unionByName(one(raw_b, "b"))
    return cleaning.filter_valid_reviews(pooled).withColumn("day", utc_day("received_at"))


def _merge_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*REVIEW_COLUMNS).agg(
        F.min("first_received").alias("first_received"), F.sum("n_copies").cast("bigint").alias("n_copies")
    )


def upsert_reviews(
    spark: SparkSession, raw_a: DataFrame, raw_b: DataFrame, state_dir: str, max_days: int | None = None
) -> DataFrame:
    """Apply pending arrival days to the clean review table at ``state_dir``.

    New reviews are inserted; existing ones get the earlier first arrival and
    the added copy count. Returns the table after the run.
    """
    table = SegmentedTable(spark, state_dir, REVIEW_STATE, _merge_counts)
    rows = valid_rows_by_day(raw_a, raw_b)
    applied = table.applied_days()
    days = new_days(rows, "received_at", applied)[:max_days]
    if days:
        batch = (
            rows_of_days(rows, "received_at", days, applied)
            .groupBy(*REVIEW_COLUMNS)
            .agg(F.min("received_at").alias("first_received"), count_rows().alias("n_copies"))
        )
        table.commit(batch, days)
    return table.read()


def region_table(spark: SparkSession, root: str) -> SegmentedTable:
    return SegmentedTable(spark, root, REGION_STATE)


def add_regions(table: SegmentedTable, rows: DataFrame, days: Collection[int]) -> None:
    """Give the regions first seen on ``days`` the next ids.

    ``rows`` are the valid rows of these days. Ids follow day by day and,
    within a day, the four levels in ascending order (binary, nulls first).
    """
    current = table.read()
    seen = rows.groupBy(*REGION_LEVELS).agg(F.min("day").alias("first_day"))
    cond = [seen[c].eqNullSafe(current[c]) for c in REGION_LEVELS]
    new = seen.join(current, cond, "left_anti")
    top = current.agg(F.max("id_region").alias("m")).first()["m"] or 0
    table.commit(dense_number(new, ["first_day", *REGION_LEVELS], id_col="id_region", start=top + 1), days)


def extend_region_dimension(
    spark: SparkSession, raw_a: DataFrame, raw_b: DataFrame, state_dir: str, max_days: int | None = None
) -> DataFrame:
    """Apply pending arrival days to the region dimension at ``state_dir``;
    existing ids never change."""
    table = region_table(spark, state_dir)
    rows = valid_rows_by_day(raw_a, raw_b)
    applied = table.applied_days()
    days = new_days(rows, "received_at", applied)[:max_days]
    if days:
        add_regions(table, rows_of_days(rows, "received_at", days, applied), days)
    return table.read()
