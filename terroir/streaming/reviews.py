"""Streaming ingest, enrichment and monitoring of review drops.

- :func:`start_merge` keeps the distinct valid reviews with their first
  arrival. The first arrival is a minimum, so late rows (up to weeks behind
  their neighbours) still lower it and nothing is dropped for lateness. The
  streaming aggregate emits changed reviews per micro-batch into a
  changelog; reading compacts it to one row per review.
- :func:`start_enrich` drops repeated reviews in the stream and joins each
  new review to fixed region and radiation tables (stream-static joins),
  appending enriched rows through the exactly-once file sink.
- :func:`start_arrivals` and :func:`start_country_radiation` keep small
  per-key summaries (export and day; country) current in complete mode.

Exact deduplication over all time keeps one state row per distinct review;
Spark's RocksDB state store provider holds such state on disk at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terroir.functions.columns import mean_radiation, round2, utc_day
from terroir.operators.materialize import materialize
from terroir.operators.stats import count_rows, count_where
from terroir.plans import cleaning
from terroir.plans.regions import attach_region
from terroir.sources.schemas import REGION_LEVELS, REVIEW_COLUMNS
from terroir.streaming.sources import (
    changelog_writer,
    conformed_review_stream,
    snapshot_writer,
)


def _start(df: DataFrame, checkpoint: str, mode: str, available_now: bool):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_merge(
    spark: SparkSession, landing: str, out: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Maintain distinct valid reviews with ``first_received`` under ``out``.

    A review is written when it is new or its first arrival got earlier;
    repeated deliveries write nothing.
    """
    rows = cleaning.filter_valid_reviews(conformed_review_stream(spark, landing, max_files_per_trigger))
    # The current time is one value for a whole micro-batch, and the same if the batch is replayed.
    seen = F.current_timestamp()
    arrival = F.struct(F.col("received_at").isNull().alias("undated"), "received_at", seen.alias("seen"))
    merged = (
        rows.select(*REVIEW_COLUMNS, arrival.alias("arrival"))
        .groupBy(*REVIEW_COLUMNS)
        .agg(F.min("arrival").alias("first"))
        .where(F.col("first.seen") == seen)
        .select(*REVIEW_COLUMNS, F.col("first.received_at").alias("first_received"))
    )
    return (
        _start(merged, f"{out}/_progress", "update", available_now)
        .foreachBatch(changelog_writer(f"{out}/changes"))
        .start()
    )


def read_merged(spark: SparkSession, out: str) -> DataFrame:
    """The merged review table: one row per review, earliest arrival."""
    changes = spark.read.parquet(f"{out}/changes")
    return changes.groupBy(*REVIEW_COLUMNS).agg(F.min("first_received").alias("first_received"))


def start_enrich(
    spark: SparkSession,
    landing: str,
    dimension: DataFrame,
    region_radiation: DataFrame,
    out: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each newly seen clean review, with ``id_region`` and
    ``radiation_avg``, to the Parquet table ``out/table``. Reviews whose
    region has no radiation row are left out.

    The region dimension and region radiation are fixed when the query
    starts: both are materialised once and joined to every micro-batch.
    """
    rows = cleaning.filter_valid_reviews(conformed_review_stream(spark, landing, max_files_per_trigger))
    new_reviews = rows.select(*REVIEW_COLUMNS).dropDuplicates(REVIEW_COLUMNS)
    dimension = materialize(dimension.select("id_region", *REGION_LEVELS))
    radiation = materialize(region_radiation.select("id_region", "radiation_avg"))
    enriched = attach_region(new_reviews, dimension).join(radiation, "id_region").select(
        "id_region", "radiation_avg", *REVIEW_COLUMNS
    )
    return (
        _start(enriched, f"{out}/_progress", "append", available_now)
        .format("parquet")
        .option("path", f"{out}/table")
        .start()
    )


def read_enriched(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/table")


def start_country_radiation(
    spark: SparkSession, enriched_stream: DataFrame, out: str, available_now: bool = True
) -> StreamingQuery:
    """Keep review-weighted mean radiation per country current in ``out/table``."""
    per_country = enriched_stream.groupBy("country").agg(
        mean_radiation().alias("_mean"), count_rows().alias("n_tested")
    ).select("country", round2("_mean").alias("radiation"), "n_tested")
    return (
        _start(per_country, f"{out}/_progress", "complete", available_now)
        .foreachBatch(snapshot_writer(f"{out}/table"))
        .start()
    )


def start_arrivals(
    spark: SparkSession, landing: str, out: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep raw and valid row counts per export and arrival day current.

    Rows count in the day of their own ``received_at`` however late they
    arrive; the result has one row per export and day, a small table kept
    in complete mode.
    """
    rows = conformed_review_stream(spark, landing, max_files_per_trigger)
    per_day = rows.groupBy("export", utc_day("received_at").alias("day")).agg(
        count_rows().alias("n_rows"), count_where(cleaning.is_valid()).alias("n_valid")
    )
    return (
        _start(per_day, f"{out}/_progress", "complete", available_now)
        .foreachBatch(snapshot_writer(f"{out}/table"))
        .start()
    )


def enriched_stream_source(spark: SparkSession, out: str) -> DataFrame:
    """The enriched review table of :func:`start_enrich` read as a stream."""
    schema = spark.read.parquet(f"{out}/table").schema
    return spark.readStream.schema(schema).parquet(f"{out}/table")

