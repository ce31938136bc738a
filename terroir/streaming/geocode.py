"""Streaming maintenance of the gazetteer from geocoder responses.

Each response updates its place's aggregate in the state store: request and
failure counts, and the latest successful response (a minimum over a struct
ordered by descending time, so an older response arriving later never
replaces a newer one). Changed places are written per micro-batch to a
changelog; reading takes each place's row from its last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terroir.functions.columns import extract_coordinates
from terroir.operators.stats import count_rows, count_where
from terroir.streaming.sources import changelog_writer, latest_per_key, response_stream


def start_gazetteer(
    spark: SparkSession, landing: str, out: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    responses = response_stream(spark, landing, max_files_per_trigger)
    ok = F.col("http_status") == 200
    pick = F.when(
        ok,
        F.struct(
            (-F.unix_micros("requested_at")).alias("neg_t"),
            F.col("body").isNull().alias("no_body"),
            F.col("body").alias("body"),
            F.col("requested_at").alias("t"),
        ),
    )
    per_place = responses.groupBy("place").agg(
        count_rows().alias("n_requests"), count_where(~ok).alias("n_failed"), F.min(pick).alias("best")
    )
    writer = per_place.writeStream.outputMode("update").option("checkpointLocation", f"{out}/_progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(changelog_writer(f"{out}/changes")).start()


def read_gazetteer(spark: SparkSession, out: str) -> DataFrame:
    """Current gazetteer rows, with coordinates read from the chosen page."""
    latest = latest_per_key(spark.read.parquet(f"{out}/changes"), ["place"])
    lat, lon = extract_coordinates(F.col("best.body"))
    return latest.select(
        "place",
        "n_requests",
        "n_failed",
        F.col("best.t").alias("last_success_at"),
        lat.alias("lat"),
        lon.alias("lon"),
    ).withColumn("found", F.col("lat").isNotNull() & F.col("lon").isNotNull())
