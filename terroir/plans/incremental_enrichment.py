"""Keeping the enriched reviews current as reviews and geocoder responses arrive.

Batches are UTC days: of ``received_at`` for reviews, of ``requested_at`` for
responses. Three tables under one folder persist between runs:

- ``regions``: the region dimension, whose ids never change.
- ``places``: for each place and day with a successful response, the
  radiation found through that day's last one (null if it held no coordinates).
- ``reviews``: every clean review with its region's radiation. Reviews whose
  place isn't found wait here with a null radiation.

A run adds the reviews of its days, and writes again only the reviews of
regions whose radiation changed on these days. The history of places gives the
day since which a radiation has held, so many days applied at once give the
same table as one run for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.functions.columns import utc_day
from terroir.operators.days import new_days, rows_of_days
from terroir.operators.segments import SegmentedTable
from terroir.plans.enrich import radiation_by_point
from terroir.plans.incremental import add_regions, region_table, valid_rows_by_day
from terroir.plans.regions import attach_region, geocode_lookup, with_place
from terroir.sources.schemas import CLEAN_REVIEWS, REVIEW_COLUMNS

PLACE_STATE = T.StructType(
    [
        T.StructField("place", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("radiation_avg", T.DoubleType()),
    ]
)
ENRICHED_STATE = T.StructType(
    [
        T.StructField("id_region", T.LongType()),
        *CLEAN_REVIEWS.fields,
        T.StructField("first_day", T.DateType()),
        T.StructField("radiation_avg", T.DoubleType()),
        T.StructField("since", T.DateType()),
        T.StructField("version", T.LongType()),
    ]
)


def _latest_radiation(rows: DataFrame) -> DataFrame:
    """One row per review: its first day, and the radiation written last."""
    latest = F.max(F.struct("version", "since", "radiation_avg")).alias("latest")
    return (
        rows.groupBy("id_region", *REVIEW_COLUMNS)
        .agg(F.min("first_day").alias("first_day"), latest)
        .select("id_region", *REVIEW_COLUMNS, "first_day", "latest.radiation_avg", "latest.since", "latest.version")
    )


def _add_places(table: SegmentedTable, responses: DataFrame, stations: DataFrame, days: list[int]) -> None:
    """Record each place's radiation at the end of each of ``days``.

    The day becomes part of the place key, so the gazetteer's own choice of
    the last successful response applies within each day.
    """
    daily = responses.withColumn("place", F.struct("place", utc_day("requested_at").alias("day")))
    answered = geocode_lookup(daily).where(F.col("last_success_at").isNotNull())
    located = answered.select("place.place", "place.day", "lat", "lon")
    radiation = radiation_by_point(located, stations)
    table.commit(located.join(radiation, ["lat", "lon"], "left"), days)


def radiation_since(history: DataFrame) -> DataFrame:
    """``place, radiation_avg, since``: the latest radiation of each place and
    the day from which it has held without a break."""
    by_day = Window.partitionBy("place").orderBy("day")
    before = F.lag("radiation_avg").over(by_day)
    marked = history.withColumn("changed", ~F.col("radiation_avg").eqNullSafe(before) | (F.row_number().over(by_day) == 1))
    latest = F.max(F.struct("day", "radiation_avg")).alias("latest")
    return (
        marked.groupBy("place")
        .agg(latest, F.max(F.when(F.col("changed"), F.col("day"))).alias("since"))
        .select("place", "latest.radiation_avg", "since")
    )


def refresh_enriched(
    spark: SparkSession,
    raw_a: DataFrame,
    raw_b: DataFrame,
    responses: DataFrame,
    stations: DataFrame,
    state_dir: str,
    max_days: int | None = None,
) -> DataFrame:
    """Apply pending days to the tables at ``state_dir``, the first
    ``max_days`` of them if given, and return the enriched reviews.

    ``changed_day`` is the day that last put a review into the result or
    changed its radiation. ``stations`` are un-numbered station rows. A run
    that was stopped is completed first, even beyond ``max_days``, as its
    days are partly applied. Reviews and responses without a time are left out.
    """
    root = state_dir.rstrip("/")
    regions = region_table(spark, f"{root}/regions")
    places = SegmentedTable(spark, f"{root}/places", PLACE_STATE)
    reviews = SegmentedTable(spark, f"{root}/reviews", ENRICHED_STATE, _latest_radiation)

    rows = valid_rows_by_day(raw_a, raw_b)
    applied = reviews.applied_days()
    review_days = new_days(rows, "received_at", applied)
    pending = sorted({*review_days, *new_days(responses, "requested_at", applied)})
    if pending:
        begun = regions.applied_days() | places.applied_days()
        last = max(pending[:max_days][-1], *begun, pending[0])
        days = [d for d in pending if d <= last]
        arrived = rows_of_days(rows, "received_at", days, applied)
        todo = sorted(set(days) - regions.applied_days())
        if todo:
            add_regions(regions, rows_of_days(rows, "received_at", todo, regions.applied_days()), todo)
        todo = sorted(set(days) - places.applied_days())
        if todo:
            answers = rows_of_days(responses, "requested_at", todo, places.applied_days())
            _add_places(places, answers, stations, todo)
        _publish(reviews, arrived, regions.read(), places.read(), days)
    current = reviews.read().where(F.col("radiation_avg").isNotNull())
    changed = F.greatest("first_day", "since").alias("changed_day")
    return current.select("id_region", "radiation_avg", changed, *REVIEW_COLUMNS)


def _publish(
    reviews: SegmentedTable, arrived: DataFrame, dimension: DataFrame, history: DataFrame, days: list[int]
) -> None:
    """Write the reviews that arrived, and those whose radiation changed, on ``days``."""
    known = with_place(dimension).join(radiation_since(history), "place", "left")
    radiation = known.select("id_region", "radiation_avg", "since")
    new = attach_region(arrived.groupBy(*REVIEW_COLUMNS).agg(F.min("day").alias("first_day")), dimension)
    moved = radiation.where(F.unix_date("since").between(days[0], days[-1]))
    earlier = reviews.read().select("id_region", *REVIEW_COLUMNS, "first_day").join(
        moved.select("id_region"), "id_region", "left_semi"
    )
    changed = (
        new.unionByName(earlier)
        .groupBy("id_region", *REVIEW_COLUMNS)
        .agg(F.min("first_day").alias("first_day"))
        .join(radiation, "id_region")
        .withColumn("version", F.lit(reviews.version() + 1).cast("bigint"))
    )
    reviews.commit(changed, days)
