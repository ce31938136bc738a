"""The region dimension and the geocoding of regions.

A region is a distinct (country, province, region_1, region_2) of the clean
reviews, nulls equal to nulls. Its dash-joined label is for display only:
(US, Lakeshore, null, North Fork) and (US, Lakeshore, North Fork, null) share
a label, so reviews are matched to regions on the four levels, null-safely.

Coordinates come from the stored geocoder response log, not from the
network: each region's place key is looked up in a gazetteer built from the
log (latest successful response per place).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions.columns import extract_coordinates, place_key, region_label, utc_day
from terroir.operators.numbering import dense_number
from terroir.operators.stats import count_rows, count_where
from terroir.sources.schemas import REGION_LEVELS, REVIEW_COLUMNS


def build_region_dimension(clean: DataFrame) -> DataFrame:
    """One row per distinct four-level tuple, ``id_region`` 1..n in binary
    ascending order of the levels, nulls first, and its display label."""
    regions = clean.select(*REGION_LEVELS).distinct()
    numbered = dense_number(regions, REGION_LEVELS, id_col="id_region")
    return numbered.select(
        "id_region", *REGION_LEVELS, region_label(*REGION_LEVELS).alias("region_label")
    )


def region_history(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """``id_region``, ``day``, ``n_added``, ``first_day`` and ``last_day`` for each region and day of arrival.

    ``rows`` are valid reviews with ``received_at``, copies included.
    ``n_added`` counts the distinct reviews that arrived first on that day.
    """
    dated = rows.withColumn("day", utc_day("received_at"))
    firsts = dated.groupBy(*REVIEW_COLUMNS).agg(F.min("day").alias("day")).select(*REGION_LEVELS, "day", F.lit(1).alias("new"))
    # Copies keep their day but count nothing.
    days = dated.select(*REGION_LEVELS, "day").distinct().withColumn("new", F.lit(0)).unionByName(firsts)
    counted = days.groupBy(*REGION_LEVELS, "day").agg(F.sum("new").alias("n_added"))
    whole = Window.partitionBy("id_region")
    return attach_region(counted, dimension).select(
        "id_region",
        "day",
        "n_added",
        F.min("day").over(whole).alias("first_day"),
        F.max("day").over(whole).alias("last_day"),
    )


def attach_region(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every clean review with the ``id_region`` of its dimension row.

    Adaptive execution broadcasts the dimension when its measured size is
    small and otherwise runs a shuffle join, splitting skewed partitions.
    """
    dim = dimension.select("id_region", *[F.col(c).alias(f"_d_{c}") for c in REGION_LEVELS])
    cond = [clean[c].eqNullSafe(dim[f"_d_{c}"]) for c in REGION_LEVELS]
    return clean.join(dim, cond, "inner").drop(*[f"_d_{c}" for c in REGION_LEVELS])


def reviews_per_region(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """``id_region, n_reviews``: clean reviews per region.

    Reviews are counted per four-level tuple before the join, so the join
    meets one row per region rather than one per review.
    """
    counts = clean.groupBy(*REGION_LEVELS).agg(count_rows().alias("n_reviews"))
    return attach_region(counts, dimension).select("id_region", "n_reviews")


def region_key_collisions(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Labels shared by two or more regions, with the surplus rows a join on
    the label would create."""
    per_region = dimension.join(reviews_per_region(clean, dimension), "id_region", "left")
    return (
        per_region.groupBy("region_label")
        .agg(
            count_rows().alias("n_regions"),
            F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"),
        )
        .filter(F.col("n_regions") >= 2)
        .withColumn("extra_rows", F.col("n_reviews") * (F.col("n_regions") - 1))
    )


def with_place(dimension: DataFrame) -> DataFrame:
    return dimension.withColumn("place", place_key(*REGION_LEVELS))


def place_keys(clean: DataFrame, dimension: DataFrame) -> DataFrame:
    """Distinct geocoder query strings, with the regions and reviews each serves."""
    per_region = with_place(dimension).join(
        reviews_per_region(clean, dimension), "id_region", "left"
    )
    return per_region.groupBy("place").agg(
        count_rows().alias("n_regions"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"),
    )


def extract_response_coordinates(responses: DataFrame) -> DataFrame:
    """Latitude and longitude of the first match of every stored response."""
    lat, lon = extract_coordinates("body")
    return responses.select("place", "requested_at", "http_status", lat.alias("lat"), lon.alias("lon"))


def geocode_lookup(responses: DataFrame) -> DataFrame:
    """Gazetteer: per place, request and failure counts and the coordinates
    of its latest successful response (ties: smallest body, binary order).

    The latest response is chosen with a ``min`` over a struct ordered by
    (descending time, body), an aggregate Spark combines on the map side.
    """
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
        count_rows().alias("n_requests"),
        count_where(~ok).alias("n_failed"),
        F.min(pick).alias("_best"),
    )
    lat, lon = extract_coordinates(F.col("_best.body"))
    return per_place.select(
        "place",
        "n_requests",
        "n_failed",
        F.col("_best.t").alias("last_success_at"),
        lat.alias("lat"),
        lon.alias("lon"),
    ).withColumn("found", F.col("lat").isNotNull() & F.col("lon").isNotNull())


def geocode_regions(dimension: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every region with its place key and coordinates (null when not found)."""
    places = gazetteer.select("place", "lat", "lon")
    return with_place(dimension).join(places, "place", "left").select(
        "id_region", "place", "lat", "lon"
    )


def geocode_misses(
    coordinates: DataFrame, gazetteer: DataFrame, clean: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Regions without coordinates, why, and the clean reviews they hold."""
    missing = coordinates.filter(F.col("lat").isNull() | F.col("lon").isNull())
    lookup = gazetteer.select("place", F.col("last_success_at").isNotNull().alias("_ok"), F.lit(True).alias("_seen"))
    reason = (
        F.when(F.col("_seen").isNull(), F.lit("never_requested"))
        .when(~F.col("_ok"), F.lit("no_success"))
        .otherwise(F.lit("no_result"))
    )
    counts = reviews_per_region(clean, dimension)
    return (
        missing.join(lookup, "place", "left")
        .join(counts, "id_region", "left")
        .select(
            "id_region",
            "place",
            reason.alias("reason"),
            F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
        )
    )
