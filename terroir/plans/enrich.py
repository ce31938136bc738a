"""Matching regions to stations and attaching radiation to reviews.

Regions, not reviews, are matched to stations: there are far fewer regions
than reviews, and all reviews of a region share its station. The matching
is an exact nearest-neighbour search over grid cells (see
``terroir.operators.nearest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.operators.nearest import nearest_site
from terroir.operators.numbering import dense_number, short_range_keys
from terroir.operators.stats import count_rows
from terroir.plans.regions import attach_region, reviews_per_region, with_place
from terroir.plans.stations import country_iso_codes, station_order_key, usable_stations
from terroir.sources.schemas import REGION_LEVELS, REVIEW_COLUMNS


# Characters of each text used to split reviews into sorted ranges.
RANGE_PREFIX_CHARS = 64


def number_clean_reviews(clean: DataFrame) -> DataFrame:
    """Every clean review with ``id`` 1..n in ascending order of its ten
    columns (binary strings, nulls first), computed across all partitions.

    Reviews are split into ranges by the start of long texts only, so the
    sampled range bounds stay small however long descriptions are; each range
    is then sorted on all ten columns.
    """
    range_by = short_range_keys(clean, REVIEW_COLUMNS, RANGE_PREFIX_CHARS)
    numbered = dense_number(clean, REVIEW_COLUMNS, id_col="id", range_by=range_by)
    return numbered.select("id", *REVIEW_COLUMNS)


def nearest_station(coordinates: DataFrame, stations: DataFrame, metric: str = "planar") -> DataFrame:
    """Each geocoded region's nearest usable station and its annual mean."""
    points = coordinates.select(F.col("id_region"), "lat", "lon")
    sites = usable_stations(stations).select("station_id", "lat", "lon")
    matched = nearest_site(points, sites, point_id="id_region", site_id="station_id", metric=metric)
    return matched.join(stations.select("station_id", "radiation_avg"), "station_id").select(
        "id_region", "station_id", "distance", "radiation_avg"
    )


def enrich_reviews(
    reviews: DataFrame,
    dimension: DataFrame,
    region_radiation: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Reviews with ``id_region`` and their region's ``radiation_avg``.

    ``reviews`` may carry an ``id`` column (from :func:`number_clean_reviews`),
    which is kept in front. ``how="inner"`` keeps reviews whose region has a
    radiation row; ``how="left"`` keeps every review.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    with_region = attach_region(reviews, dimension)
    radiation = region_radiation.select("id_region", "radiation_avg")
    joined = with_region.join(radiation, "id_region", how)
    lead = ["id"] if "id" in reviews.columns else []
    return joined.select(*lead, "id_region", "radiation_avg", *REVIEW_COLUMNS)


def enrichment_loss(
    clean: DataFrame, dimension: DataFrame, coordinates: DataFrame, region_radiation: DataFrame
) -> DataFrame:
    """Per country: clean reviews, how many were enriched, and why the rest
    were lost (no coordinates, or coordinates but no station)."""
    per_region = clean.groupBy(*REGION_LEVELS).agg(count_rows().alias("_n"))
    status = (
        attach_region(per_region, dimension)
        .join(coordinates.select("id_region", "lat", "lon"), "id_region", "left")
        .join(region_radiation.select("id_region", F.lit(True).alias("_matched")), "id_region", "left")
    )
    has_coords = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    matched = F.col("_matched").isNotNull()
    out = status.groupBy("country").agg(
        F.sum("_n").cast("bigint").alias("n_reviews"),
        F.coalesce(F.sum(F.when(matched, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_enriched"),
        F.coalesce(F.sum(F.when(~has_coords, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_no_coordinates"),
        F.coalesce(F.sum(F.when(has_coords & ~matched, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_no_station"),
    )
    return out.withColumn(
        "share_lost", (F.col("n_reviews") - F.col("n_enriched")) / F.col("n_reviews")
    )


def region_radiation_profile(
    region_radiation: DataFrame,
    dimension: DataFrame,
    stations: DataFrame,
    codes: DataFrame,
    clean: DataFrame,
) -> DataFrame:
    """Per matched region: levels, chosen station and its country, distance,
    radiation, whether the match crosses a border, and reviews affected."""
    regions = dimension.select("id_region", *REGION_LEVELS)
    coded = country_iso_codes(regions, codes)
    station_cc = stations.select("station_id", F.col("country_code").alias("station_country_code"))
    cross = F.col("iso_code").isNull() | (F.col("iso_code") != F.col("station_country_code"))
    return (
        region_radiation.join(coded, "id_region")
        .join(station_cc, "station_id")
        .join(reviews_per_region(clean, dimension), "id_region", "left")
        .select(
            "id_region",
            *REGION_LEVELS,
            "station_id",
            "station_country_code",
            "distance",
            "radiation_avg",
            cross.alias("cross_border"),
            F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
        )
    )


def station_match_changes(coordinates: DataFrame, stations: DataFrame) -> DataFrame:
    """Regions whose nearest usable station under planar distance differs
    from the one under great-circle distance, with both matches and the
    difference in annual mean radiation (great-circle minus planar)."""
    planar = nearest_station(coordinates, stations, "planar").select(
        "id_region",
        F.col("station_id").alias("planar_station_id"),
        F.col("distance").alias("planar_distance"),
        F.col("radiation_avg").alias("planar_radiation"),
    )
    sphere = nearest_station(coordinates, stations, "haversine").select(
        "id_region",
        F.col("station_id").alias("haversine_station_id"),
        F.col("distance").alias("haversine_km"),
        F.col("radiation_avg").alias("haversine_radiation"),
    )
    return (
        planar.join(sphere, "id_region")
        .filter(F.col("planar_station_id") != F.col("haversine_station_id"))
        .withColumn("radiation_difference", F.col("haversine_radiation") - F.col("planar_radiation"))
    )


def radiation_by_point(located: DataFrame, stations: DataFrame, metric: str = "planar") -> DataFrame:
    """``lat, lon, radiation_avg`` of the nearest usable station for each
    distinct finite coordinate pair of ``located``."""
    points = located.select(F.struct("lat", "lon").alias("point"), "lat", "lon").distinct()
    sites = usable_stations(stations).select(
        station_order_key().alias("station_key"), "lat", "lon", "radiation_avg"
    )
    matched = nearest_site(points, sites.select("station_key", "lat", "lon"), "point", "station_key", metric)
    return matched.join(sites.select("station_key", "radiation_avg"), "station_key").select(
        F.col("point.lat").alias("lat"), F.col("point.lon").alias("lon"), "radiation_avg"
    )


def radiation_by_region(
    clean: DataFrame, gazetteer: DataFrame, stations: DataFrame, metric: str = "planar"
) -> DataFrame:
    """Each geocoded region of ``clean`` (its four levels) with the annual
    mean radiation of its nearest usable station.

    ``stations`` are un-numbered station rows (``stations.station_rows``).
    Ties between equally near stations go to the lowest station key, the
    same station :func:`nearest_station` picks by lowest ``station_id``, so
    the radiation is the same; no region or station ids are computed.
    """
    regions = with_place(clean.select(*REGION_LEVELS).distinct())
    located = regions.join(gazetteer.select("place", "lat", "lon"), "place").filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    radiation = radiation_by_point(located, stations, metric)
    return located.join(radiation, ["lat", "lon"]).select(*REGION_LEVELS, "radiation_avg")


def enrich_by_region(clean: DataFrame, region_radiation: DataFrame) -> DataFrame:
    """Clean reviews whose region has a radiation value, with that value
    (``radiation_avg`` and the review columns ``clean`` carries; no ids)."""
    rr = region_radiation.select(*[F.col(c).alias(f"_r_{c}") for c in REGION_LEVELS], "radiation_avg")
    cond = [clean[c].eqNullSafe(rr[f"_r_{c}"]) for c in REGION_LEVELS]
    kept = [c for c in REVIEW_COLUMNS if c in clean.columns]
    return clean.join(rr, cond, "inner").select("radiation_avg", *kept)
