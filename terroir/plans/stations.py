"""Radiation stations: loading, quality checks and summaries.

Station deliveries are per-country files of monthly mean daily radiation in
MJ/(day*m^2). A file can be delivered twice under another name, so rows equal
in everything but the file name are one station. A station is usable when all
twelve months are present and between 0 and 45; zero is a valid reading.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.columns import mean_radiation
from terroir.operators.materialize import materialize
from terroir.operators.numbering import dense_number
from terroir.operators.stats import count_rows, with_scalar
from terroir.sources.schemas import MONTHS

STATION_COLUMNS = ["country_code", "place", "lat", "lon", *MONTHS]
RADIATION_RANGE = (0, 45)


def annual_mean() -> Column:
    """Exact decimal sum of the twelve months divided by 12, as a double;
    null when any month is null."""
    total = reduce(lambda a, b: a + b, [F.col(m) for m in MONTHS])
    return total.cast("double") / F.lit(12.0)


def all_months_in_range() -> Column:
    lo, hi = RADIATION_RANGE
    ok = [F.col(m).isNotNull() & (F.col(m) >= lo) & (F.col(m) <= hi) for m in MONTHS]
    return reduce(lambda a, b: a & b, ok)


def station_annual_mean(raw: DataFrame) -> DataFrame:
    """Annual mean of every delivered row, repeats and bad values included."""
    return raw.select("country_code", "place", "source_file", annual_mean().alias("radiation_avg"))


def station_rows(raw: DataFrame) -> DataFrame:
    """One row per station (delivered rows equal but for the file name), with
    annual mean, usability flag, files and raw rows; no id yet."""
    stations = raw.groupBy(*STATION_COLUMNS).agg(
        F.count_distinct("source_file").alias("n_files"),
        count_rows().alias("n_raw"),
    )
    return stations.select(
        *STATION_COLUMNS,
        annual_mean().alias("radiation_avg"),
        all_months_in_range().alias("usable"),
        "n_files",
        "n_raw",
    )


def station_order_key() -> Column:
    """The columns that order stations for their ids, as one comparable value.

    Ordering by this struct (fields compared in turn, nulls first) is the
    order in which :func:`load_stations` numbers stations, so the lowest key
    is the lowest ``station_id``.
    """
    return F.struct(*STATION_COLUMNS)


def load_stations(raw: DataFrame) -> DataFrame:
    """One row per station with ``station_id``, annual mean, usability flag
    and the number of files that delivered it."""
    numbered = dense_number(station_rows(raw), STATION_COLUMNS, id_col="station_id")
    return numbered.select("station_id", *STATION_COLUMNS, "radiation_avg", "usable", "n_files", "n_raw")


def usable_stations(stations: DataFrame) -> DataFrame:
    return stations.filter(F.col("usable"))


def station_monthly_long(stations: DataFrame) -> DataFrame:
    """One row per station and month 1..12 with the month's value."""
    stack = "stack(12, " + ", ".join(f"{i}, {m}" for i, m in enumerate(MONTHS, start=1)) + ") as (month, radiation)"
    return stations.select("station_id", F.expr(stack)).select(
        "station_id", F.col("month").cast("int").alias("month"), "radiation"
    )


def station_quality(stations: DataFrame) -> DataFrame:
    """Issues per station: repeated deliveries, shared coordinates, missing
    months and out-of-range values."""
    lo, hi = RADIATION_RANGE
    repeated = stations.filter(F.col("n_raw") > 1).select(
        "station_id",
        F.lit("repeated_delivery").alias("issue"),
        F.lit(None).cast("int").alias("month"),
        F.col("n_raw").cast("bigint").alias("n"),
    )
    at_point = stations.groupBy("lat", "lon").agg(count_rows().alias("_n")).filter(F.col("_n") > 1)
    shared = stations.join(at_point, ["lat", "lon"]).select(
        "station_id",
        F.lit("shared_coordinates").alias("issue"),
        F.lit(None).cast("int").alias("month"),
        F.col("_n").alias("n"),
    )
    monthly = station_monthly_long(stations)
    month_issue = (
        F.when(F.col("radiation").isNull(), F.lit("missing_month"))
        .when((F.col("radiation") < lo) | (F.col("radiation") > hi), F.lit("out_of_range"))
    )
    per_month = monthly.select(
        "station_id", month_issue.alias("issue"), "month", F.lit(None).cast("bigint").alias("n")
    ).filter(F.col("issue").isNotNull())
    return repeated.unionByName(shared).unionByName(per_month)


def country_station_mean(stations: DataFrame) -> DataFrame:
    """Per country code: usable stations, one vote each, and their mean,
    minimum and maximum annual radiation."""
    return (
        usable_stations(stations)
        .groupBy("country_code")
        .agg(
            count_rows().alias("n_stations"),
            mean_radiation().alias("radiation_mean"),
            F.min("radiation_avg").alias("radiation_min"),
            F.max("radiation_avg").alias("radiation_max"),
        )
    )


def country_iso_codes(countries: DataFrame, codes: DataFrame) -> DataFrame:
    """``country`` with the ``iso_code`` whose name matches it exactly."""
    return countries.join(
        codes.select(F.col("country_name").alias("country"), "iso_code"), "country", "left"
    )


def station_coverage(clean: DataFrame, codes: DataFrame, stations: DataFrame) -> DataFrame:
    """Per review country: code, usable stations, reviews and share of all."""
    per_country = materialize(clean.groupBy("country").agg(count_rows().alias("n_reviews")))
    per_code = usable_stations(stations).groupBy("country_code").agg(count_rows().alias("_n"))
    total = per_country.agg(F.sum("n_reviews").alias("_total"))
    joined = country_iso_codes(per_country, codes).join(
        per_code, F.col("iso_code") == F.col("country_code"), "left"
    )
    return with_scalar(joined, total, "_total").select(
        "country",
        "iso_code",
        "n_reviews",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_stations"),
        (F.coalesce("_n", F.lit(0)) > 0).alias("covered"),
        (F.col("n_reviews") / F.col("_total")).alias("share"),
    )
