"""Explicit schemas of the raw tables and of the tables the jobs produce.

Reading with a declared schema avoids an inference pass over the data and
keeps types stable when a delivery is malformed.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
MONTHS = [f"rad_{m:02d}" for m in range(1, 13)]

# The ten columns every review carries once conformed, in output order.
REVIEW_COLUMNS = [
    "country",
    "description",
    "designation",
    "points",
    "price",
    "province",
    "region_1",
    "region_2",
    "variety",
    "winery",
]

# The geographic hierarchy, from the broadest level to the most specific.
REGION_LEVELS = ["country", "province", "region_1", "region_2"]

REVIEW_EXPORT_A = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("country", S),
        T.StructField("description", S),
        T.StructField("designation", S),
        T.StructField("points", S),
        T.StructField("price", S),
        T.StructField("province", S),
        T.StructField("region_1", S),
        T.StructField("region_2", S),
        T.StructField("taster_name", S),
        T.StructField("taster_twitter_handle", S),
        T.StructField("title", S),
        T.StructField("variety", S),
        T.StructField("winery", S),
        T.StructField("received_at", T.TimestampType()),
    ]
)

REVIEW_EXPORT_B = T.StructType(
    [
        f
        for f in REVIEW_EXPORT_A.fields
        if f.name not in ("taster_name", "taster_twitter_handle", "title")
    ]
)

RADIATION_STATIONS = T.StructType(
    [
        T.StructField("country_code", S),
        T.StructField("place", S),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        *[T.StructField(m, T.DecimalType(5, 2)) for m in MONTHS],
        T.StructField("source_file", S),
    ]
)

GEOCODE_RESPONSES = T.StructType(
    [
        T.StructField("place", S),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", S),
    ]
)

COUNTRY_CODES = T.StructType(
    [T.StructField("country_name", S), T.StructField("iso_code", S)]
)

# Clean (conformed, valid, distinct) reviews.
CLEAN_REVIEWS = T.StructType(
    [
        T.StructField("country", S),
        T.StructField("description", S),
        T.StructField("designation", S),
        T.StructField("points", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("province", S),
        T.StructField("region_1", S),
        T.StructField("region_2", S),
        T.StructField("variety", S),
        T.StructField("winery", S),
    ]
)

RAW_TABLES = {
    "review_export_a": REVIEW_EXPORT_A,
    "review_export_b": REVIEW_EXPORT_B,
    "radiation_stations": RADIATION_STATIONS,
    "geocode_responses": GEOCODE_RESPONSES,
    "country_codes": COUNTRY_CODES,
}
