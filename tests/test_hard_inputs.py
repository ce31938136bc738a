"""Inputs that are easy to lose or to misread: folder tables, far places, texts that look like numbers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from terroir import jobs
from terroir.functions.columns import conform_points, conform_price
from terroir.operators.nearest import nearest_site
from terroir.plans.regions import region_history
from terroir.sources.schemas import REGION_LEVELS, REVIEW_COLUMNS
from tests.conftest import RAW_TABLES, data_dir


def test_streams_read_tables_stored_as_folders(spark):
    folder = tempfile.mkdtemp(prefix="terroir-tables-")
    for table in RAW_TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").repartition(2).write.parquet(f"{folder}/{table}.parquet")
    assert os.path.isdir(f"{folder}/review_export_a.parquet")
    as_rows = lambda d: sorted(map(repr, jobs.stream_arrivals_by_day(spark, d).collect()))
    assert as_rows(folder) == as_rows(data_dir("sf0.001"))


def test_far_points_keep_their_nearest_site(spark):
    points = spark.createDataFrame([(1, 4000.0, 10.0), (2, 1.0, 1.0), (3, float("nan"), 0.0)], "point_id long, lat double, lon double")
    sites = spark.createDataFrame([(7, 0.0, 0.0), (8, 50.0, 10.0)], "site_id long, lat double, lon double")
    found = {r["point_id"]: (r["site_id"], r["distance"]) for r in nearest_site(points, sites).collect()}
    assert found == {1: (8, 3950.0), 2: (7, 2.0**0.5)}


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["NaN", "Infinity", "88d", "0x1p3", "1e999", "", None, "88.5", "15.0", "1e2", " 7 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(conform_price("t"), conform_points("t")).collect()
    assert [tuple(r) for r in rows] == [(None, None)] * 7 + [(88.5, 88), (15.0, 15), (100.0, 100), (7.0, 7)]


def test_region_history_counts_a_review_on_its_first_day(spark):
    day = lambda d: dt.datetime(2026, 1, d, 12)
    # Made-up reviews: (country, description, arrival)
    rows = [("A", "x", day(2)), ("A", "x", day(1)), ("A", "y", day(2)), ("A", "x", day(3)), (None, "x", day(5))]
    reviews = spark.createDataFrame(rows, "country string, description string, received_at timestamp")
    reviews = reviews.select(*(F.col(c) if c in reviews.columns else F.lit(None).cast("string").alias(c) for c in REVIEW_COLUMNS), "received_at")
    dimension = spark.createDataFrame([(1, None), (2, "A")], "id_region long, country string")
    dimension = dimension.select("id_region", *(F.col(c) if c == "country" else F.lit(None).cast("string").alias(c) for c in REGION_LEVELS))
    found = sorted((r["id_region"], r["day"].day, r["n_added"], r["first_day"].day, r["last_day"].day) for r in region_history(reviews, dimension).collect())
    assert found == [(1, 5, 1, 5, 5), (2, 1, 1, 1, 3), (2, 2, 1, 1, 3), (2, 3, 0, 1, 3)]
