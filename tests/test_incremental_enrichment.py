"""Daily refresh of enriched reviews, and the segmented tables behind it."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir import jobs
from terroir.operators.days import new_days, rows_of_days, stretches
from terroir.operators.segments import SegmentedTable
from terroir.plans.duckdb_sql import STREAM_ENRICHED_SQL
from terroir.plans.incremental_enrichment import radiation_since, refresh_enriched
from terroir.plans.stations import station_rows
from terroir.sources.schemas import RADIATION_STATIONS, RAW_TABLES, REVIEW_COLUMNS
from tests.conftest import assert_same_rows, data_dir, duck


def _fresh(base: str, name: str) -> str:
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:8]}")


def _at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def _frame(spark, schema: T.StructType, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def _page(lat: float, lon: float) -> str:
    return f'search_results [{{"lat": "{lat}", "lon": "{lon}"}}]'


@pytest.fixture(scope="module")
def small(spark):
    """Invented reviews, geocoder pages and stations: places are found late,
    move, get lost and come back."""

    def review(day, country, text):
        return {"country": country, "description": text, "points": "90", "price": "10", "received_at": _at(day), "row_no": 1}

    def answer(day, place, body, status=200, hour=12):
        return {"place": place, "requested_at": _at(day, hour), "http_status": status, "body": body}

    a = [review(1, "Italy", "a"), review(1, "Spain", "b"), review(2, "Italy", "a"), review(4, "Italy", "c"), review(6, "Spain", "d")]
    b = [review(3, "Chile", "e"), review(5, "Chile", "f"), review(5, "Italy", "a")]
    answers = [
        answer(2, "Italy", _page(1, 1)),
        answer(3, "Spain", None, status=500),
        answer(3, "Chile", _page(50, 50)),
        answer(4, "Italy", _page(50, 50), hour=9),
        answer(4, "Italy", _page(2, 2), hour=15),
        answer(5, "Chile", "search_results []"),
        answer(5, "Spain", _page(49, 49)),
        answer(7, "Chile", _page(51, 50)),
        answer(8, "Italy", _page(50, 51)),
    ]
    months = [f.name for f in RADIATION_STATIONS if f.name not in ("country_code", "place", "lat", "lon", "source_file")]
    sites = [
        {"country_code": "XX", "place": str(at), "lat": at, "lon": at, "source_file": "x.csv", **dict.fromkeys(months, value)}
        for at, value in ((0.0, Decimal(12)), (50.0, Decimal(15)))
    ]
    return (
        _frame(spark, RAW_TABLES["review_export_a"], a),
        _frame(spark, RAW_TABLES["review_export_b"], b),
        _frame(spark, RAW_TABLES["geocode_responses"], answers),
        station_rows(_frame(spark, RADIATION_STATIONS, sites)),
    )


def _by_text(rows) -> dict:
    found = {r.description: (r.id_region, r.radiation_avg, r.changed_day.day) for r in rows.collect()}
    assert len(found) == rows.count()
    return found


def test_refresh_gives_the_same_however_days_are_grouped(spark, small, scratch_dir):
    state = _fresh(scratch_dir, "daily")
    before: dict = {}
    for day in range(1, 9):
        now = _by_text(refresh_enriched(spark, *small, state, max_days=1))
        for text, (_, radiation, changed) in now.items():
            moved = text not in before or before[text][1] != radiation
            assert changed == (day if moved else before[text][2])
        before = now
    assert before == {
        "a": (1, 15.0, 8), "c": (1, 15.0, 8), "b": (2, 15.0, 5), "d": (2, 15.0, 6), "e": (3, 15.0, 7), "f": (3, 15.0, 7),
    }
    assert _by_text(refresh_enriched(spark, *small, state)) == before
    assert _by_text(refresh_enriched(spark, *small, _fresh(scratch_dir, "once"))) == before


def test_refresh_completes_a_stopped_run(spark, small, scratch_dir, monkeypatch):
    state = _fresh(scratch_dir, "stopped")
    refresh_enriched(spark, *small, state, max_days=2)
    with monkeypatch.context() as patch:
        patch.setattr("terroir.plans.incremental_enrichment._publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_enriched(spark, *small, state, max_days=4)
    expected = refresh_enriched(spark, *small, _fresh(scratch_dir, "whole"), max_days=6)
    assert _by_text(refresh_enriched(spark, *small, state, max_days=1)) == _by_text(expected)


def test_refresh_equals_a_full_enrichment(spark, scratch_dir):
    tables_dir = data_dir("odd")
    state = _fresh(scratch_dir, "odd")
    jobs.incremental_refresh(spark, tables_dir, state, max_days=30)
    rows = jobs.incremental_refresh(spark, tables_dir, state).select("radiation_avg", *REVIEW_COLUMNS)
    cols = ", ".join(rows.columns)
    expected = duck(tables_dir).execute(f"SELECT {cols} FROM ({STREAM_ENRICHED_SQL})").fetchall()
    assert_same_rows(rows.collect(), expected, rows.columns)


def test_radiation_holds_since_its_last_change(spark):
    days = [("x", 1, 5.0), ("x", 2, 6.0), ("x", 4, 6.0), ("y", 1, None), ("z", 1, 5.0), ("z", 2, None), ("z", 3, 5.0)]
    history = spark.createDataFrame([(p, dt.date(2024, 1, d), r) for p, d, r in days], "place string, day date, radiation_avg double")
    found = {r.place: (r.radiation_avg, r.since.day) for r in radiation_since(history).collect()}
    assert found == {"x": (6.0, 2), "y": (None, 1), "z": (5.0, 3)}


def test_segments_merge_and_keep_their_sums(spark, scratch_dir):
    def fold(rows):
        return rows.groupBy("k").agg(F.sum("n").cast("bigint").alias("n"))

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    table = SegmentedTable(spark, _fresh(scratch_dir, "segments"), schema, fold)
    assert table.read().count() == 0 and table.applied_days() == set()
    for day in range(12):
        table.commit(spark.createDataFrame([(day, 1), (-1, 1)] if day != 5 else [], schema), [day])
        assert len(table.segments()) <= 4
    assert {r.k: r.n for r in table.read().collect()} == {-1: 11, **{d: 1 for d in range(12) if d != 5}}
    assert table.applied_days() == set(range(12))


def test_days_are_found_and_read_by_ranges(spark):
    assert stretches([1, 2, 3, 7, 9]) == [(1, 3), (7, 7), (9, 9)]
    assert stretches([1, 3, 9, 12], others=[5, 6]) == [(1, 3), (9, 12)]
    times = [None, *[dt.datetime(1970, 1, d, h, tzinfo=dt.timezone.utc) for d in (1, 2, 4, 5, 9) for h in (0, 23)]]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp")
    assert new_days(rows, "t", {1, 4}) == [0, 3, 8]
    assert rows_of_days(rows, "t", [0, 3, 8], {1, 4}).count() == 6
    assert rows_of_days(rows, "t", [], set()).count() == 0
