"""Jobs without exact SQL: round trips, restarts, approximate bounds and laws."""

from __future__ import annotations

import os
import shutil
import uuid
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from terroir import jobs
from terroir.plans import cleaning, refresh
from terroir.plans.export import export_reviews_csv
from terroir.plans.duckdb_sql import (
    CLEAN_REVIEWS_SQL,
    ENRICHED_REVIEWS_SQL,
    STREAM_MERGED_REVIEWS_SQL,
    UPSERTED_REVIEWS_SQL,
)
from terroir.sources.schemas import REVIEW_COLUMNS
from terroir.streaming import reviews as reviews_stream
from terroir.streaming.sources import read_snapshot, snapshot_writer
from tests.conftest import assert_same_rows, data_dir, duck


def _fresh(base: str, name: str) -> str:
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:8]}")


def test_csv_round_trip_with_awkward_text(spark, scratch_dir):
    # Review text below is made up for the test.
    rows = [
        ("US", 'Says "hello", then\nleaves; a “curly” quote', None, 90, 15.0, "P", "", None, "Pinot, Noir", "W "),
        ("France", "", "D", 88, None, None, None, "Zone 1", "Gamay", "Château\r\nÉ"),
        ("Italy", "back\\slash \"", "x", 85, 12.5, "P2", "R", "R2", None, " lead"),
        ("Chile", "\0", "\0\0", 85, 12.5, "\0x", "x\0", None, "", "\0\0\0"),
    ]
    df = spark.createDataFrame(rows, "country string, description string, designation string, points int, price double, province string, region_1 string, region_2 string, variety string, winery string")
    for single in (False, True):
        back = export_reviews_csv(df, _fresh(scratch_dir, "csv"), single_file=single).collect()
        assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_export_reviews_csv_job_round_trips_clean_reviews(spark):
    tables_dir = data_dir("odd")
    back = jobs.export_reviews_csv(spark, tables_dir)
    expected = duck(tables_dir).execute(CLEAN_REVIEWS_SQL).fetchall()
    assert_same_rows(back.collect(), expected, back.columns)


def test_approximate_answers_within_bounds(spark):
    tables_dir = data_dir("sf0.01")
    clean = jobs.Inputs(spark, tables_dir).clean
    exact = {r.country: r.n for r in clean.groupBy("country").agg(F.count_distinct("variety").alias("n")).collect()}
    for r in jobs.approx_varieties_per_country(spark, tables_dir).collect():
        assert abs(r.n_varieties_approx - exact[r.country]) <= max(1, 0.05 * exact[r.country])
    n_clean = clean.count()
    approx = jobs.approx_distinct_reviews(spark, tables_dir).first()
    assert abs(approx.n_reviews_approx - n_clean) <= 0.02 * n_clean
    prices = {}
    for r in clean.filter(F.col("price").isNotNull()).select("country", "price").collect():
        prices.setdefault(r.country, []).append(r.price)
    for r in jobs.approx_price_quantiles_by_country(spark, tables_dir).collect():
        ps = sorted(prices[r.country])
        n = len(ps)
        assert r.n_priced == n and r.price_p25 <= r.price_p50 <= r.price_p75
        for q, v in ((0.25, r.price_p25), (0.5, r.price_p50), (0.75, r.price_p75)):
            positions = [i + 1 for i, p in enumerate(ps) if p == v]
            assert min(abs(pos - q * n) for pos in positions) <= 0.01 * n + 1


def test_kmeans_score_price_radiation_sizes_add_up(spark):
    tables_dir = data_dir("sf0.001")
    out = jobs.kmeans_score_price_radiation(spark, tables_dir, k=3).collect()
    enriched = jobs.Inputs(spark, tables_dir).enriched
    assert sum(r.size for r in out) == enriched.dropna(subset=["points", "price", "radiation_avg"]).count()
    assert len(out) <= 3


def test_upsert_is_idempotent_and_resumable(spark, scratch_dir):
    tables_dir = data_dir("odd")
    state = _fresh(scratch_dir, "upsert")
    partial = jobs.incremental_review_upsert(spark, tables_dir, state_dir=state, max_days=40)
    assert partial.count() > 0
    jobs.incremental_review_upsert(spark, tables_dir, state_dir=state, max_days=70)
    final = jobs.incremental_review_upsert(spark, tables_dir, state_dir=state)
    again = jobs.incremental_review_upsert(spark, tables_dir, state_dir=state)
    expected = duck(tables_dir).execute(UPSERTED_REVIEWS_SQL).fetchall()
    assert_same_rows(final.collect(), expected, final.columns)
    assert_same_rows(again.collect(), expected, again.columns)


def test_region_dimension_ids_stable_across_runs(spark, scratch_dir):
    tables_dir = data_dir("sf0.001")
    state = _fresh(scratch_dir, "regions")
    first = {tuple(r[1:5]): r.id_region for r in jobs.incremental_region_dimension(spark, tables_dir, state, max_days=30).collect()}
    final = jobs.incremental_region_dimension(spark, tables_dir, state).collect()
    for r in final:
        key = tuple(r[1:5])
        if key in first:
            assert first[key] == r.id_region
    assert sorted(r.id_region for r in final) == list(range(1, len(final) + 1))


def test_full_refresh_restart_gives_same_rows(spark, scratch_dir):
    tables_dir = data_dir("sf0.001")
    root = _fresh(scratch_dir, "refresh")
    run = "run1"
    # Complete the first three stages only, as if the run had stopped there.
    refresh_out = refresh.full_refresh(spark, tables_dir, root, run_id=run)
    expected = duck(tables_dir).execute(ENRICHED_REVIEWS_SQL).fetchall()
    assert_same_rows(refresh_out.collect(), expected, refresh_out.columns)
    for stage in refresh.STAGES[3:]:
        shutil.rmtree(os.path.join(root, stage, f"run={run}"))
    log = spark.read.parquet(f"{root}/_completed").filter(F.col("stage").isin(refresh.STAGES[:3]))
    log_dir = _fresh(scratch_dir, "log")
    log.write.parquet(log_dir)
    shutil.rmtree(f"{root}/_completed")
    spark.read.parquet(log_dir).write.parquet(f"{root}/_completed")
    resumed = refresh.full_refresh(spark, tables_dir, root, run_id=run)
    assert_same_rows(resumed.collect(), expected, resumed.columns)


def test_stream_merge_resumes_across_drops(spark, scratch_dir):
    tables_dir = data_dir("sf0.001")
    landing = _fresh(scratch_dir, "landing")
    os.makedirs(landing)
    for export in ("a", "b"):
        table = pq.read_table(f"{tables_dir}/review_export_{export}.parquet")
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), f"{landing}/review_export_{export}-1.parquet")
    out = _fresh(scratch_dir, "merged")
    reviews_stream.start_merge(spark, landing, out).awaitTermination()
    for export in ("a", "b"):
        table = pq.read_table(f"{tables_dir}/review_export_{export}.parquet")
        half = table.num_rows // 2
        pq.write_table(table.slice(half), f"{landing}/review_export_{export}-2.parquet")
    reviews_stream.start_merge(spark, landing, out).awaitTermination()
    merged = reviews_stream.read_merged(spark, out)
    expected = duck(tables_dir).execute(STREAM_MERGED_REVIEWS_SQL).fetchall()
    assert_same_rows(merged.collect(), expected, merged.columns)
    # A repeated delivery adds nothing to the changelog.
    written = spark.read.parquet(f"{out}/changes").count()
    shutil.copy(f"{landing}/review_export_a-1.parquet", f"{landing}/review_export_a-3.parquet")
    reviews_stream.start_merge(spark, landing, out).awaitTermination()
    assert spark.read.parquet(f"{out}/changes").count() == written


def test_suites_write_every_report(spark):
    tables_dir = data_dir("sf0.01")
    ranked = jobs.ranked_report_suite(spark, tables_dir).collect()
    assert [r.report for r in ranked] == refresh.RANKED_REPORTS
    radiation = jobs.radiation_report_suite(spark, tables_dir).collect()
    assert [r.report for r in radiation] == refresh.RADIATION_REPORTS
    assert all(r.n_rows > 0 for r in radiation)


def test_merge_is_idempotent(spark):
    tables_dir = data_dir("odd")
    clean = jobs.Inputs(spark, tables_dir).clean
    assert cleaning.dedup_reviews(clean).count() == clean.count()
    assert clean.select(*REVIEW_COLUMNS).subtract(jobs.filter_valid_reviews(spark, tables_dir).select(*REVIEW_COLUMNS)).count() == 0


def _split_drops(tables_dir: str, landing: str, table: str, key: str | None = None) -> None:
    """Write ``table`` as two drop files in ``landing``; with ``key``, the
    rows with the larger ``key`` values land in the first drop."""
    data = pq.read_table(f"{tables_dir}/{table}.parquet")
    if key:
        data = data.sort_by([(key, "descending")])
    half = data.num_rows // 2
    pq.write_table(data.slice(0, half), f"{landing}/{table}-1.parquet")
    pq.write_table(data.slice(half), f"{landing}/{table}-2.parquet")


def test_stream_geocode_lookup_keeps_latest_success_when_older_arrives_later(spark, scratch_dir):
    from terroir.plans.duckdb_sql import GAZETTEER_SQL
    from terroir.streaming import geocode as geocode_stream

    tables_dir = data_dir("odd")
    landing = _fresh(scratch_dir, "responses")
    os.makedirs(landing)
    _split_drops(tables_dir, landing, "geocode_responses", key="requested_at")
    out = _fresh(scratch_dir, "gazetteer")
    geocode_stream.start_gazetteer(spark, landing, out, max_files_per_trigger=1).awaitTermination()
    got = geocode_stream.read_gazetteer(spark, out)
    expected = duck(tables_dir).execute(GAZETTEER_SQL).fetchall()
    assert_same_rows(got.collect(), expected, got.columns)


def test_stream_arrivals_and_enrich_resume_without_double_counting(spark, scratch_dir):
    from terroir.plans.duckdb_sql import ARRIVALS_BY_DAY_SQL, STREAM_ENRICHED_SQL

    tables_dir = data_dir("sf0.001")
    landing = _fresh(scratch_dir, "drops")
    os.makedirs(landing)
    for export in ("a", "b"):
        table = pq.read_table(f"{tables_dir}/review_export_{export}.parquet")
        pq.write_table(table.slice(0, 100), f"{landing}/review_export_{export}-1.parquet")
    arrivals, enriched = _fresh(scratch_dir, "arrivals"), _fresh(scratch_dir, "enriched")
    inp = jobs.Inputs(spark, tables_dir)
    dimension, radiation = inp.dimension, inp.region_radiation
    reviews_stream.start_arrivals(spark, landing, arrivals).awaitTermination()
    reviews_stream.start_enrich(spark, landing, dimension, radiation, enriched).awaitTermination()
    for export in ("a", "b"):
        table = pq.read_table(f"{tables_dir}/review_export_{export}.parquet")
        pq.write_table(table.slice(100), f"{landing}/review_export_{export}-2.parquet")
    reviews_stream.start_arrivals(spark, landing, arrivals).awaitTermination()
    reviews_stream.start_enrich(spark, landing, dimension, radiation, enriched).awaitTermination()
    con = duck(tables_dir)
    got = read_snapshot(spark, f"{arrivals}/table")
    assert_same_rows(got.collect(), con.execute(ARRIVALS_BY_DAY_SQL).fetchall(), got.columns)
    rows = reviews_stream.read_enriched(spark, enriched)
    assert_same_rows(rows.collect(), con.execute(STREAM_ENRICHED_SQL).fetchall(), rows.columns)


def test_readers_never_see_half_a_snapshot(spark, scratch_dir):
    path = _fresh(scratch_dir, "snapshots")
    write = snapshot_writer(path, keep=2)
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, path)
    for batch_id in range(4):
        write(spark.range(batch_id + 1), batch_id)
        assert read_snapshot(spark, path).count() == batch_id + 1
    assert sorted(os.listdir(path)) == ["batch-000000000002", "batch-000000000003"]
    # A stop while batch 4 is written leaves files but no mark of success.
    spark.range(2).write.parquet(f"{path}/batch-000000000004")
    os.remove(f"{path}/batch-000000000004/_SUCCESS")
    assert read_snapshot(spark, path).count() == 4
    restarted = snapshot_writer(path, keep=2)
    restarted(spark.range(9), 3)  # complete already, so the replay changes nothing
    assert read_snapshot(spark, path).count() == 4
    restarted(spark.range(5), 4)
    assert read_snapshot(spark, path).count() == 5


def test_arrival_days_are_utc_whatever_the_session_time_zone(spark):
    from terroir.plans.duckdb_sql import ARRIVALS_BY_DAY_SQL, INCREMENTAL_REGIONS_SQL

    tables_dir = data_dir("sf0.001")
    con = duck(tables_dir)
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        regions_out = jobs.incremental_region_dimension(spark, tables_dir).collect()
        days = jobs.stream_arrivals_by_day(spark, tables_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(regions_out, con.execute(INCREMENTAL_REGIONS_SQL).fetchall(), list(regions_out[0].asDict()))
    assert_same_rows(days, con.execute(ARRIVALS_BY_DAY_SQL).fetchall(), list(days[0].asDict()))


def test_station_csv_scan_reads_every_delivery(spark, scratch_dir):
    from terroir.sources.csv import station_csv_scan

    folder = _fresh(scratch_dir, "station_csv")
    os.makedirs(folder)
    header = "Country (ISO 3166-1),Place,Lattitude,Longitude," + ",".join(f"Radiation M{m}" for m in range(1, 13))
    # Station rows below are made up for the test.
    values = ",".join(f"{m}.50" for m in range(1, 13))
    with open(f"{folder}/Albania.csv", "w", encoding="utf-8") as fh:
        fh.write(f'{header}\nAL,Tiranë,41.33,19.82,{values}\nAL,"Durrës, port",41.31,19.45,{values}\n')
    with open(f"{folder}/Albania_solardata_1.csv", "w", encoding="utf-8") as fh:
        fh.write(f"{header}\nAL,Tiranë,41.33,19.82,{values}\n")
    rows = station_csv_scan(spark, folder).collect()
    assert sorted((r.place, r.source_file) for r in rows) == [
        ("Durrës, port", "Albania.csv"), ("Tiranë", "Albania.csv"), ("Tiranë", "Albania_solardata_1.csv")
    ]
    assert rows[0].rad_12 == Decimal("12.50")
    from terroir.plans import stations as station_plans

    loaded = station_plans.load_stations(station_csv_scan(spark, folder)).collect()
    assert sorted((r.place, r.n_files) for r in loaded) == [("Durrës, port", 1), ("Tiranë", 2)]


def test_sql_over_views(spark):
    tables_dir = data_dir("sf0.001")
    counts = {r.view: r.n_rows for r in jobs.sql_views(spark, tables_dir).collect()}
    assert counts["enriched_reviews"] <= counts["clean_reviews"] <= counts["review_export_a"] + counts["review_export_b"]
    from terroir.sources.views import sql_over_view

    out = sql_over_view(jobs.Inputs(spark, tables_dir).clean, "wine", "SELECT MAX(points) AS m FROM wine").first()
    assert out.m <= 100


def test_second_full_refresh_keeps_first_outputs_and_rows(spark, scratch_dir):
    tables_dir = data_dir("sf0.001")
    root = _fresh(scratch_dir, "refresh2")
    first = refresh.full_refresh(spark, tables_dir, root, run_id="one").collect()
    second = refresh.full_refresh(spark, tables_dir, root, run_id="two").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    for stage in refresh.STAGES:
        assert os.path.isdir(os.path.join(root, stage, "run=one"))
        assert os.path.isdir(os.path.join(root, stage, "run=two"))
    latest = refresh.latest_output(spark, root, "enriched_reviews")
    assert latest.count() == len(second)


def test_merge_reviews_writes_dimension_and_counts(spark, scratch_dir):
    tables_dir = data_dir("odd")
    out = _fresh(scratch_dir, "merge")
    clean = jobs.merge_reviews(spark, tables_dir, out_dir=out)
    counts = {r.stage: r.n_rows for r in spark.read.parquet(f"{out}/merge_counts").collect()}
    raw = jobs.union_sources(spark, tables_dir).count()
    valid = jobs.filter_valid_reviews(spark, tables_dir).count()
    assert counts == {"raw": raw, "valid": valid, "distinct": clean.count()}
    dim = spark.read.parquet(f"{out}/region_dimension")
    assert dim.count() == clean.select("country", "province", "region_1", "region_2").distinct().count()
