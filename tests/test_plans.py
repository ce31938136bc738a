"""Small hand-built cases for the domain plans, including odd rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from terroir import jobs
from terroir.operators.stats import score_price_stats
from terroir.plans import cleaning, enrich, radiation_reports, ranked_reports, regions, stations
from terroir.sources.schemas import CLEAN_REVIEWS, RADIATION_STATIONS, REVIEW_EXPORT_B
from tests.conftest import data_dir

CLEAN_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_REVIEWS.fields)


def review(country="US", description="d", points=90, price=20.0, province="P", region_1=None,
           region_2=None, variety="V", winery="W", designation=None):
    return (country, description, designation, points, price, province, region_1, region_2, variety, winery)


def test_validation_edges(spark):
    raw = [
        (1, "x" * 29, "d", None, "1", None, None, None, None, "v", "w", None),
        (2, "x" * 30, "d", None, "90", "10", None, None, None, "v", "w", None),
        (3, "US", "d", None, "0", "10", None, None, None, "v", "w", None),
        (4, "US", "d", None, "n/a", "10", None, None, None, "v", "w", None),
        (5, None, "d", None, "90", "10", None, None, None, "v", "w", None),
        (6, "Ελλάδα", "d", None, "88.5", "", None, None, None, "v", "w", None),
    ]
    df = spark.createDataFrame(raw, REVIEW_EXPORT_B)
    valid = cleaning.filter_valid_reviews(cleaning.conform_reviews(df, "b"))
    assert sorted(r.row_no for r in valid.collect()) == [1, 6]
    bad = cleaning.quarantine_invalid_reviews(df.limit(0), df).collect()
    assert {r.row_no: r.reason for r in bad} == {
        2: "country_too_long", 3: "points_not_positive", 4: "points_missing", 5: "country_null"
    }


def test_dedup_keeps_case_space_and_unicode_form_apart(spark):
    rows = [review(winery="Château"), review(winery="Château"), review(winery="Château "),
            review(winery="Château"), review(country="us")]
    clean = cleaning.dedup_reviews(spark.createDataFrame(rows, CLEAN_DDL))
    assert clean.count() == 4


def test_thresholds_and_rank_gaps(spark):
    rows = []
    rows += [review(country="A", variety="v20", points=90, description=f"a{i}") for i in range(20)]
    rows += [review(country="A", variety="v21", points=85, description=f"b{i}") for i in range(21)]
    rows += [review(country="B", variety="v21", points=95, description=f"c{i}") for i in range(9)]
    rows += [review(country="C", variety="v20", points=80, description=f"d{i}") for i in range(30)]
    rows += [review(country="D", variety="t20", points=99, description=f"e{i}") for i in range(20)]
    clean = spark.createDataFrame(rows, CLEAN_DDL)
    best = ranked_reports.best_varieties(clean).collect()
    # v21 averages 88 and v20 84; t20 has exactly 20 reviews and is dropped.
    assert [(r.variety, r.n_tested, r.row_num) for r in best] == [("v21", 30, 1), ("v20", 50, 2)]
    countries = ranked_reports.best_countries(clean).orderBy("row_num").collect()
    # D (99, 20 reviews) and B (95, 9 reviews) rank above A but are dropped.
    assert [(r.country, r.row_num) for r in countries] == [("A", 3), ("C", 4)]


def test_points_mean_rounds_half_up(spark):
    scores = [88, 88, 88, 88, 88, 88, 88, 89]
    rows = [review(points=p, description=str(i), variety="x") for i, p in enumerate(scores)]
    clean = spark.createDataFrame(rows, CLEAN_DDL)
    got = clean.groupBy("variety").agg(*score_price_stats()).first()
    assert got.points_mean == Decimal("88.13")
    one = spark.createDataFrame([review(price=None)], CLEAN_DDL)
    stats = ranked_reports.country_ranking_all(one).first()
    assert stats.points_stddev is None and stats.price_mean is None and stats.n_tested == 1


def test_colliding_labels_do_not_duplicate_reviews(spark):
    rows = [review(province="Lakeshore", region_1=None, region_2="North Fork", description="x"),
            review(province="Lakeshore", region_1="North Fork", region_2=None, description="y")]
    clean = spark.createDataFrame(rows, CLEAN_DDL)
    dim = regions.build_region_dimension(clean)
    assert dim.select("region_label").distinct().count() == 1 and dim.count() == 2
    attached = regions.attach_region(clean, dim)
    assert attached.count() == 2 and attached.select("id_region").distinct().count() == 2
    collisions = regions.region_key_collisions(clean, dim).collect()
    assert [(r.n_regions, r.n_reviews, r.extra_rows) for r in collisions] == [(2, 2, 2)]


def test_null_key_in_top_list_takes_a_slot(spark):
    rows = [review(variety=None, points=99, description=f"n{i}") for i in range(25)]
    rows += [review(variety="a", points=90, description=f"a{i}") for i in range(25)]
    rows += [review(variety="b", points=85, description=f"b{i}") for i in range(25)]
    clean = spark.createDataFrame(rows, CLEAN_DDL)
    varieties = ranked_reports.best_varieties(clean)
    out = ranked_reports.best_countries_for_top_varieties(clean, varieties, n=2).collect()
    assert [(r.country, r.variety) for r in out] == [("US", "a")]


def _enriched(spark, rows):
    ddl = "id_region bigint, radiation_avg double, " + CLEAN_DDL
    return spark.createDataFrame(rows, ddl)


def test_lowest_score_groups_repeat_rows_and_highest_can_be_empty(spark):
    rows = [
        (1, 10.0, *review(points=80, region_1="R1", description="a")),
        (2, 10.0, *review(points=80, region_1="R2", description="b")),
        (3, 12.0, *review(points=95, price=None, description="c")),
    ]
    e = _enriched(spark, rows)
    low = radiation_reports.lowest_score_groups(e).collect()
    assert len(low) == 2 and low[0] == low[1]
    assert radiation_reports.highest_score_reviews(e).count() == 0


def test_station_annual_mean_and_tie_on_coordinates(spark):
    months = [Decimal(x) for x in "6.62 9.43 14.15 18.72 23.87 27.32 27.68 24.08 17.82 11.41 7.24 5.62".split()]
    rows = [
        ("AL", "Alpha", 10.0, 10.0, *months, "Albania.csv"),
        ("AL", "Beta", 10.0, 10.0, *months, "Albania.csv"),
        ("AL", "Beta", 10.0, 10.0, *months, "Albania_solardata_1.csv"),
        ("AL", "Gamma", 50.0, 50.0, *[None] + months[1:], "Albania.csv"),
        ("AL", "Delta", 60.0, 60.0, *[Decimal("-1.00")] + months[1:], "Albania.csv"),
    ]
    raw = spark.createDataFrame(rows, RADIATION_STATIONS)
    st = stations.load_stations(raw)
    got = {r.place: r for r in st.collect()}
    assert round(got["Alpha"].radiation_avg, 2) == 16.16 and got["Alpha"].usable
    assert got["Beta"].n_files == 2 and got["Gamma"].radiation_avg is None and not got["Gamma"].usable
    assert not got["Delta"].usable
    issues = {(r.station_id, r.issue, r.month) for r in stations.station_quality(st).collect()}
    ids = {p: r.station_id for p, r in got.items()}
    assert (ids["Beta"], "repeated_delivery", None) in issues
    assert (ids["Alpha"], "shared_coordinates", None) in issues
    assert (ids["Gamma"], "missing_month", 1) in issues and (ids["Delta"], "out_of_range", 1) in issues
    coords = spark.createDataFrame([(1, "p", 10.0, 10.0), (2, "q", None, None)], "id_region bigint, place string, lat double, lon double")
    matched = enrich.nearest_station(coords, st).collect()
    assert [(r.id_region, r.station_id) for r in matched] == [(1, min(ids["Alpha"], ids["Beta"]))]


def test_correlations_need_two_values_and_variance(spark):
    rows = [(1, 10.0, *review(points=90, price=5.0, description="a", country="A")),
            (1, 10.0, *review(points=91, price=6.0, description="b", country="A")),
            (1, 11.0, *review(points=92, price=None, description="c", country="B"))]
    e = _enriched(spark, rows)
    got = {r.pair: (r.n, r.r) for r in radiation_reports.score_correlations(e).collect()}
    assert got["points_price"][0] == 2 and got["points_price"][1] == pytest.approx(1.0)
    by_country = {r.country: r for r in radiation_reports.score_correlations_by_country(e).collect()}
    assert by_country["A"].r_points_radiation is None
    assert by_country["B"].n_price == 0 and by_country["B"].r_points_price is None


def _executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_never_evaluate_python_per_row_or_pair_all_rows(spark):
    tables_dir = data_dir("sf0.001")
    names = [
        "best_varieties", "price_by_points", "geocode_regions", "number_clean_reviews", "station_coverage",
        "nearest_station", "enrich_reviews", "lowest_score_groups", "price_extreme_reviews",
        "best_countries_for_top_varieties", "station_quality", "station_match_changes",
    ]
    for name in names:
        plan = _executed_plan(getattr(jobs, name)(spark, tables_dir))
        for bad in ("EvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_deduplication_aggregates_before_the_shuffle(spark):
    inp = jobs.Inputs(spark, data_dir("sf0.001"))
    plan = _executed_plan(inp.clean_once)
    # A partial aggregate below the exchange and a final one above it.
    assert plan.count("HashAggregate") >= 2 and "Exchange" in plan
