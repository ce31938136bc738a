"""Hand-written cases for the operators and column functions."""

from __future__ import annotations

import itertools
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from terroir.functions.columns import conform_points, conform_price, extract_coordinates, place_key, round2
from terroir.operators import nearest
from terroir.operators.nearest import nearest_site
from terroir.operators.numbering import dense_number, desc, running_totals, short_range_keys


def test_conform_score_and_price(spark):
    df = spark.createDataFrame(
        [("n/a", "N/A"), ("87.5", "15.0"), ("90", "15"), ("0", "$15"), ("-3.7", ""), (None, None)],
        "points string, price string",
    )
    got = df.select(conform_points("points").alias("p"), conform_price("price").alias("q")).collect()
    assert [(r.p, r.q) for r in got] == [
        (None, None), (87, 15.0), (90, 15.0), (0, None), (-3, None), (None, None)
    ]


def test_round_half_up_from_shortest_text(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (705 / 8,), (None,)], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [Decimal("1.01"), Decimal("2.68"), Decimal("88.13"), None]


def test_place_key_cases(spark):
    rows = [
        ("France", "Rhône Valley", "Côte Rôtie", None),
        ("US", "Lakeshore", None, "North Fork"),
        ("Italy", None, None, None),
        (None, "A", "B", "C"),
        ("Turkey", "Ağrı dağı", None, None),
    ]
    df = spark.createDataFrame(rows, "country string, province string, region_1 string, region_2 string")
    got = [r[0] for r in df.select(place_key()).collect()]
    assert got == ["Cote+Rotie,France", "North+Fork,US", "Italy", "", "Agri+dagi,Turkey"]


def test_extract_coordinates_cases(spark):
    # Response pages below are made up for the test.
    pages = [
        'x search_results = [{"lat": "1.5", "lon": "-2.25", "display_name": "a"}, {"lat": "9", "lon": "9"}]',
        'no marker here "lat": "1.0", "lon": "2.0"',
        "search_results = []",
        'search_results = [{"lat": "n/a", "lon": "3.5"}]',
        None,
        '"lon": "7" before search_results = [{"lat": "4.0", "lon": "5.0"}]',
    ]
    df = spark.createDataFrame([(p,) for p in pages], "body string")
    lat, lon = extract_coordinates("body")
    got = [(r[0], r[1]) for r in df.select(lat, lon).collect()]
    assert got == [(1.5, -2.25), (None, None), (None, None), (None, 3.5), (None, None), (4.0, 5.0)]


def test_dense_number_is_exact_and_partition_independent(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None, "é", "B"]), rng.randint(0, 50), i) for i in range(500)]
    expected = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), -r[1], r[2]))
    for parts in (1, 3, 17):
        df = spark.createDataFrame(rows, "k string, v int, u int").repartition(parts)
        got = dense_number(df, ["k", desc("v"), "u"], id_col="id").orderBy("id").collect()
        assert [r.id for r in got] == list(range(1, 501))
        assert [(r.k, r.v, r.u) for r in got] == expected


def test_dense_number_across_many_sorted_partitions(spark):
    # Without coalescing, the sort leaves several partitions, so ids come
    # from partition offsets rather than from a single partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(i % 13, i) for i in range(1000)]
        df = spark.createDataFrame(rows, "k int, u int").repartition(6)
        got = dense_number(df, ["k", "u"], id_col="id").orderBy("id").collect()
        assert [r.id for r in got] == list(range(1, 1001))
        assert [(r.k, r.u) for r in got] == sorted(rows)
        totals = running_totals(df, ["k", "u"], ["u"]).orderBy("k", "u").collect()
        assert [r.cum_u for r in totals] == list(itertools.accumulate(u for _, u in sorted(rows)))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_running_totals_match_prefix_sums(spark):
    rows = [(i, (i * 7) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "i int, x long").repartition(5)
    got = running_totals(df, ["i"], ["x"]).orderBy("i").collect()
    assert [r.cum_x for r in got] == list(itertools.accumulate(x for _, x in rows))


def _brute_nearest(points, sites, metric):
    out = {}
    for pid, plat, plon in points:
        best = None
        for sid, slat, slon in sites:
            if metric == "planar":
                d = math.sqrt((plat - slat) ** 2 + (plon - slon) ** 2)
            else:
                a = math.sin(math.radians(slat - plat) / 2) ** 2 + math.cos(math.radians(plat)) * math.cos(
                    math.radians(slat)
                ) * math.sin(math.radians(slon - plon) / 2) ** 2
                d = 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))
            if best is None or (d, sid) < best:
                best = (d, sid)
        out[pid] = best
    return out


def test_nearest_site_matches_brute_force(spark):
    rng = random.Random(11)
    # Clustered sites, duplicated coordinates and far-away points exercise
    # every level of the search.
    sites = [(i, round(rng.uniform(35, 60), 2), round(rng.uniform(-10, 30), 2)) for i in range(1, 120)]
    sites += [(200, sites[0][1], sites[0][2]), (201, -40.0, 170.0)]
    points = [(i, round(rng.uniform(-89, 89), 2), round(rng.uniform(-179, 179), 2)) for i in range(300)]
    points += [(1000, sites[0][1], sites[0][2]), (1001, None, 3.0)]
    pdf = spark.createDataFrame(points, "point_id long, lat double, lon double")
    sdf = spark.createDataFrame(sites, "site_id long, lat double, lon double")
    for metric in ("planar", "haversine"):
        got = {r.point_id: (r.distance, r.site_id) for r in nearest_site(pdf, sdf, metric=metric).collect()}
        want = _brute_nearest([p for p in points if p[1] is not None], sites, metric)
        assert set(got) == set(want)
        for pid, (d, sid) in want.items():
            assert got[pid][1] == sid, (metric, pid, got[pid], (d, sid))
            assert math.isclose(got[pid][0], d, rel_tol=1e-9, abs_tol=1e-9)
    assert got[1000][1] == sites[0][0]


def test_nearest_site_prefers_planar_or_great_circle(spark):
    points = spark.createDataFrame([(1, -32.9, -68.8)], "point_id long, lat double, lon double")
    sites = spark.createDataFrame([(1, -23.43, -70.45), (2, -36.77, -59.88)], "site_id long, lat double, lon double")
    assert nearest_site(points, sites, metric="planar").first().site_id == 1
    assert nearest_site(points, sites, metric="haversine").first().site_id == 2


def test_nearest_site_without_sites_is_empty(spark):
    points = spark.createDataFrame([(1, 1.0, 1.0)], "point_id long, lat double, lon double")
    sites = spark.createDataFrame([], "site_id long, lat double, lon double")
    assert nearest_site(points, sites).count() == 0


def _brute_two_means(values):
    xs = sorted(values)
    distinct = sorted(set(xs))
    best = None
    for t in distinct[:-1]:
        lo = [x for x in xs if x <= t]
        hi = [x for x in xs if x > t]
        cost = sum((x - sum(lo) / len(lo)) ** 2 for x in lo) + sum((x - sum(hi) / len(hi)) ** 2 for x in hi)
        if best is None or cost < best[0] - 1e-9:
            best = (cost, sum(lo) / len(lo), len(lo), sum(hi) / len(hi), len(hi))
    return best


def test_with_null_keys_grouping(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "variety string")
    assert df.agg(F.count_distinct("variety")).first()[0] == 1


def test_dense_number_with_prefix_ranges(spark):
    # Long texts that share their first characters differ only later on.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stem = "x" * 70
        rows = [(c, stem + t, i) for i, (c, t) in enumerate(
            [("B", "b"), ("A", "z"), ("A", "a"), (None, "q"), ("B", "a"), ("A", "m")] * 40
        )]
        df = spark.createDataFrame(rows, "c string, t string, u int").repartition(5)
        ranges = [F.col("c").asc_nulls_first(), F.substring("t", 1, 8).asc_nulls_first()]
        got = dense_number(df, ["c", "t", "u"], range_by=ranges).orderBy("id").collect()
        expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2]))
        assert [(r.c, r.t, r.u) for r in got] == expected
        assert [r.id for r in got] == list(range(1, len(rows) + 1))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_short_range_keys_split_rows_with_null_and_short_texts(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        texts = [None, "", "abcd", "abcde", "abcdz", "ab"]
        rows = [("A", None, f"w{i:05}") for i in range(10_000)]
        rows += [(c, t, u) for c in ("A", "B", None) for t in texts for u in ("x", "abcdq", "abcd", None)]
        df = spark.createDataFrame(rows, "c string, t string, u string").repartition(5)
        keys = short_range_keys(df, ["c", "t", "u"], 4)
        got = dense_number(df, ["c", "t", "u"], range_by=keys).orderBy("id").collect()
        nulls_first = lambda row: [(v is not None, v or "") for v in row]
        assert [(r.c, r.t, r.u) for r in got] == sorted(rows, key=nulls_first)
        assert [r.id for r in got] == list(range(1, len(rows) + 1))
        # One country without descriptions still spreads over the ranges.
        longer = short_range_keys(df, ["c", "t", "u"], 8)
        sizes = df.repartitionByRange(4, *longer).groupBy(F.spark_partition_id()).count().collect()
        assert max(n for _, n in sizes) < 5_000
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_crowded_sites_are_split_until_points_meet_few(spark):
    rng = random.Random(5)
    crowd = [(i, 40 + rng.random() / 500, -70 + rng.random() / 500) for i in range(3000)]
    sites = [*crowd, (3000, 0.0, 0.0), (3001, 0.0, 90.0), (3002, -89.0, 12.0), (3003, 90.0, 0.0)]
    points = [(i, 40 + rng.random() / 400, -70 + rng.random() / 400) for i in range(150)]
    points += [(150, 0.0, 0.0), (151, 1.0, 89.0), (152, 35.0, -60.0), (153, 90.0, 5.0), (154, 40.0, 110.0)]
    pdf = spark.createDataFrame(points, "point_id long, lat double, lon double")
    sdf = spark.createDataFrame(sites, "site_id long, lat double, lon double")
    for metric in ("planar", "haversine"):
        got = {r.point_id: r.site_id for r in nearest_site(pdf, sdf, metric=metric).collect()}
        want = _brute_nearest(points, sites, metric)
        assert got == {i: site for i, (_, site) in want.items()}

    at = sdf.select(F.col("lat").alias("_s0"), F.col("lon").alias("_s1"))
    tree, last = nearest._cell_tree(at, ["_s0", "_s1"], 128.0)
    near = pdf.where("point_id < 150").select(*[F.col(c).alias(n) for c, n in (("lat", "_plat"), ("lon", "_plon"), ("lat", "_p0"), ("lon", "_p1"))])
    left = nearest._descend(near, tree, last, 2).join(tree.where(F.col("_level") == last), ["_c0", "_c1"])
    assert left.agg(F.sum("_n")).first()[0] <= 150 * 4 * nearest.CELL_SITES
