"""Property tests: operators agree with brute force on generated inputs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from terroir.operators.nearest import nearest_site
from terroir.operators.numbering import dense_number

# Coarse coordinates make exact distance ties and shared coordinates common.
coordinate = st.tuples(st.integers(-18, 18).map(lambda v: v * 5.0), st.integers(-36, 36).map(lambda v: v * 5.0))


def _planar_best(point, sites):
    return min((math.sqrt((point[0] - s[1]) ** 2 + (point[1] - s[2]) ** 2), s[0]) for s in sites)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    points=st.lists(coordinate, min_size=1, max_size=25),
    sites=st.lists(coordinate, min_size=1, max_size=25),
)
def test_nearest_site_equals_brute_force(spark, points, sites):
    site_rows = [(i + 1, lat, lon) for i, (lat, lon) in enumerate(sites)]
    point_rows = [(i, lat, lon) for i, (lat, lon) in enumerate(points)]
    pdf = spark.createDataFrame(point_rows, "point_id long, lat double, lon double")
    sdf = spark.createDataFrame(site_rows, "site_id long, lat double, lon double")
    got = {r.point_id: (r.distance, r.site_id) for r in nearest_site(pdf, sdf).collect()}
    assert set(got) == {p[0] for p in point_rows}
    for pid, lat, lon in point_rows:
        d, sid = _planar_best((lat, lon), site_rows)
        assert got[pid][1] == sid
        assert math.isclose(got[pid][0], d, abs_tol=1e-9)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.tuples(st.sampled_from(["a", "b", "B", "é", None]), st.integers(0, 5)), min_size=0, max_size=60))
def test_dense_number_equals_sorted_position(spark, keys):
    rows = [(k, v, i) for i, (k, v) in enumerate(keys)]
    df = spark.createDataFrame(rows, "k string, v int, u int")
    got = [(r.id, r.k, r.v, r.u) for r in dense_number(df, ["k", "v", "u"]).orderBy("id").collect()]
    expected = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2]))
    assert got == [(i + 1, *r) for i, r in enumerate(expected)]
