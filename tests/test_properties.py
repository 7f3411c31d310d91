"""Properties that hold for any input: the binned join equals the nested loop.

Points and rectangles are generated on a coarse lattice, so many points lie
exactly on edges and many rectangles share them.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from geodensity.operators import containment

coord = st.integers(min_value=-40, max_value=40).map(lambda v: v / 8.0)
points = st.lists(st.tuples(coord, coord), min_size=0, max_size=25)
rects = st.lists(st.tuples(coord, coord, st.integers(0, 30).map(lambda v: v / 8.0),
                           st.integers(0, 30).map(lambda v: v / 8.0)), min_size=0, max_size=12)


def _nested_loop(pts, rs):
    out = []
    for i, (x0, y0, w, h) in enumerate(rs):
        for j, (x, y) in enumerate(pts):
            if x0 <= x <= x0 + w and y0 <= y <= y0 + h:
                out.append((i, j))
    return sorted(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pts=points, rs=rects, bin_size=st.sampled_from([0.05, 0.3, 1.0, 7.0]),
       per_axis=st.sampled_from([3, 4, 8]))
def test_binned_join_equals_nested_loop(spark, pts, rs, bin_size, per_axis):
    p = spark.createDataFrame([(j, float(x), float(y)) for j, (x, y) in enumerate(pts)],
                              "pid INT, lon DOUBLE, lat DOUBLE")
    r = spark.createDataFrame(
        [(i, float(x0), float(y0), float(x0 + w), float(y0 + h)) for i, (x0, y0, w, h) in enumerate(rs)],
        "rid INT, min_lon DOUBLE, min_lat DOUBLE, max_lon DOUBLE, max_lat DOUBLE")
    got = sorted((row.rid, row.pid) for row in containment.join_points_zones(
        p, r, bin_size=bin_size, max_bins_per_axis=per_axis).select("rid", "pid").collect())
    assert got == _nested_loop(pts, rs)


def test_huge_and_far_rectangles_use_the_catch_all_bin(spark):
    p = spark.createDataFrame([(0, 1.0, 1.0), (1, 1e13, 5.0)], "pid INT, lon DOUBLE, lat DOUBLE")
    r = spark.createDataFrame([(0, -1e300, -1e300, 1e300, 1e300), (1, 0.0, 0.0, 2.0, 2.0)],
                              "rid INT, min_lon DOUBLE, min_lat DOUBLE, max_lon DOUBLE, max_lat DOUBLE")
    got = sorted((row.rid, row.pid) for row in containment.join_points_zones(p, r).collect())
    assert got == [(0, 0), (0, 1), (1, 0)]
