"""Small hand-made inputs with answers worked out by hand from the rules.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row

from geodensity.functions.grid import DEFAULT_GRID, Grid
from geodensity.operators import cells, ingest, zones

TRIP_SCHEMA = "pickup_time STRING, pickup_point STRING, src_file STRING, src_line BIGINT"
ZONE_SCHEMA = "zone_line STRING, zone_file STRING, line_no BIGINT"

POINTS = ["(0,0)", "(1,1)", "(2,2)", "(2.000001,2)", "(5,5)", "(10.5,10.5)", "(1,1,1)", "(NaN,1)"]
ZONES = ["0,0,2,2", "0,0,2,2", "0.0,0.0,2.0,2.0", "1,1,3,3", "10,10,11,11", "5,5,5,5",
         "5,5,6,6,", "3,3,1,1", "20,20,21,21", "0,0,2", "0,0,NaN,NaN"]
EXPECTED_ZONES = [("0,0,2,2", 6), ("0.0,0.0,2.0,2.0", 3), ("1,1,3,3", 3), ("10,10,11,11", 1),
                  ("5,5,5,5", 1), ("5,5,6,6,", 1)]


def _trips(spark, points, times=None):
    times = times or ["2009-01-24 16:18:23"] * len(points)
    return spark.createDataFrame(
        [(t, p, "f", i + 1) for i, (t, p) in enumerate(zip(times, points))], TRIP_SCHEMA)


def _zones(spark, lines):
    return spark.createDataFrame([(z, "z", i + 1) for i, z in enumerate(lines)], ZONE_SCHEMA)


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "shuffle"])
@pytest.mark.parametrize("bin_size", [0.01, 0.5, 3.0])
def test_containment_rules(spark, strategy, bin_size):
    pts = ingest.valid_points(_trips(spark, POINTS)).select("lon", "lat")
    rects = ingest.upright_zones(_zones(spark, ZONES))
    got = zones.hot_zones(pts, rects, strategy=strategy, bin_size=bin_size).collect()
    assert [(r["rectangle"], r["count"]) for r in got] == EXPECTED_ZONES


def test_bad_point_fails_or_is_dropped(spark):
    rects = ingest.upright_zones(_zones(spark, ZONES))
    bad = _trips(spark, POINTS[:6] + ["(a,b)", None])
    dropped = ingest.valid_points(bad, on_error="drop").select("lon", "lat")
    got = zones.hot_zones(dropped, rects).collect()
    assert [(r["rectangle"], r["count"]) for r in got] == EXPECTED_ZONES
    failing = ingest.valid_points(bad, on_error="fail").select("lon", "lat")
    with pytest.raises(Exception, match="unreadable trip line"):
        zones.hot_zones(failing, rects).collect()


def test_zone_quarantine_reasons(spark):
    lines = ZONES + [None, "1,2,3,x", "-74.0, 40.7 ,-73.9,40.8\tstand"]
    got = {r["zone_line"]: r["reason"] for r in ingest.zone_quarantine(_zones(spark, lines)).collect()}
    assert got == {"3,3,1,1": "inverted", "0,0,2": "bad_fields", "0,0,NaN,NaN": "bad_number",
                   None: "null", "1,2,3,x": "bad_number"}
    kept = ingest.zone_table(_zones(spark, lines)).where("line_no = 14").collect()
    assert kept[0]["rectangle"] == "-74.0, 40.7 ,-73.9,40.8"
    assert (kept[0]["min_lon"], kept[0]["max_lat"]) == (-74.0, 40.8)


@pytest.mark.parametrize("lon,lat,x,y", [
    (-73.985, 40.758, -7399, 4075),
    (-74.50, 40.50, -7450, 4050),
    (-73.695, 40.905, -7370, 4090),
    (-73.93, 40.51, -7394, 4050),
    (-74.01, 40.76, -7401, 4075),
])
def test_cell_index_is_double_floor(spark, lon, lat, x, y):
    t = _trips(spark, [f"({lon},{lat})"])
    row = cells.assign_cells(ingest.valid_points(t, need_time=True), DEFAULT_GRID).collect()[0]
    assert (row["x"], row["y"], row["z"]) == (x, y, 24)


@pytest.mark.parametrize("text,dom,doy", [
    ("2009-01-24 16:18:23", 24, 24),
    ("2009-02-24 12:00:00", 24, 55),
    ("2012-12-31 23:59:59", 31, 366),
    (" 2009-01-24T16:18:23.250 ", 24, 24),
    ("2009-01-24", 24, 24),
    ("2009-02-30 01:00:00", None, None),
    ("2009-01-24 04:18:23 PM", None, None),
    ("24/01/2009 16:18", None, None),
    ("2009-01-24 25:10:00", None, None),
    (None, None, None),
])
def test_day_buckets(spark, text, dom, doy):
    d = ingest.with_pickup(_trips(spark, ["(1,1)"], [text])).collect()[0]
    assert d["time_ok"] == (dom is not None)
    if dom is not None:
        assert (d["pickup_ts"].day, d["pickup_ts"].timetuple().tm_yday) == (dom, doy)


@pytest.mark.parametrize("text,ok", [
    ("(-73.93,40.51)", True), ("( -73.93 , 40.51 )", True), ("(-73.93,40.51,)", True),
    ("-73.93,40.51", True), ("(1e1,2.)", True), ("(.5,-.5)", True),
    ("()", False), ("N/A", False), ("", False), ("(1,2,3)", False), ("(NaN,1)", False),
    ("(Infinity,1)", False), ("(1,)", False), ("(1e999,1)", False), ("(0x1p3,1)", False), (None, False),
])
def test_point_validity(spark, text, ok):
    d = ingest.with_pickup(_trips(spark, [text])).collect()[0]
    assert d["point_ok"] is ok
    assert (d["lon"] is None) == (not ok)


CELL_COUNTS = [
    ((-7399, 4075, 15), 5), ((-7398, 4075, 16), 3), ((-7450, 4050, 1), 2), ((-7451, 4070, 15), 4),
    ((-7450, 4050, 15), 1), ((-7450, 4070, 15), 1), ((0, 0, 15), 6),
]
EXPECTED_SCORES = [
    ((-7399, 4075, 15), 27, 8, 51.473308813), ((-7398, 4075, 16), 27, 8, 51.473308813),
    ((-7450, 4050, 1), 8, 2, 23.635285466), ((-7451, 4070, 15), 9, 1, 11.129919641),
    ((-7450, 4050, 15), 12, 1, 9.632742353), ((-7450, 4070, 15), 18, 1, 7.855219857),
    ((0, 0, 15), 0, 0, 0.0),
]


def _counts(spark, rows):
    return spark.createDataFrame([(x, y, z, c) for (x, y, z), c in rows],
                                 "x INT, y INT, z INT, count BIGINT")


def test_moments_on_the_default_grid(spark):
    m = cells.grid_moments(_counts(spark, CELL_COUNTS), DEFAULT_GRID).collect()[0]
    assert (m["n_cells"], m["n_occupied"], m["total"]) == (102951, 7, 22)
    assert math.isclose(m["mean"], 0.000213693893, rel_tol=1e-9)
    assert math.isclose(m["stddev"], 0.029892864414, rel_tol=1e-9)


def test_gi_star_on_the_default_grid(spark):
    counts = _counts(spark, CELL_COUNTS)
    sums = {(r["x"], r["y"], r["z"]): (r["weight"], r["neighbor_sum"])
            for r in cells.neighborhood_sums(counts, DEFAULT_GRID).collect()}
    top = cells.top_cells(cells.gi_star(counts, DEFAULT_GRID), k=50).collect()
    assert [(r["x"], r["y"], r["z"]) for r in top] == [c for c, *_ in EXPECTED_SCORES]
    for r, (cell, w, l, score) in zip(top, EXPECTED_SCORES):
        assert sums[cell] == (w, l)
        assert math.isclose(r["g_score"], score, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("grid,rows,expected", [
    (Grid(1.0, 0, 2, 0, 2, 0, 2), [((1, 1, 1), 4), ((0, 0, 0), 1)],
     {(1, 1, 1): 0.0, (0, 0, 0): 1.886008391}),
    (Grid(1.0, 0, 4, 0, 0, 1, 1), [((0, 0, 1), 1), ((4, 0, 1), 9)],
     {(0, 0, 1): -0.695608344, (4, 0, 1): 1.159347239}),
    (Grid(1.0, 0, 1, 0, 0, 1, 1), [((0, 0, 1), 3), ((1, 0, 1), 3)], {(0, 0, 1): 0.0, (1, 0, 1): 0.0}),
    (Grid(1.0, 0, 1, 0, 0, 1, 1), [], {}),
])
def test_gi_star_on_small_grids(spark, grid, rows, expected):
    got = {(r["x"], r["y"], r["z"]): r["g_score"]
           for r in cells.gi_star(_counts(spark, rows), grid).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-8, abs_tol=1e-9)


def test_negative_variance_fails(spark):
    rows = [((x, 0, 1), 1) for x in range(5)]
    with pytest.raises(Exception, match="negative variance"):
        cells.gi_star(_counts(spark, rows), Grid(1.0, 0, 1, 0, 0, 1, 1)).collect()


def test_repeating_the_input_keeps_every_score(spark):
    counts = _counts(spark, CELL_COUNTS)
    doubled = counts.withColumn("count", counts["count"] * 3)
    a = {(r.x, r.y, r.z): r.g_score for r in cells.gi_star(counts, DEFAULT_GRID).collect()}
    b = {(r.x, r.y, r.z): r.g_score for r in cells.gi_star(doubled, DEFAULT_GRID).collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], b[k], rel_tol=1e-9, abs_tol=1e-12) for k in a)


def test_full_grid_scores_match_occupied_scores(spark):
    counts = _counts(spark, CELL_COUNTS)
    occ = {(r.x, r.y, r.z): r.g_score for r in cells.gi_star(counts, DEFAULT_GRID).collect()}
    full = cells.gi_star_full_grid(counts, DEFAULT_GRID)
    assert full.count() == DEFAULT_GRID.n_cells
    inside = cells.filter_in_extent(full, DEFAULT_GRID).where("count > 0").collect()
    assert len(inside) == 5
    for r in inside:
        assert math.isclose(r.g_score, occ[(r.x, r.y, r.z)], rel_tol=1e-9)


def test_neighbor_pairs_skip_day_wrap_and_outside_neighbours(spark):
    rows = [((0, 0, 1), 1), ((0, 0, 31), 2), ((1, 1, 2), 3), ((-1, 0, 1), 4)]
    grid = Grid(1.0, 0, 5, 0, 5, 1, 31)
    got = {(r.x, r.y, r.z, r.nx, r.ny, r.nz) for r in cells.neighbor_pairs(_counts(spark, rows), grid).collect()}
    assert got == {
        (0, 0, 1, 0, 0, 1), (0, 0, 1, 1, 1, 2), (1, 1, 2, 0, 0, 1), (1, 1, 2, 1, 1, 2),
        (0, 0, 31, 0, 0, 31), (-1, 0, 1, 0, 0, 1),
    }


def test_top_cells_ties_are_broken_by_position(spark):
    scores = spark.createDataFrame([Row(x=2, y=0, z=1, g_score=1.0), Row(x=1, y=5, z=1, g_score=1.0),
                                    Row(x=1, y=0, z=2, g_score=1.0), Row(x=0, y=0, z=0, g_score=0.5)])
    got = [(r.x, r.y, r.z) for r in cells.top_cells(scores, k=2).collect()]
    assert got == [(1, 0, 2), (1, 5, 1)]


def test_rectangle_filter_keeps_edges_and_rejects_inverted(spark):
    pts = ingest.valid_points(_trips(spark, POINTS)).select("lon", "lat")
    kept = sorted((r.lon, r.lat) for r in zones.filter_in_rectangle(pts, (0, 0, 2, 2)).collect())
    assert kept == [(0.0, 0.0), (1.0, 1.0), (2.0, 2.0)]
    assert zones.filter_in_rectangle(pts, (2, 2, 0, 0)).count() == 0
    assert [(r.lon, r.lat) for r in zones.filter_in_rectangle(pts, (5, 5, 5, 5)).collect()] == [(5.0, 5.0)]


def test_hot_cells_end_to_end_matches_its_steps(spark):
    times = ["2009-01-15 10:00:00"] * 5 + ["2009-01-16 10:00:00"] * 3 + ["2009-01-01 00:00:00"] * 2
    pts = ingest.valid_points(_trips(spark, ["(-73.985,40.755)"] * 5 + ["(-73.975,40.755)"] * 3
                                     + ["(-74.495,40.505)"] * 2, times), need_time=True)
    got = [(r.x, r.y, r.z) for r in cells.hot_cells(pts, DEFAULT_GRID, k=2).collect()]
    counts = cells.count_by_cell(cells.assign_cells(pts, DEFAULT_GRID))
    steps = [(r.x, r.y, r.z) for r in cells.top_cells(cells.gi_star(counts, DEFAULT_GRID), k=2).collect()]
    assert got == steps == [(-7399, 4075, 15), (-7398, 4075, 16)]
