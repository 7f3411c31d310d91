"""Estimating jobs against brute-force counts, within their stated bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from geodensity.functions.grid import DEFAULT_GRID
from geodensity.operators import cells as cell_ops
from geodensity.operators import ingest
from geodensity.plans import cell_reports, ingest_reports, zone_reports
from geodensity.sources import tables

SETS = ["sf0.01", "odd"]


def _within(est: int, exact: int, rel: float, exact_below: int) -> bool:
    if exact < exact_below:
        return est == exact
    return abs(est - exact) <= rel * exact


def _cells(spark, d):
    pts = ingest.valid_points(tables.trips(spark, d), need_time=True)
    return cell_ops.assign_cells(pts, DEFAULT_GRID)


@pytest.mark.parametrize("which", SETS)
def test_approx_occupied_cells(spark, data_root, which):
    d = os.path.join(data_root, which)
    c = _cells(spark, d)
    exact_all = c.select("x", "y", "z").distinct().count()
    exact_in = cell_ops.filter_in_extent(c, DEFAULT_GRID).select("x", "y", "z").distinct().count()
    row = cell_reports.approx_occupied_cells(spark, d).collect()
    assert len(row) == 1
    assert _within(row[0]["occupied_cells"], exact_all, 0.05, 1000)
    assert _within(row[0]["occupied_in_grid"], exact_in, 0.05, 1000)


@pytest.mark.parametrize("which", SETS)
def test_approx_daily_occupied_cells(spark, data_root, which):
    d = os.path.join(data_root, which)
    exact = {r["pickup_date"]: r["n"] for r in _cells(spark, d)
             .groupBy(F.to_date("pickup_ts").alias("pickup_date"))
             .agg(F.count_distinct("x", "y").alias("n")).collect()}
    got = {r["pickup_date"]: r["cells"] for r in cell_reports.approx_daily_occupied_cells(spark, d).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert _within(got[day], n, 0.05, 1000), (day, got[day], n)


@pytest.mark.parametrize("which", SETS)
def test_approx_frequent_points(spark, data_root, which):
    d = os.path.join(data_root, which)
    pts = ingest.valid_points(tables.trips(spark, d))
    n = pts.count()
    exact = {r["pickup_point"]: r["c"] for r in pts.groupBy("pickup_point").agg(F.count("*").alias("c")).collect()}
    got = {r["pickup_point"]: r["rows_estimate"] for r in ingest_reports.approx_frequent_points(spark, d).collect()}
    for text, c in exact.items():
        if c >= 0.01 * n:
            assert text in got
        if c < 0.005 * n:
            assert text not in got
    for text, est in got.items():
        assert abs(est - exact[text]) <= 0.005 * n


@pytest.mark.parametrize("which", SETS)
def test_approx_zone_count_quantiles(spark, data_root, which):
    d = os.path.join(data_root, which)
    counts = sorted(r["count"] for r in zone_reports.hot_zone_analysis(spark, d).collect())
    m = len(counts)
    got = {r["q"]: r["value"] for r in zone_reports.approx_zone_count_quantiles(spark, d).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        target = math.ceil(q * m)
        ranks = [i + 1 for i, c in enumerate(counts) if c == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * m + 1e-9, (q, v)


@pytest.mark.parametrize("which", SETS)
def test_approx_distinct_points_per_zone(spark, data_root, which):
    d = os.path.join(data_root, which)
    pts = ingest.valid_points(tables.trips(spark, d)).select("lon", "lat").distinct()
    zones = ingest.upright_zones(tables.zones(spark, d)).select(
        "rectangle", "min_lon", "min_lat", "max_lon", "max_lat").distinct()
    exact = {r["rectangle"]: r["n"] for r in zones.join(
        pts, (pts.lon >= zones.min_lon) & (pts.lon <= zones.max_lon)
        & (pts.lat >= zones.min_lat) & (pts.lat <= zones.max_lat))
        .groupBy("rectangle").agg(F.count("*").alias("n")).collect()}
    got = {r["rectangle"]: r["distinct_points"]
           for r in zone_reports.approx_distinct_points_per_zone(spark, d).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert _within(got[k], n, 0.05, 100)


def test_sampled_hot_zones_is_close_on_busy_zones(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    full = {r["rectangle"]: r["count"] for r in zone_reports.hot_zone_analysis(spark, d).collect()}
    est = zone_reports.sampled_hot_zones(spark, d, fraction=0.5).collect()
    assert est and all(r["rectangle"] in full for r in est)
    busy = [r for r in est if full[r["rectangle"]] >= 2000]
    assert busy and all(abs(r["count"] - full[r["rectangle"]]) <= 0.2 * full[r["rectangle"]] for r in busy)


def test_sampled_hot_cells_finds_the_hot_area(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    top = {(r["x"], r["y"]) for r in cell_reports.hot_cell_analysis(spark, d).collect()}
    got = cell_reports.sampled_hot_cells(spark, d, fraction=0.5).collect()
    assert len(got) == 50
    assert len({(r["x"], r["y"]) for r in got} & top) >= 1
