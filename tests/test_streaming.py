"""Streams account for every delivered line, in whatever order lines arrive."""

from __future__ import annotations

import datetime as dt

from geodensity.operators import containment
from geodensity.sources.tables import TRIPS_SCHEMA

ONCE = {"availableNow": True}


def deliver(spark, folder, lines):
    """Made-up trip lines ``(file, line, pickup time, point, arrival)`` as one delivered Parquet file."""
    rows = [("VTS", t, t, "1", "1", p, p, "CASH", "1", "0", "1", f, n, dt.datetime.fromisoformat(a)) for f, n, t, p, a in lines]
    spark.createDataFrame(rows, TRIPS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def line(n, arrival, pickup="2009-01-05 10:30:00", point="(-73.985,40.755)"):
    return ("f", n, pickup, point, arrival)


def test_a_small_zone_file_that_touches_many_bins_is_not_broadcast(spark):
    zones = spark.range(40_000).selectExpr(
        "concat('r', id) rectangle", "0.0 min_lon", "0.0 min_lat", "0.055 max_lon", "0.055 max_lat")
    points = spark.range(10).selectExpr("id / 100 lon", "id / 100 lat")
    plan = containment.join_points_zones(points, zones)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
    few = containment.join_points_zones(points, zones.limit(5))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in few
