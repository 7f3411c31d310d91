"""Every job with a fixed result against its plain reference SQL in DuckDB, at sf0.01."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from geodensity.plans import (
    
    zone_sql,
)

SCALES = os.environ.get("TEST_SCALES", "sf0.01,odd").split(",")


TIME_JOBS = ["hot_zones_by_day", "zone_hour_profile", "pickup_day_buckets", "late_arrivals",
             "hot_cells_by_month", "daily_pickup_totals", "hot_cells_time_window"]


@pytest.mark.parametrize("strategy,bin_size,per_axis", [
    ("shuffle", 0.003, 3), ("broadcast", 0.05, 8), ("auto", 1.0, 4),
])
def test_hot_zones_ignore_join_strategy_and_bin_size(spark, data_root, strategy, bin_size, per_axis):
    from geodensity.operators import ingest, zones
    from geodensity.sources import tables

    tables_dir = os.path.join(data_root, "sf0.01")
    points = ingest.valid_points(tables.trips(spark, tables_dir)).select("lon", "lat")
    rects = ingest.upright_zones(tables.zones(spark, tables_dir))
    df = zones.hot_zones(points, rects, strategy=strategy, bin_size=bin_size, max_bins_per_axis=per_axis)
    assert_same(df, tables_dir, zone_sql.HOT_ZONE_ANALYSIS_SQL, ordered=True)
