"""Results over many rectangles, found without pairs, equal those of the containment join."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from geodensity.operators import dense_rectangles, zones


@pytest.fixture(scope="module")
def tables(spark):
    """Points and rectangles on a coarse raster, so that many share edges, corners and whole places."""
    rng = random.Random(5)
    points = [(rng.randrange(-40, 40) / 50, rng.randrange(-20, 20) / 50, rng.choice(["a", "b", None])) for _ in range(700)]
    points += [(1e15, 3.0, "a"), (-0.0, 0.0, "b")]
    rects = [(-1e16, -1.0, 1e16, 5.0), (0.0, 0.0, 0.0, 0.0), (0.1, 0.1, 0.1, 0.3)]
    for _ in range(150):
        x, y = rng.randrange(-45, 40) / 50, rng.randrange(-25, 20) / 50
        rects.append((x, y, x + rng.choice([0, 1, 2, 9, 60]) / 50, y + rng.choice([0, 1, 3, 20]) / 50))
    rows = [(f"file {i % 2}", ",".join(map(str, r)), *r) for i, r in enumerate(rects + rects[:9])]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield (spark.createDataFrame(points, "lon double, lat double, day string").coalesce(1).cache(),
            spark.createDataFrame(rows, "zone_file string, rectangle string, min_lon double, min_lat double, max_lon double, max_lat double").coalesce(1).cache())
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("job", [
    lambda p, z, s: zones.zone_counts(p, z, strategy=s),
    lambda p, z, s: zones.zone_counts(p, z, strategy=s, point_keys=["day"], zone_keys=["zone_file"]),
    lambda p, z, s: zones.edge_matches(p, z, strategy=s),
    lambda p, z, s: zones.empty_zones(p, z, strategy=s),
    lambda p, z, s: zones.coverage_summary(p, z, strategy=s),
    lambda p, z, s: zones.smallest_zone(p, z, strategy=s),
    lambda p, z, s: zones.distinct_points_per_zone(p, z, strategy=s),
], ids=["counts", "counts by key", "edges", "empty", "coverage", "smallest", "distinct"])
def test_groups_equal_the_join(tables, monkeypatch, job):
    monkeypatch.setattr(dense_rectangles, "MOST_ROWS", 300)
    found, joined = (sorted(map(repr, job(*tables, strategy).collect())) for strategy in ("group", "shuffle"))
    assert found == joined and found


def test_many_rectangles_build_no_pairs(spark):
    """Each of 6,000 rectangles contains each of 20,000 places."""
    points = spark.range(20_000).select((F.col("id") / 1e6).alias("lon"), F.lit(0.5).alias("lat"))
    rects = spark.range(6_000).select(
        F.col("id").cast("string").alias("rectangle"), F.lit(-1.0).alias("min_lon"), F.lit(0.0).alias("min_lat"),
        (F.col("id") + 1.0).alias("max_lon"), F.lit(1.0).alias("max_lat"))
    counts = zones.zone_counts(points, rects)
    assert "_z_lvl" not in counts._jdf.queryExecution().optimizedPlan().toString()
    assert counts.agg(F.count(F.lit(1)), F.min("count"), F.max("count")).first() == (6_000, 20_000, 20_000)


def test_each_day_of_a_full_bin_is_counted_in_one_group(spark, monkeypatch):
    """However many groups a bin is dealt into, a rectangle has one row for each day and not one for each group."""
    monkeypatch.setattr(dense_rectangles, "MOST_ROWS", 100)
    points = spark.range(2_000).select(
        (0.01 + F.col("id") / 1e6).alias("lon"), F.lit(0.01).alias("lat"), F.lit(1).cast("bigint").alias("weight"), (F.col("id") % 40).alias("day"))
    rects = spark.createDataFrame([("a", 0.0, 0.0, 0.03, 0.03), ("b", 0.005, 0.0, 0.02, 0.02)],
                                  ["rectangle", "min_lon", "min_lat", "max_lon", "max_lat"])
    found = dense_rectangles.count_inside(points, rects, ["day"]).collect()
    assert sorted((r["rectangle"], r["day"], r["inside"]) for r in found) == [(name, day, 50) for name in "ab" for day in range(40)]
