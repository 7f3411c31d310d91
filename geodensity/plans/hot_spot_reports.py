"""Jobs that find hot spots, tell them from chance and follow them over time.

All read the ``trips`` table.  Every row with a usable pickup counts, repeats included.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodensity.functions.grid import DEFAULT_GRID
from geodensity.functions.lineage import stored
from geodensity.operators import cells, dense_grid, ingest, significance, tiles, trends
from geodensity.operators.containment import weighted_locations
from geodensity.operators.density import density_clusters
from geodensity.sources import tables

FIRST_DAY, LAST_DAY = date(2009, 1, 1), date(2009, 3, 31)


def pickup_density_clusters(spark: SparkSession, tables_dir: str, radius: float = 0.0005005, min_rows: int = 20) -> DataFrame:
    """Hot spots of any shape: pickup locations that lie densely together, free of grid lines and zone lists."""
    points = ingest.valid_points(tables.trips(spark, tables_dir))
    return density_clusters(weighted_locations(points).withColumnRenamed("weight", "rows"), radius, min_rows)


def significant_cells(spark: SparkSession, tables_dir: str, rate: float = 0.05) -> DataFrame:
    """Hot and cold cells of the default grid that hold at a false discovery rate of ``rate``.

    ``x, y, z, count, g_score`` and ``kind``, which is hot or cold.  All cells of the grid are tested, empty ones included.
    """
    points = ingest.valid_points(tables.trips(spark, tables_dir), need_time=True)
    scores = cells.gi_star_full_grid(cells.count_by_cell(cells.assign_cells(points, DEFAULT_GRID)), DEFAULT_GRID)
    found = significance.discoveries(scores, DEFAULT_GRID.n_cells, rate)
    return found.withColumn("kind", F.when(F.col("g_score") > 0, "hot").otherwise("cold"))


def _dated_cells(spark: SparkSession, tables_dir: str, first: date, last: date) -> DataFrame:
    """``x, y, day`` of each pickup from ``first`` (day 0) to ``last``, wherever it lies."""
    points = ingest.valid_points(tables.trips(spark, tables_dir), need_time=True)
    day = F.date_diff(F.to_date("pickup_ts"), F.lit(first))
    return cells.assign_cells(points, DEFAULT_GRID).select("x", "y", day.alias("day")).where(F.col("day").between(0, (last - first).days))


def _daily_counts(dated: DataFrame) -> DataFrame:
    """Pickups per place of the default grid and day."""
    inside = F.col("x").between(DEFAULT_GRID.min_x, DEFAULT_GRID.max_x) & F.col("y").between(DEFAULT_GRID.min_y, DEFAULT_GRID.max_y)
    return dated.where(inside).groupBy("x", "y", "day").agg(F.count(F.lit(1)).alias("count"))


def place_trends(spark: SparkSession, tables_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY) -> DataFrame:
    """Which places of the default grid gain or lose pickups from ``first`` to ``last``, both included."""
    return trends.trends(_daily_counts(_dated_cells(spark, tables_dir, first, last)), ["x", "y"], (last - first).days + 1)


def emerging_hot_spots(spark: SparkSession, tables_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY,
                       least_score: float = 1.96) -> DataFrame:
    """How each place that was ever hot developed from ``first`` to ``last``, such as new, persistent or past.

    A place is hot on a day if its Gi* score among all places and days is at least ``least_score``.
    """
    n_days = (last - first).days + 1
    dated = _dated_cells(spark, tables_dir, first, last)
    counts = stored(dated.withColumn("z", F.col("day") + 1).groupBy("x", "y", "z").agg(F.count(F.lit(1)).alias("count")))
    scores = cells.gi_star_full_grid(counts, replace(DEFAULT_GRID, min_z=1, max_z=n_days))
    hot = scores.where(F.col("g_score") >= least_score).select("x", "y", (F.col("z") - 1).alias("day"))
    trend = trends.trends(counts.select("x", "y", (F.col("z") - 1).alias("day"), "count"), ["x", "y"], n_days)
    return trends.hot_spot_patterns(hot, trend, ["x", "y"], n_days)


def hot_cell_permutation_test(spark: SparkSession, tables_dir: str, relabellings: int = 999, seed: int = 1) -> DataFrame:
    """How often chance alone makes a cell's surroundings as busy as they are, without assuming normal scores."""
    points = ingest.valid_points(tables.trips(spark, tables_dir), need_time=True)
    counts = cells.count_by_cell(cells.assign_cells(points, DEFAULT_GRID))
    return dense_grid.permutation_test(counts, DEFAULT_GRID, relabellings, seed)


def space_time_scan(spark: SparkSession, tables_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY, k: int = 10) -> DataFrame:
    """The ``k`` strongest bursts: blocks of places and days with far more pickups than these usually have."""
    daily = _daily_counts(_dated_cells(spark, tables_dir, first, last)).withColumnRenamed("day", "z")
    bursts = dense_grid.bursts(daily, replace(DEFAULT_GRID, min_z=0, max_z=(last - first).days), (5, 5, 7), k)
    days = [F.date_add(F.lit(first), F.col(c)).alias(f"day_{c[2:]}") for c in ("z_from", "z_to")]
    return bursts.select("rank", "x_from", "x_to", "y_from", "y_to", *days, F.col("count").alias("pickups"), "expected", "score")


def heatmap_tiles(spark: SparkSession, tables_dir: str, deepest: int = 16) -> DataFrame:
    """Pickups per web-map tile at every zoom level, the data behind a zoomable heat map."""
    return tiles.tile_pyramid(ingest.valid_points(tables.trips(spark, tables_dir)), deepest)
