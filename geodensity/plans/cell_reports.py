"""Hot-cell jobs over a folder holding the ``trips`` (and ``grids``) tables.

A usable pickup has a valid point and a valid time (see
:mod:`geodensity.functions.parse`).  Its cell on the default grid is
``x = floor(lon / 0.01)``, ``y = floor(lat / 0.01)`` in double arithmetic and
``z`` = the day of the month written in its time text.  Every trips row counts,
repeats included, unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodensity.functions.grid import (
    DAY_OF_YEAR_GRID, DEFAULT_GRID, GRID_FIELDS, Grid, GridCols, cell_index, day_bucket,
)
from geodensity.operators import cells as cell_ops
from geodensity.operators import clusters, ingest
from geodensity.sources import tables

CELL = ["x", "y", "z"]


def _usable(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return ingest.valid_points(tables.trips(spark, tables_dir), need_time=True, **options)


def _cells(points: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    return cell_ops.assign_cells(points, grid)


def _counts(spark: SparkSession, tables_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    return cell_ops.count_by_cell(_cells(_usable(spark, tables_dir), grid))


def _top(points: DataFrame, grid: Grid = DEFAULT_GRID, k: int = 50,
         with_count: bool = False) -> DataFrame:
    if not with_count:
        return cell_ops.hot_cells(points, grid, k, with_score=True)
    counts = cell_ops.count_by_cell(_cells(points, grid))
    return cell_ops.top_cells(cell_ops.gi_star(counts, grid), k).select(*CELL, "count", "g_score")


def pickup_day_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of month and day of year of every delivered line with a valid time."""
    t = ingest.usable_lines(tables.trips(spark, tables_dir), need_point=False, need_time=True)
    return t.select(
        "src_file", "src_line",
        F.dayofmonth("pickup_ts").cast("int").alias("day_of_month"),
        F.dayofyear("pickup_ts").cast("int").alias("day_of_year"),
    )


def assign_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default-grid cell of every delivered line with a usable point and time."""
    t = ingest.usable_lines(tables.trips(spark, tables_dir), need_time=True)
    return _cells(t).select("src_file", "src_line", *CELL)


def cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable pickups per occupied cell, inside the default grid or not."""
    return _counts(spark, tables_dir)


def cells_in_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The occupied cells inside the default grid's inclusive extent."""
    return cell_ops.filter_in_extent(_counts(spark, tables_dir), DEFAULT_GRID)


def grid_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of cell counts over the whole default grid."""
    return cell_ops.grid_moments(_counts(spark, tables_dir), DEFAULT_GRID)


def neighbor_cell_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of occupied cells that touch in space and time."""
    return cell_ops.neighbor_pairs(_counts(spark, tables_dir), DEFAULT_GRID)


def neighborhood_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per occupied cell: the grid cells around it and the pickups they hold."""
    return cell_ops.neighborhood_sums(_counts(spark, tables_dir), DEFAULT_GRID)


def gi_star_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gi* z-score of every occupied cell: ``x, y, z, count, g_score``."""
    return cell_ops.gi_star(_counts(spark, tables_dir), DEFAULT_GRID)


def gi_star_full_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gi* of every cell of the default grid, empty cells included."""
    return cell_ops.gi_star_full_grid(_counts(spark, tables_dir), DEFAULT_GRID)


def hot_cell_analysis(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` cells with the highest Gi*, in rank order: ``x, y, z``."""
    return _top(_usable(spark, tables_dir), k=k).select(*CELL)


def hot_cell_analysis_with_scores(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` hottest cells with their scores: ``x, y, z, g_score``."""
    return _top(_usable(spark, tables_dir), k=k)


def cold_cells(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` occupied cells with the lowest Gi*, lowest first."""
    scores = cell_ops.gi_star(_counts(spark, tables_dir), DEFAULT_GRID)
    return cell_ops.top_cells(scores, k, ascending=True).select(*CELL, "g_score")


def hot_cells_in_extent(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The textbook ranking: pickups outside the grid are dropped before any statistic."""
    counts = cell_ops.filter_in_extent(_counts(spark, tables_dir), DEFAULT_GRID)
    scores = cell_ops.gi_star(counts, DEFAULT_GRID)
    return cell_ops.top_cells(scores, k).select(*CELL, "count", "g_score")


def hot_cells_time_window(spark: SparkSession, tables_dir: str,
                          start: str = "2009-01-10 00:00:00",
                          end: str = "2009-01-20 00:00:00", k: int = 50) -> DataFrame:
    """Hot cells from pickups with ``start <= pickup time < end`` (wall clock)."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    pts = _usable(spark, tables_dir).where((F.col("pickup_ts") >= lo) & (F.col("pickup_ts") < hi))
    return _top(pts, k=k)


def hot_cells_day_of_year(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Hot cells on a grid whose time axis is the day of the year (z 1..366)."""
    return _top(_usable(spark, tables_dir), DAY_OF_YEAR_GRID, k=k)


def hot_cells_dropoff(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Hot cells of drop-offs: drop-off point and time replace the pickup's."""
    pts = _usable(spark, tables_dir, point_col="dropoff_point", time_col="dropoff_time")
    return _top(pts, k=k)


def hot_cells_dedup_rides(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Hot cells where every ride counts once, however often it was delivered."""
    pts = ingest.ride_points(tables.trips(spark, tables_dir), need_time=True)
    return _top(pts, k=k)


def hot_cells_by_month(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Per pickup month, the ``k`` hottest cells scored on that month's rows alone.

    One plan scores every month: the month is a grouping key of the counts, the
    moments and the neighbourhood sums.
    """
    pts = _usable(spark, tables_dir).withColumn("month", F.date_format("pickup_ts", "yyyy-MM"))
    counts = cell_ops.count_by_cell(_cells(pts), keys=["month"])
    scores = cell_ops.gi_star(counts, DEFAULT_GRID, keys=["month"], few_keys=True)
    return cell_ops.top_cells(scores, k, keys=["month"]).select(
        "month", "rank", *CELL, "g_score")


def hot_cells_per_grid(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` hottest cells of every grid in the ``grids`` table.

    Grids that share a cell size and a time unit share their counts: pickups are
    counted once for each distinct pair of these, and the grids then join the
    much smaller counts.  One plan scores and ranks all grids, with the grid as a
    grouping key.  The job fails on a grid without a positive step, with inverted
    bounds or with an unknown time unit.
    """
    grids = tables.grids(spark, tables_dir)
    width = [F.col(f"max_{a}").cast("bigint") - F.col(f"min_{a}") + 1 for a in CELL]
    sound = (F.col("step") > 0) & F.col("day_unit").isin("month", "year") & (F.least(*width) > 0)
    params = grids.select(
        "grid_id", F.when(sound, F.col("day_unit")).otherwise(F.raise_error(F.lit("unusable grid"))).alias("unit"),
        *(F.col(f).alias(f"g_{f}") for f in GRID_FIELDS[:-1]), (width[0] * width[1] * width[2]).alias("g_n"))
    kinds = params.agg(F.collect_set(F.struct("g_step", "unit"))).scalar()
    pts = _usable(spark, tables_dir).select("lon", "lat", "pickup_ts", kinds.alias("kinds")).select(
        "lon", "lat", "pickup_ts", F.inline("kinds"))
    cells = pts.select(
        "g_step", "unit",
        cell_index(F.col("lon"), F.col("g_step"), "x").alias("x"),
        cell_index(F.col("lat"), F.col("g_step"), "y").alias("y"),
        day_bucket(F.col("pickup_ts"), F.col("unit")).cast("int").alias("z"),
    )
    counts = cell_ops.count_by_cell(cells, keys=["g_step", "unit"]).join(params, ["g_step", "unit"])
    keys = ["grid_id", *("g_" + f for f in GRID_FIELDS)]
    scores = cell_ops.gi_star(counts.select(*keys, *CELL, "count"), GridCols.named("g_"), keys=keys, few_keys=True)
    return cell_ops.top_cells(scores, k, keys=["grid_id"]).select(
        "grid_id", "rank", *CELL, "g_score")


def pickups_outside_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much usable pickup data lies outside the default grid.

    One row: ``valid_rows, inside, outside, at_origin, outside_cells``.  Rows are
    counted per cell first, so one small aggregate over the occupied cells
    gives every figure.
    """
    pts = _cells(_usable(spark, tables_dir)).withColumn(
        "_origin", (F.col("lon") == 0) & (F.col("lat") == 0))
    per_cell = pts.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_origin").alias("o"))
    inside = cell_ops.in_extent_col(DEFAULT_GRID)
    return per_cell.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("valid_rows"),
        F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)).cast("bigint").alias("inside"),
        F.coalesce(F.sum(F.when(~inside, F.col("n"))), F.lit(0)).cast("bigint").alias("outside"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("at_origin"),
        F.count_if(~inside).cast("bigint").alias("outside_cells"),
    )


def cell_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied cells per count value: ``count, cells``."""
    return _counts(spark, tables_dir).groupBy("count").agg(F.count(F.lit(1)).alias("cells"))


def _distinct_estimate(*cols: str, when=None, lg_k: int = 16):
    """A DataSketches HLL estimate of the distinct values of ``cols``.

    Sketches are built on every partition and merged, so no set of values is
    ever gathered.  With ``lg_k = 16`` a sketch stays in its exact coupon mode
    up to several thousand values (so small counts come out exact) and beyond
    that has a relative standard error of about 0.4%.
    """
    h = F.xxhash64(*cols)
    if when is not None:
        h = F.when(when, h)
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(h, lg_k)), F.lit(0)).cast("bigint")


def approx_occupied_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of occupied cells, overall and inside the default grid."""
    pts = _cells(_usable(spark, tables_dir))
    return pts.agg(
        _distinct_estimate(*CELL).alias("occupied_cells"),
        _distinct_estimate(*CELL, when=cell_ops.in_extent_col(DEFAULT_GRID)).alias("occupied_in_grid"),
    )


def approx_daily_occupied_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct spatial cells with pickups, per pickup date."""
    pts = _cells(_usable(spark, tables_dir)).withColumn("pickup_date", F.to_date("pickup_ts"))
    return pts.groupBy("pickup_date").agg(_distinct_estimate("x", "y").alias("cells"))


def sampled_hot_cells(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                      seed: int = 17, k: int = 50) -> DataFrame:
    """Hot cells ranked from Gi* on a Bernoulli sample of trip lines.

    The statistic is scale-free in the counts, so the sample needs no
    re-weighting: ``x, y, z, count`` (sampled rows in the cell) and ``g_score``.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = tables.trips(spark, tables_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    return _top(ingest.valid_points(sample, need_time=True), k=k, with_count=True)


def _hot_regions(spark: SparkSession, tables_dir: str, threshold: float) -> DataFrame:
    scores = gi_star_scores(spark, tables_dir)
    hot = cell_ops.filter_in_extent(scores, DEFAULT_GRID).where(F.col("g_score") >= threshold)
    return clusters.cell_regions(hot.select(*CELL, "count", "g_score"), DEFAULT_GRID)


def hot_cell_clusters(spark: SparkSession, tables_dir: str, threshold: float = 1.96) -> DataFrame:
    """Hot cells of the default grid grouped into touching regions.

    Hot cells are occupied cells inside the grid with ``g_score >= threshold``;
    two are linked when they are at most 1 apart on every axis.  Each row
    carries the smallest cell of its region (by x, y, z) and the region's size.
    """
    return _hot_regions(spark, tables_dir, threshold).select(
        *CELL, "g_score", "region_x", "region_y", "region_z", "region_size")


def hot_cell_region_summary(spark: SparkSession, tables_dir: str, threshold: float = 1.96) -> DataFrame:
    """One row per connected hot region, to rank hot spots rather than single cells.

    ``region_x, region_y, region_z`` label the region (its smallest cell);
    ``cells`` and ``pickups`` are its hot cells and their pickups; ``peak_score``
    is its highest Gi*; ``first_day`` and ``last_day`` span its ``z`` values.
    """
    regions = _hot_regions(spark, tables_dir, threshold)
    return regions.groupBy("region_x", "region_y", "region_z").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("count").cast("bigint").alias("pickups"),
        F.max("g_score").alias("peak_score"),
        F.min("z").alias("first_day"),
        F.max("z").alias("last_day"),
    )
