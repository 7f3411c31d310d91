"""Space-time cell counts and the Getis-Ord Gi* hot-spot statistic.

With ``c`` a cell's count and ``n`` the number of cells in the grid's extent::

    mean = sum(c) / n            over every occupied cell, inside the extent or not
    S    = sqrt(sum(c^2) / n - mean^2)
    W    = grid cells within 1 of the cell on every axis, itself included
    L    = sum of c over those W cells
    Gi*  = (L - mean * W) / (S * sqrt((n * W - W^2) / (n - 1)))

(Ord and Getis, 1995, with binary weights).  Empty cells count as zeros; only
occupied cells are scored; a score whose denominator is zero is 0.0.  Cells
outside the extent enter the mean and S without raising ``n``, never enter an
``L``, and are still scored.

Every operator takes optional ``keys``: extra grouping columns such as a month
or a grid id, so that one plan scores many independent grids at once.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geodensity.functions.grid import (
    Grid, GridCols, cell_index, day_bucket, in_extent, neighbourhood_weight,
)

CELL = ["x", "y", "z"]


def _grid_cols(grid: Grid | GridCols) -> GridCols:
    return grid.cols() if isinstance(grid, Grid) else grid


def assign_cells(points: DataFrame, grid: Grid | GridCols, day_unit: str | Column | None = None,
                 lon: str = "lon", lat: str = "lat", ts: str = "pickup_ts") -> DataFrame:
    """Add the cell ``x, y, z`` of every point with a time.

    ``x = floor(lon / step)`` and ``y = floor(lat / step)`` in double
    arithmetic; ``z`` is the day of month or day of year of ``ts``.  An index
    that does not fit an INT fails the job.
    """
    g = _grid_cols(grid)
    if day_unit is None:
        if not isinstance(grid, Grid):
            raise ValueError("day_unit is needed when the grid is given as columns")
        day_unit = grid.day_unit
    return points.withColumns({
        "x": cell_index(F.col(lon), g.step, "x"),
        "y": cell_index(F.col(lat), g.step, "y"),
        "z": day_bucket(F.col(ts), day_unit).cast("int"),
    })


def count_by_cell(cells: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Rows per occupied cell: ``keys..., x, y, z, count``.

    A partial aggregate on every partition absorbs hot cells before the shuffle.
    """
    return cells.groupBy(*keys, *CELL).agg(F.count(F.lit(1)).alias("count"))


def in_extent_col(grid: Grid | GridCols) -> Column:
    """Whether the row's ``x, y, z`` cell lies inside the grid's inclusive bounds."""
    return in_extent(F.col("x"), F.col("y"), F.col("z"), _grid_cols(grid))


def filter_in_extent(cells: DataFrame, grid: Grid | GridCols) -> DataFrame:
    """Cells inside the grid's inclusive bounds."""
    g = _grid_cols(grid)
    return cells.where(in_extent(F.col("x"), F.col("y"), F.col("z"), g))


def grid_moments(counts: DataFrame, grid: Grid | GridCols,
                 keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Mean and population deviation of the counts over all ``n`` grid cells.

    One row per key (one row in all when there are no keys): ``keys...,
    n_cells, n_occupied, total, mean, stddev``.  The variance is computed from
    exact integer sums, ``(n * sum(c^2) - sum(c)^2) / n^2``, so it cannot come
    out slightly negative through rounding; when it is truly negative (more
    occupied cells outside the extent than ``n`` can absorb) the job fails,
    because no deviation exists.  With no rows at all there is still one row,
    with zeros.
    """
    g = _grid_cols(grid)
    dec = "decimal(38,0)"
    agg = counts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_occupied"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.col("count").cast(dec) * F.col("count").cast(dec)), F.lit(0).cast(dec))
        .alias("_sumsq"),
    )
    n = g.n.cast("bigint")
    var_num = n.cast(dec) * F.col("_sumsq") - F.col("total").cast(dec) * F.col("total").cast(dec)
    stddev = F.when(
        var_num < 0,
        F.raise_error(F.lit("cell counts have a negative variance over the grid: more occupied "
                            "cells lie outside the extent than it holds; drop them first")),
    ).otherwise(F.sqrt(var_num.cast("double")) / n.cast("double"))
    return agg.select(
        *keys,
        n.alias("n_cells"),
        "n_occupied",
        "total",
        (F.col("total").cast("double") / n.cast("double")).alias("mean"),
        stddev.alias("stddev"),
    )


def _offsets(full: bool) -> Column:
    deltas = list(product((-1, 0, 1), repeat=3)) if full else [(0, 0, 0)]
    return F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
        for dx, dy, dz in deltas
    ])


def _target_sums(counts: DataFrame, g: GridCols, keys) -> DataFrame:
    """Per target cell: ``L`` and the target's own count (null when empty).

    Every occupied cell inside the extent sends its count to the 27 cells
    around it; a cell outside the extent only announces itself, because it
    never counts towards anyone's ``L``.  One shuffle of at most 27 rows per
    occupied cell; the dense grid is never built.  Targets are BIGINT, so a
    target one step past the INT range is a distinct empty cell, never a
    wrapped-around one.
    """
    src_in = in_extent(F.col("x"), F.col("y"), F.col("z"), g)
    e = counts.select(
        *keys, *CELL, "count", src_in.alias("_in"),
        F.explode(F.when(src_in, _offsets(True)).otherwise(_offsets(False))).alias("_o"),
    )
    tx = F.col("x").cast("bigint") + F.col("_o.dx")
    ty = F.col("y").cast("bigint") + F.col("_o.dy")
    tz = F.col("z").cast("bigint") + F.col("_o.dz")
    is_self = (F.col("_o.dx") == 0) & (F.col("_o.dy") == 0) & (F.col("_o.dz") == 0)
    e = e.select(
        *keys, tx.alias("_tx"), ty.alias("_ty"), tz.alias("_tz"),
        F.when(F.col("_in"), F.col("count")).otherwise(F.lit(0)).cast("bigint").alias("_contrib"),
        F.when(is_self, F.col("count")).alias("_own"),
    )
    sums = e.groupBy(*keys, "_tx", "_ty", "_tz").agg(
        F.sum("_contrib").alias("neighbor_sum"), F.max("_own").alias("count"))
    return sums.select(
        *keys,
        F.col("_tx").cast("int").alias("x"), F.col("_ty").cast("int").alias("y"),
        F.col("_tz").cast("int").alias("z"),
        "count", "neighbor_sum",
    )


def neighborhood_sums(counts: DataFrame, grid: Grid | GridCols,
                      keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """For each occupied cell: ``keys..., x, y, z, count, weight, neighbor_sum``.

    ``weight`` is ``W`` and ``neighbor_sum`` is ``L`` (see the module notes).
    """
    g = _grid_cols(grid)
    s = _target_sums(counts, g, keys).where(F.col("count").isNotNull())
    return s.select(
        *keys, *CELL, "count",
        neighbourhood_weight(F.col("x"), F.col("y"), F.col("z"), g).alias("weight"),
        "neighbor_sum",
    )


def _score(L: Column, W: Column, mean: Column, S: Column, n: Column) -> Column:
    n_d = n.cast("double")
    W_d = W.cast("double")
    radicand = (n_d * W_d - W_d * W_d) / (n_d - F.lit(1.0))
    return F.when((S == 0) | (n_d * W_d - W_d * W_d <= 0), F.lit(0.0)).otherwise(
        (L.cast("double") - mean * W_d) / (S * F.sqrt(radicand))
    )


def _with_moments(df: DataFrame, counts: DataFrame, grid: Grid | GridCols, keys,
                  few_keys: bool = False) -> DataFrame:
    """Attach ``_mean``, ``_S`` and ``_n`` to every row.

    Without keys the moments are one scalar subquery that Spark evaluates once;
    with keys they are a small table with one row per key, joined on the keys.
    """
    g = _grid_cols(grid)
    m = grid_moments(counts, g, keys)
    if not keys:
        packed = m.select(F.struct("mean", "stddev", "n_cells").alias("m")).scalar()
        # One column holds the subquery, so it is planned and run once.
        return df.withColumn("_m", packed).withColumns({
            "_mean": F.col("_m.mean"),
            "_S": F.col("_m.stddev"),
            "_n": F.col("_m.n_cells"),
        }).drop("_m")
    m = m.select(*keys, F.col("mean").alias("_mean"), F.col("stddev").alias("_S"),
                 F.col("n_cells").alias("_n"))
    return df.join(F.broadcast(m) if few_keys else m, list(keys), "inner")


def gi_star(counts: DataFrame, grid: Grid | GridCols,
            keys: list[str] | tuple[str, ...] = (), few_keys: bool = False) -> DataFrame:
    """Gi* of every occupied cell: ``keys..., x, y, z, count, g_score``.

    ``counts`` is the output of :func:`count_by_cell`.  Repeating the whole input
    leaves every score unchanged.  ``few_keys`` tells that the keys can take few
    values, as months do; each value's moments then go to all tasks, and the scores
    are not shuffled by a key that would leave most tasks idle.
    """
    sums = neighborhood_sums(counts, grid, keys)
    with_m = _with_moments(sums, counts, grid, keys, few_keys)
    return with_m.select(
        *keys, *CELL, "count",
        _score(F.col("neighbor_sum"), F.col("weight"), F.col("_mean"), F.col("_S"), F.col("_n"))
        .alias("g_score"),
    )


def gi_star_full_grid(counts: DataFrame, grid: Grid) -> DataFrame:
    """Gi* of every cell of the grid's extent, empty cells included.

    One row per grid cell (exactly ``n`` rows): ``x, y, z, count, g_score``,
    with ``count`` 0 for empty cells.  Cells outside the extent are not listed
    but still enter the mean and S.
    """
    g = grid.cols()
    sums = _target_sums(counts, g, ()).where(in_extent(F.col("x"), F.col("y"), F.col("z"), g))
    spark = counts.sparkSession
    ny = grid.max_y - grid.min_y + 1
    nz = grid.max_z - grid.min_z + 1
    cells = spark.range(grid.n_cells).select(
        (F.lit(grid.min_x) + F.floor(F.col("id") / F.lit(ny * nz))).cast("int").alias("x"),
        (F.lit(grid.min_y) + F.floor((F.col("id") % F.lit(ny * nz)) / F.lit(nz))).cast("int").alias("y"),
        (F.lit(grid.min_z) + F.col("id") % F.lit(nz)).cast("int").alias("z"),
    )
    full = cells.join(sums, CELL, "left").select(
        *CELL,
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("neighbor_sum"), F.lit(0)).cast("bigint").alias("neighbor_sum"),
        neighbourhood_weight(F.col("x"), F.col("y"), F.col("z"), g).alias("weight"),
    )
    with_m = _with_moments(full, counts, grid, ())
    return with_m.select(
        *CELL, "count",
        _score(F.col("neighbor_sum"), F.col("weight"), F.col("_mean"), F.col("_S"), F.col("_n"))
        .alias("g_score"),
    )


def neighbor_pairs(counts: DataFrame, grid: Grid | GridCols) -> DataFrame:
    """Ordered pairs of occupied cells at most 1 apart on every axis.

    The neighbour must lie inside the extent; the cell itself need not.  A cell
    inside the extent pairs with itself.  Written as 27 candidate offsets and an
    equi-join on the neighbour's coordinates, never as a band join.
    Columns ``x, y, z, nx, ny, nz, neighbor_count``.
    """
    g = _grid_cols(grid)
    cand = counts.select(*CELL, F.explode(_offsets(True)).alias("_o")).select(
        *CELL,
        (F.col("x").cast("bigint") + F.col("_o.dx")).alias("_nx"),
        (F.col("y").cast("bigint") + F.col("_o.dy")).alias("_ny"),
        (F.col("z").cast("bigint") + F.col("_o.dz")).alias("_nz"),
    ).where(in_extent(F.col("_nx"), F.col("_ny"), F.col("_nz"), g))
    nb = counts.select(
        F.col("x").cast("bigint").alias("_nx"), F.col("y").cast("bigint").alias("_ny"),
        F.col("z").cast("bigint").alias("_nz"), F.col("count").alias("neighbor_count"),
    )
    return cand.join(nb, ["_nx", "_ny", "_nz"], "inner").select(
        *CELL,
        F.col("_nx").cast("int").alias("nx"), F.col("_ny").cast("int").alias("ny"),
        F.col("_nz").cast("int").alias("nz"),
        "neighbor_count",
    )


def top_cells(scores: DataFrame, k: int = 50, keys: list[str] | tuple[str, ...] = (),
              ascending: bool = False, with_rank: bool = False) -> DataFrame:
    """The ``k`` highest (or lowest) scores, ties broken by ``x, y, z`` ascending.

    Without keys this is Spark's top-k (each partition keeps its best ``k``
    before one small merge); with keys it is a ranked window whose per-group
    limit Spark applies before the shuffle, so no group gathers more than
    ``k`` rows per partition.
    """
    score = F.col("g_score").asc() if ascending else F.col("g_score").desc()
    order = [score, F.col("x").asc(), F.col("y").asc(), F.col("z").asc()]
    if not keys:
        out = scores.orderBy(*order).limit(k)
        if with_rank:
            out = out.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        return out
    w = Window.partitionBy(*keys).orderBy(*order)
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def hot_cells(points: DataFrame, grid: Grid, k: int = 50, with_score: bool = False) -> DataFrame:
    """The ``k`` hottest cells of ``points`` (``lon, lat, pickup_ts``) on ``grid``.

    One lazy plan: cells, counts per cell, Gi* and top-k.  Returns ``x, y, z``
    in rank order, with ``g_score`` when ``with_score``.
    """
    counts = count_by_cell(assign_cells(points, grid))
    top = top_cells(gi_star(counts, grid), k)
    return top.select(*CELL, "g_score") if with_score else top.select(*CELL)
