"""Statistics that need a whole grid of counts at once, many times over.

A grid has a fixed number of cells however many events it counts.  Its occupied cells are packed into
one row, which every task gets; the tasks share out the repetitions: relabellings or box sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodensity.functions.grid import Grid
from geodensity.functions.lineage import stored
from geodensity.operators.cells import filter_in_extent

MOST_CELLS = 20_000_000
"""Grids with more cells are refused, as each task holds a few arrays of that length."""
RELABELLINGS_PER_ROW = 16


def _shape(grid: Grid) -> tuple[int, int, int]:
    if grid.n_cells > MOST_CELLS:
        raise ValueError(f"the grid has {grid.n_cells} cells; at most {MOST_CELLS} can be held at once")
    return grid.max_x - grid.min_x + 1, grid.max_y - grid.min_y + 1, grid.max_z - grid.min_z + 1


def packed(counts: DataFrame, grid: Grid) -> DataFrame:
    """One row with ``places`` and ``counts`` of the occupied cells of the grid; a place is a cell's number in it."""
    _, ny, nz = _shape(grid)
    place = ((F.col("x") - grid.min_x).cast("bigint") * ny + F.col("y") - grid.min_y) * nz + F.col("z") - grid.min_z
    cells = F.sort_array(F.collect_list(F.struct(place.alias("place"), "count")))
    return filter_in_extent(counts, grid).agg(cells.alias("cells")).select(
        F.col("cells.place").alias("places"), F.col("cells.count").alias("counts"))


def _dense(places: np.ndarray, counts: np.ndarray, shape: tuple[int, int, int]) -> np.ndarray:
    grid = np.zeros(math.prod(shape), dtype=np.int64)
    grid[np.asarray(places, dtype=np.int64)] = counts
    return grid.reshape(shape)


def _surroundings(grid: np.ndarray) -> np.ndarray:
    """Each cell's count plus those of all cells within 1 on every axis."""
    for axis in range(3):
        a = np.moveaxis(grid, axis, 0)
        total = a.copy()
        total[1:] += a[:-1]
        total[:-1] += a[1:]
        grid = np.moveaxis(total, 0, axis)
    return grid


def permutation_test(counts: DataFrame, grid: Grid, relabellings: int = 999, seed: int = 1) -> DataFrame:
    """``x, y, z, count, neighbor_sum, p_value`` for every cell of the grid, empty ones included.

    Each relabelling deals the counts of all cells out to them anew.  ``p_value`` is the share of relabellings,
    the real order counted as one more, in which a cell's surroundings hold at least as many events as they really do.
    Equal counts and an equal ``seed`` give equal results.
    """
    shape = _shape(grid)

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        real = None
        for batch in batches:
            for first, places, own in zip(batch["id"], batch["places"], batch["counts"]):
                if real is None:
                    cells = _dense(places, own, shape)
                    real, reached = _surroundings(cells), np.zeros(shape, dtype=np.int64)
                for i in range(first, min(first + RELABELLINGS_PER_ROW, relabellings)):
                    dealt = np.random.default_rng([seed, i]).permutation(cells.ravel())
                    reached += _surroundings(dealt.reshape(shape)) >= real
        if real is not None:
            yield pd.DataFrame({"place": np.arange(real.size), "count": cells.ravel(), "neighbor_sum": real.ravel(), "reached": reached.ravel()})

    cells = stored(packed(counts, grid))
    rows = counts.sparkSession.range(0, relabellings, RELABELLINGS_PER_ROW).select(
        "id", cells.select("places").scalar().alias("places"), cells.select("counts").scalar().alias("counts"))
    tallied = rows.mapInPandas(tally, "place long, count long, neighbor_sum long, reached long")
    _, ny, nz = shape
    return tallied.groupBy("place", "count", "neighbor_sum").agg(F.sum("reached").alias("reached")).select(
        (F.floor(F.col("place") / (ny * nz)) + grid.min_x).cast("int").alias("x"),
        (F.floor(F.col("place") / nz) % ny + grid.min_y).cast("int").alias("y"),
        (F.col("place") % nz + grid.min_z).cast("int").alias("z"),
        "count", "neighbor_sum", ((F.col("reached") + 1) / (relabellings + 1)).alias("p_value"))


def _box_sums(grid: np.ndarray, size: tuple[int, ...]) -> np.ndarray:
    """The sum of every box of ``size``, at the place of its first cell."""
    for axis, width in enumerate(size):
        upto = np.cumsum(np.moveaxis(grid, axis, 0), axis=0)
        total = upto[width - 1:].copy()
        total[1:] -= upto[:-width]
        grid = np.moveaxis(total, 0, axis)
    return grid


def burst_score(count: int, expected: float, total: int) -> float:
    """The log likelihood ratio of a box that holds ``count`` events of ``total`` where ``expected`` were due."""
    if count <= expected:
        return 0.0
    rest = total - count
    return count * math.log(count / expected) + (rest * math.log(rest / (total - expected)) if rest else 0.0)


BOX = "score double, cells long, x_from int, y_from int, z_from int, x_to int, y_to int, z_to int, count long, expected double"


def bursts(counts: DataFrame, grid: Grid, largest: tuple[int, int, int], k: int) -> DataFrame:
    """The ``k`` boxes with the highest scores that share no cell: ``rank``, their inclusive bounds, ``count, expected, score``.

    Boxes span 1 to ``largest`` cells on each axis.  A box is expected to hold the events that its places have over all
    ``z``, times the share of its ``z`` in all events.  Of equal scores the box with the fewest cells comes first, then
    the one with the smallest bounds.  Boxes without a surplus are left out, so there may be fewer than ``k``.
    """
    spark, shape = counts.sparkSession, _shape(grid)
    low = (grid.min_x, grid.min_y, grid.min_z)
    cells = stored(packed(counts, grid))
    sizes = [s for s in product(*(range(1, most + 1) for most in largest)) if all(a <= b for a, b in zip(s, shape))]
    shared = spark.createDataFrame(sizes, "a int, b int, c int").repartition(spark.sparkContext.defaultParallelism).select(
        "*", cells.select("places").scalar().alias("places"), cells.select("counts").scalar().alias("counts"))

    def best_of_each_size(taken: list) -> DataFrame:
        def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                own = _dense(batch["places"].iloc[0], batch["counts"].iloc[0], shape)
                total = int(own.sum())
                for size in zip(batch["a"], batch["b"], batch["c"]):
                    held = _box_sums(own, size)
                    usual = _box_sums(own.sum(axis=2, keepdims=True), (*size[:2], 1)).astype(float)
                    days = _box_sums(own.sum(axis=(0, 1), keepdims=True), (1, 1, size[2])).astype(float)
                    expected = usual * days / max(total, 1)
                    free = held > expected
                    for box in taken:
                        free[tuple(slice(max(0, box[f"{axis}_from"] - start - width + 1), box[f"{axis}_to"] - start + 1)
                                   for axis, start, width in zip("xyz", low, size))] = False
                    at = np.argwhere(free)
                    if len(at):
                        c, e = held[free].astype(float), expected[free]
                        rest = total - c
                        scores = c * np.log(c / e) + rest * np.log(np.maximum(rest, 1) / np.maximum(total - e, 1e-300))
                        # the last bits of vectorised logarithms depend on the position, so near ties are scored again
                        near = np.flatnonzero(scores >= scores.max() * (1 - 1e-12))
                        first = min(near, key=lambda i: (-burst_score(int(c[i]), float(e[i]), total), *at[i]))
                        start = [int(a) + b for a, b in zip(at[first], low)]
                        score = burst_score(int(c[first]), float(e[first]), total)
                        yield pd.DataFrame([[score, math.prod(size), *start, *(a + w - 1 for a, w in zip(start, size)), int(c[first]), float(e[first])]])

        return shared.mapInPandas(best, BOX)

    found = []
    while len(found) < k:
        top = best_of_each_size([r.asDict() for r in found]).where("score > 0").orderBy(
            F.desc("score"), "cells", "x_from", "y_from", "z_from", "x_to", "y_to", "z_to").limit(1).collect()
        if not top:
            break
        found += top
    ranked = [(i, *r) for i, r in enumerate(found, 1)]
    return spark.createDataFrame(ranked, f"rank int, {BOX}").select(
        "rank", "x_from", "x_to", "y_from", "y_to", "z_from", "z_to", "count", "expected", "score")
