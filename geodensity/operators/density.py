"""Hot spots of any shape: density clustering of locations (Ester et al., DBSCAN, 1996).

A location is *core* if the rows at most ``radius`` away from it, its own included, are at
least ``min_rows``.  Core locations near each other share a cluster, and other locations
join a cluster that has a core location near them.

Pairs of locations are never listed.  Space is cut into square cells so small that all
locations of a cell are near each other, so its core locations share a cluster and the
clusters are connected groups of cells:

* In a *full* cell, one with ``min_rows`` or more, every location is core without a comparison.
* Any other cell has fewer than ``min_rows`` locations.  Only these are compared with the
  locations around them, so a location takes part in a bounded number of comparisons.
* Whether two cells are linked is first tried with one core location for each patch of a cell.
  Only patches that could still hold a near pair are then compared in full.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodensity.functions.lineage import stored
from geodensity.operators.clusters import components

CELL = ["cx", "cy"]
PATCHES = 8
FARTHEST = 1e9
"""Degrees up to which cells tell neighbouring locations apart reliably."""


def _near(a: str, b: str, radius: float) -> Column:
    dx, dy = (F.col(f"{a}.{c}") - F.col(f"{b}.{c}") for c in ("lon", "lat"))
    return F.sqrt(dx * dx + dy * dy) <= radius


def _around(half: bool = False) -> Column:
    """The offsets of the cells that can hold a location near one of cell (0, 0); with ``half``, each pair of cells once."""
    offsets = [(x, y) for x, y in product(range(-2, 3), repeat=2) if not half or (x, y) > (0, 0)]
    return F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in offsets])


def _beside(locations: DataFrame, half: bool = False) -> DataFrame:
    """``locations`` once for each cell around theirs, which becomes ``to_x, to_y``."""
    return locations.withColumn("_o", F.explode(_around(half))).withColumns({
        "to_x": F.col("cx") + F.col("_o.x"), "to_y": F.col("cy") + F.col("_o.y")}).drop("_o")


def _in_cell(a: str, b: str) -> Column:
    return (F.col(f"{a}.to_x") == F.col(f"{b}.cx")) & (F.col(f"{a}.to_y") == F.col(f"{b}.cy"))


def _cell_links(core: DataFrame, side: float, radius: float) -> DataFrame:
    """``ax, ay, bx, by``: the pairs of cells with core locations near each other."""
    pair = [F.col("a.cx").alias("ax"), F.col("a.cy").alias("ay"), F.col("b.cx").alias("bx"), F.col("b.cy").alias("by")]
    patch = [F.floor((F.col(v) / side - F.col(c)) * PATCHES).cast("int").alias(p) for v, c, p in (
        ("lon", "cx", "px"), ("lat", "cy", "py"))]
    placed = core.select("lon", "lat", *CELL, *patch)
    patches = stored(placed.groupBy(*CELL, "px", "py").agg(
        F.min(F.struct("lon", "lat")).alias("one"), F.count(F.lit(1)).alias("n"), *[
            f(c).alias(f"{name}_{c}") for c in ("lon", "lat") for name, f in (("least", F.min), ("most", F.max))]
    ).select("*", "one.lon", "one.lat").drop("one"))
    met = _beside(patches, half=True).alias("a").join(patches.alias("b"), _in_cell("a", "b"))
    linked = met.where(_near("a", "b", radius)).select(*pair).distinct()

    # patches with more locations whose bounds are near enough, in cells not linked yet
    gaps = [F.greatest(F.lit(0.0), F.col(f"a.least_{c}") - F.col(f"b.most_{c}"), F.col(f"b.least_{c}") - F.col(f"a.most_{c}"))
            for c in ("lon", "lat")]
    open_pairs = met.where((F.col("a.n") + F.col("b.n") > 2) & (F.sqrt(gaps[0] * gaps[0] + gaps[1] * gaps[1]) <= radius)).select(
        *pair, *[F.col(f"{t}.{p}").alias(f"{t}_{p}") for t in "ab" for p in ("px", "py")]).join(
        linked, ["ax", "ay", "bx", "by"], "left_anti").alias("o")

    def own(t: str) -> Column:
        return ((F.col(f"o.{t}x") == F.col(f"{t}.cx")) & (F.col(f"o.{t}y") == F.col(f"{t}.cy"))
                & (F.col(f"o.{t}_px") == F.col(f"{t}.px")) & (F.col(f"o.{t}_py") == F.col(f"{t}.py")))

    rest = open_pairs.join(placed.alias("a"), own("a")).join(placed.alias("b"), own("b")).where(_near("a", "b", radius))
    return linked.unionByName(rest.select(*pair).distinct())


def density_clusters(locations: DataFrame, radius: float, min_rows: int) -> DataFrame:
    """The locations in a cluster: ``lon, lat, rows, is_core, cluster_lon, cluster_lat``.

    ``locations`` holds distinct ``lon, lat`` and their number of ``rows``.  ``radius`` is in degrees.  A
    cluster is labelled by its core location with the smallest ``lon``, then ``lat``.  A location that is
    not core joins the near cluster with the smallest label; those without one are left out.
    Locations beyond a billion degrees are near themselves only.
    """
    side = 0.7 * radius
    close = F.greatest(F.abs("lon"), F.abs("lat")) <= FARTHEST
    placed = locations.where(close).select(
        "lon", "lat", "rows", F.floor(F.col("lon") / side).alias("cx"), F.floor(F.col("lat") / side).alias("cy"))
    full = stored(placed.groupBy(*CELL).agg((F.sum("rows") >= min_rows).alias("full")))
    placed = stored(placed.join(full, CELL))

    few = placed.where("not full")
    near_rows = _beside(few).alias("a").join(placed.alias("b"), _in_cell("a", "b")).where(_near("a", "b", radius)).groupBy(
        "a.lon", "a.lat").agg(F.sum("b.rows").alias("near"))
    found = near_rows.where(F.col("near") >= min_rows).select("lon", "lat")
    core = stored(placed.where("full").drop("full").unionByName(
        few.join(found, ["lon", "lat"], "left_semi").drop("full")))

    cells = stored(core.groupBy(*CELL).agg(F.min(F.struct("lon", "lat")).alias("first")).withColumn(
        "id", F.monotonically_increasing_id()))
    ids = [cells.select(F.col("cx").alias(f"{t}x"), F.col("cy").alias(f"{t}y"), F.col("id").alias(t)) for t in "ab"]
    links = _cell_links(core, side, radius).join(ids[0], ["ax", "ay"]).join(ids[1], ["bx", "by"]).select("a", "b")
    groups = cells.join(components(cells.select("id"), links), "id")
    labels = groups.groupBy("label").agg(F.min("first").alias("cluster"))
    labelled = stored(core.join(groups.join(labels, "label").select(*CELL, "cluster"), CELL))

    others = few.join(found, ["lon", "lat"], "left_anti")
    border = _beside(others).alias("a").join(labelled.alias("b"), _in_cell("a", "b")).where(_near("a", "b", radius)).groupBy(
        "a.lon", "a.lat", "a.rows").agg(F.min("b.cluster").alias("cluster"))
    alone = locations.where(~close & (F.col("rows") >= min_rows)).select("lon", "lat", "rows", F.struct("lon", "lat").alias("cluster"))
    columns = ["lon", "lat", "rows", "is_core", F.col("cluster.lon").alias("cluster_lon"), F.col("cluster.lat").alias("cluster_lat")]
    return labelled.select("lon", "lat", "rows", "cluster").unionByName(alone).withColumn("is_core", F.lit(True)).unionByName(
        border.withColumn("is_core", F.lit(False))).select(*columns)
